import hashlib
import re

from letralake.llm.decontamination import (contamination, is_contaminated, remove_documents,
                                           remove_spans)
from letralake.llm.jobs import contaminated_documents
from tests.llm.rows import documents, odd_documents, prose, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def normalised(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    ws = normalised(text)
    hit, ids = set(), set()
    for item, item_text in items:
        iw = normalised(item_text)
        n = min(13, len(iw))
        listed = {tuple(iw[i:i + n]) for i in range(len(iw) - n + 1)} if n else set()
        for i in range(len(ws) - n + 1):
            if tuple(ws[i:i + n]) in listed:
                hit.update(range(i, i + n))
                ids.add(str(item))
    return len(ws), sorted(hit), sorted(ids)


ITEMS = [(1, prose(30, 100)), (2, prose(20, 100)), (10, "Short item, five words"), (3, None), (4, " !! "),
         (5, prose(13, 101).upper()), (6, prose(14, 102))]


def benchmark(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def texts():
    passage = words(30, 100)
    return [prose(50, 5), prose(20, 6) + " " + ", ".join(passage[3:18]) + " " + prose(300, 7),
            " ".join(passage[:12]), " ".join(passage), "a short item five words b SHORT--ITEM five words!",
            prose(400, 8) + "\n" + prose(13, 101), None, "", "é " + prose(14, 102) * 2]


def test_agrees_with_a_scan_by_hand(spark):
    docs = documents(spark, texts())
    got = {r["doc_id"]: (r["n_words"], r["hit_words"], r["items"])
           for r in contamination(docs, benchmark(spark)).collect()}
    assert got == {i: by_hand(t, ITEMS) for i, t in enumerate(texts())}


def test_given_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    got = {r["doc_id"]: tuple(r)[1:] for r in contaminated_documents(spark, tables).collect()}
    expected = {}
    for doc, text in rows:
        n, hit, ids = by_hand(text, items)
        expected[doc] = (n, len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(),
                         bool(hit) and 20 * len(hit) >= n)
    assert got == expected
    assert any(e[4] for e in expected.values())


def test_removes_documents_or_spans(spark):
    docs = documents(spark, texts())
    found = contamination(docs, benchmark(spark))
    bad = {r["doc_id"] for r in found.where(is_contaminated()).collect()}
    assert {r["doc_id"] for r in remove_documents(docs, found).collect()} == set(range(len(texts()))) - bad
    cut = {r["doc_id"]: r["text"] for r in remove_spans(docs, found).collect()}
    assert cut[0] == texts()[0] and cut[6] is None and cut[3] == ""
    for i, t in enumerate(texts()):
        n, hit, _ = by_hand(t, ITEMS)
        assert normalised(cut[i]) == [w for k, w in enumerate(normalised(t)) if k not in set(hit)]


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    found = contamination(odd, benchmark(spark))
    assert found.count() == 10  # the row that repeats id and text counts once
    assert remove_documents(odd, found).count() == 11
    assert contamination(odd, benchmark(spark).limit(0)).where("size(hit_words) > 0").count() == 0
    assert contamination(odd.limit(0), benchmark(spark)).count() == 0
