import re

from letralake.llm.jobs import document_quality
from letralake.llm.quality_ledger import POLICIES, ablation, bit_of, passes, policy_mask, quality_ledger
from tests.llm.rows import documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    ws = WORD.findall(text)
    where = {}
    for i in range(len(ws) - 7):
        where.setdefault(tuple(ws[i:i + 8]), []).append(i)
    repeated = {k for at in where.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(ws), sum(map(len, ws)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def measured(rows):
    return sorted(tuple(r)[:6] for r in rows)


def test_measurements_by_hand(spark):
    texts = [None, "", " \n ", prose(100, 1), "a b c d e f g h", "a b c d e f g h a b c d e f g h",
             "x " * 50, "same line\nsame line\n\n\nother\r\nsame line", "a\x0bb\x85c é ÉÉ # * |",
             prose(20, 2) + " " + prose(9, 3) + " z " + prose(9, 3)]
    rows = quality_ledger(documents(spark, texts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert measured(rows) == [(i, *by_hand(t)) for i, t in enumerate(texts)]


def test_given_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_dir}/{folder}"
        docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
        rows = document_quality(spark, tables).collect()
        assert measured(rows) == sorted((d, *by_hand(t)) for d, t in docs)
        for r in rows:
            failed = r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"]
            assert r["base_failed"] == failed and not (failed and r["kept"])


def test_policies_and_ablation_read_the_ledger_only(spark):
    texts = [prose(100, 1), "few words", "x " * 50, prose(50, 2).replace(" ", " ### "), "###"]
    ledger = quality_ledger(documents(spark, texts))
    assert [r["k"] for r in ledger.orderBy("doc_id").select(passes("v1").alias("k")).collect()] \
        == [True, False, False, False, False]
    failed = [r["failed"] & policy_mask("v1") for r in ledger.collect()]
    got = {r["rule"]: (r["fails"], r["only_this_rule"]) for r in ablation(ledger, "v1").collect()}
    assert got == {rule: (sum(bool(f & bit_of(rule)) for f in failed), sum(f == bit_of(rule) for f in failed))
                   for rule in POLICIES["v1"]}


def test_odd_rows_and_empty_table(spark):
    odd = odd_documents(spark)
    assert quality_ledger(odd).count() == odd.count()
    assert quality_ledger(odd.limit(0)).count() == 0
