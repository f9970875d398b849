import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from letralake.llm.components import connected_components
from letralake.llm.similarity_join import keep_one_each, similar_documents
from tests.llm.rows import SCHEMA, documents, odd_documents, prose, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(texts):
    """Set size and smallest linked position of every text."""
    sets = []
    for t in texts:
        ws = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(ws[i:i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set())
    having = defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            having[x].append(i)
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(sets):
        both = defaultdict(int)
        for x in s:
            for k in having[x]:
                both[k] += k < i
        for k, n in both.items():
            if n and 100 * n >= 75 * (len(s) + len(sets[k]) - n):
                a, b = find(i), find(k)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def edited(text, edits, seed):
    rng = random.Random(seed)
    ws = text.split()
    for k in range(edits):
        ws[rng.randrange(len(ws))] = f"edit{seed}x{k}"
    return " ".join(ws)


def judged(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def test_many_edited_copies_without_their_original(spark):
    base = prose(150, 1)
    texts = [edited(base, 1 + i % 6, i) for i in range(120)] + [prose(150, 1000 + i) for i in range(40)]
    # Copies that grow step by step link in a chain, far ends do not.
    long = words(400, 2)
    texts += [" ".join(long[:120 + 20 * i]) for i in range(10)]
    # One passage shared by many, most of some short texts.
    passage = prose(50, 3)
    texts += [passage + " " + prose(n, 2000 + n) for n in range(1, 60, 2)]
    random.Random(5).shuffle(texts)
    expected = by_hand(texts)
    assert judged(similar_documents(documents(spark, texts))) == expected
    assert len({c for _, c in expected.values()}) > 60


def test_given_tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").where("doc_id is not null")
    rows = sorted((r["doc_id"], r["text"]) for r in docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect())
    expected = by_hand([t for _, t in rows])
    ids = [d for d, _ in rows]
    assert judged(similar_documents(docs)) == {ids[i]: (n, ids[c]) for i, (n, c) in expected.items()}


def test_odd_rows_short_texts_and_empty_table(spark):
    odd = odd_documents(spark)
    found = similar_documents(odd)
    rows = found.collect()
    assert len(rows) == odd.count()
    got = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None}
    assert got == {1: 1, 2: 2, 3: 3, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9}
    assert {r["component_id"] for r in rows if r["doc_id"] is None} == {5, None}
    assert similar_documents(odd.limit(0)).count() == 0
    short = documents(spark, ["a b", "A  b", "b a", "a b c d e", "a b c d e f", "x"] * 2)
    found = similar_documents(short)
    assert judged(found) == by_hand(["a b", "A  b", "b a", "a b c d e", "a b c d e f", "x"] * 2)
    assert sorted(r["doc_id"] for r in keep_one_each(short, found).collect()) == [0, 2, 3, 4, 5]


def test_one_row_of_each_component_stays(spark):
    a, b, c, d = (prose(40, i) for i in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a),  # repeated rows, further copies
            (None, b), (None, b), (None, edited(b, 1, 1)),  # no id at all
            (3, c), (3, d), (3, d), (4, c),  # two texts under one id
            (5, None), (5, None), (6, ""), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s0", 1) for i, t in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in keep_one_each(docs, similar_documents(docs)).collect()]
    of_b = [x for x in kept if x in ((None, b), (None, edited(b, 1, 1)))]
    assert len(of_b) == 1
    assert sorted(map(str, kept)) == sorted(map(str, [(1, a), *of_b, (3, c), (3, d), (5, None), (6, ""), (None, None)]))
    odd = odd_documents(spark)
    kept = [r["doc_id"] for r in keep_one_each(odd, similar_documents(odd)).collect()]
    assert sorted(map(str, kept)) == sorted(map(str, [1, 2, 3, None, 5, 6, 7, 8, 9]))


def test_components_of_paths_and_stars(spark):
    rng = random.Random(3)
    path = list(range(100, 160))
    rng.shuffle(path)
    edges = [*zip(path, path[1:]), *[(7, i) for i in range(20, 40)], (1, 2), (2, 1), (3, 3)]
    got = {r["node"]: r["label"] for r in
           connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in path}, **{i: 7 for i in (7, *range(20, 40))}, 1: 1, 2: 1}
