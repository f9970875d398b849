import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from letralake.llm import lexical_search
from letralake.llm.lexical_search import Impacts, best_documents, search
from tests.llm.rows import documents, odd_documents, words


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def by_hand(docs, items, top=50):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(terms(text)) if w in c)
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out[item] = [(r + 1, None if missing else i, -s) for r, (s, missing, i) in enumerate(sorted(scores)[:top])]
    return {k: v for k, v in out.items() if v}


def ranked(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: r["rank"]):
        out.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    return out


@pytest.mark.parametrize("shard_docs", [7, 16_384])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, shard_docs):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard_docs)
    rng = random.Random(2)
    vocabulary = words(80, 1) + ["Élan", "élan", "naïve", "x2", "日本"]
    texts = [" ".join(rng.choices(vocabulary, weights=range(1, len(vocabulary) + 1), k=rng.randint(0, 60)))
             for _ in range(300)]
    texts += [texts[3]] * 70 + ["", None, "!?", "A-b_c 7"]
    items = [(i, ", ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(12)]
    items += [(50, ""), (51, "unknownword"), (52, "C 7")]
    found = best_documents(documents(spark, texts).repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert ranked(found) == by_hand(list(enumerate(texts)), items)


def test_search_reads_only_what_it_must():
    impacts = np.arange(100_000, 0, -1)
    docs = np.arange(100_000, dtype=np.int32)
    found, scores = search([Impacts(docs, impacts), Impacts(docs, impacts * 2)], 100_000, 50)
    assert len(found) < 200 and sorted(scores)[-50:] == list(range(3 * 99_951, 3 * 100_001, 3))


def test_equal_scores_beyond_the_limit_go_by_id(spark):
    docs = documents(spark, ["other"] * 500 + ["same words"] * 400).repartition(5)
    found = ranked(best_documents(docs, spark.createDataFrame([(1, "words")], "item_id long, text string")))
    assert [d for _, d, _ in found[1]] == list(range(500, 550))


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    rows = [(r["doc_id"], r["text"]) for r in odd.collect()]
    items = [(1, rows[4][1]), (2, None), (None, rows[3][1]), (1, rows[7][1]), (3, "12 zz")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    joined = [(1, f"{items[0][1]} {items[3][1]}"), *items[1:3], items[4]]
    clashing = odd.selectExpr("*", "text as item_id", "1 as rank", "2 as score", "3 as query")
    assert ranked(best_documents(clashing, queries)) == by_hand(rows, joined)
    assert best_documents(odd.limit(0), queries).count() == 0
    empty = best_documents(odd, queries.limit(0))
    assert empty.count() == 0 and empty.columns == ["item_id", "rank", "doc_id", "score"]
