"""Small made-up document rows with the odd cases every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def prose(n: int, seed: int) -> str:
    return " ".join(words(n, seed))


def documents(spark, texts, first_id: int = 0):
    """Documents with these texts; ids count up, sources alternate."""
    rows = [(first_id + i, t, "en", f"s{i % 3}", len(t) if t is not None else None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, a very long text, ties
    and repeated rows."""
    long_text = prose(60_000, 1)
    rows = [(1, None, None, None, None), (2, "", "en", "s0", 0), (3, " \n\t ", "en", "s0", 4),
            (None, prose(30, 2), "de", "s1", 1), (None, prose(30, 3), None, "s1", 1),
            (5, prose(30, 2), "en", None, 1), (6, long_text, "en", "s0", len(long_text)),
            (7, "x", "en", "s0", 1), (8, prose(40, 4), "en", "s0", 1), (8, prose(40, 4), "en", "s0", 1),
            (9, "12 34 !!", "en", "s0", 8)]
    return spark.createDataFrame(rows, SCHEMA)
