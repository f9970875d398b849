"""Brute-force checks of ranks and analyses on made-up and given rows."""

import random

import numpy as np
import pytest
from letralake.operators.ranking import competition_rank


def test_competition_rank_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([None] + [float(v) for v in range(30)]))
            for _ in range(2000)]
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g string, v double")
    got = {r.id: (r.rn, r.rg) for r in competition_rank(
        competition_rank(df, "v", out="rn", buckets=8), "v", by=["g"], out="rg", buckets=8).collect()}
    for i, (g, v) in enumerate(rows):
        exp_n = None if v is None else 1 + sum(1 for _, w in rows if w is not None and w > v)
        exp_g = None if v is None or g is None else 1 + sum(
            1 for h, w in rows if h == g and w is not None and w > v)
        assert got[i] == (exp_n, exp_g)


def silver_like(spark, n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        uf = rng.choice(["SP"] * 5 + ["RJ", "AC"])
        rows.append((f"{rng.randint(1000000, 1000000 + 400)}", uf, rng.randint(2018, 2022),
                     None if rng.random() < 0.05 else round(rng.uniform(-5, 105), 2)))
    return spark.createDataFrame(rows, "co_municipio string, uf string, ano int, taxa_alfabetizacao double"), rows
