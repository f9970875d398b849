"""Trends and checks from saved totals: equal to those from all rows, and only changed
partitions are read. All rows are made up for the tests."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from letralake import schema as S
from letralake.operators import metrics as M
from letralake.operators import quality as Q
from letralake.plans import pipeline as P
from letralake.plans import totals as T


def _silver(spark, rows):
    """Silver rows from (code, state, year, rate, met)."""
    given = spark.createDataFrame(rows, "co_municipio string, uf string, ano int, taxa_alfabetizacao double, "
                                        "atingiu_meta boolean")
    types = {f.name: f.dataType for f in P.empty_silver(spark).schema}
    return given.select(*[F.col(c) if c in given.columns else F.lit(None).cast(types[c]).alias(c)
                          for c in S.SILVER_COLUMNS])


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


COLUMNS = ("uf", "ano", "taxa_media", "taxa_minima", "taxa_maxima", "qtd_municipios", "municipios_na_meta")


def test_refresh_reads_changed_partitions_only(spark, scratch):
    rng = random.Random(1)
    rows = [(f"{rng.choice((11, 35, 53))}{rng.randrange(40) * 2500:05d}", uf, ano,
             rng.choice((None, 56.78, 56.79, 1e12, round(rng.uniform(0, 100), 2))), rng.choice((True, False, None)))
            for uf in ("SP", "a+b/c", None) for ano in (2020, 2021, None) for _ in range(60)]
    # Cleaning lets no such codes through, but the checks must find them.
    rows += [(code, "SP", ano, -1.0, None) for code in ("12", "12", "abcdefg", None, None) for ano in (2020, 2021)]
    paths = P.LakePaths(scratch)

    def check(found):
        silver = P.read_silver(spark, paths.silver)
        assert _rows(found.where("uf != 'BR'"), *COLUMNS) == _rows(M.gold_state_trend(silver), *COLUMNS)
        assert _rows(found.where("uf = 'BR'"), *COLUMNS[1:]) == _rows(M.national_trend(silver), *COLUMNS[1:])
        assert _rows(P.read_gold(spark, paths, S.GOLD_STATE_TREND), *COLUMNS) == _rows(M.gold_state_trend(silver), *COLUMNS)
        checks = _rows(Q.silver_checks(silver, spark), "check", "observed", "passed")
        assert _rows(T.refresh_checks(spark, paths), "check", "observed", "passed") == checks and len(checks) == 8
        return {(r.uf, r.ano) for r in found.where("atualizada").collect()}

    P.publish_silver(_silver(spark, rows), paths.silver)
    assert check(T.refresh_trends(spark, paths)) == {(uf, ano) for uf in ("SP", "a+b/c", "BR") for ano in (2020, 2021)}
    assert T.refresh_rate_parts(spark, paths) == []
    before = _rows(T.merged_trend(T.saved_rate_parts(spark, paths), ["uf", "ano"]), *COLUMNS)

    table = P.silver_versions(spark, paths.silver)
    gone = table.folders_of(table.read(S.SILVER_DDL).where("ano = 2021 AND uf IN ('SP', 'a+b/c')"))
    table.update(_silver(spark, [("3550308", "SP", 2021, 80.0, True)]), gone)
    assert check(T.refresh_trends(spark, paths)) == {("SP", 2021), ("BR", 2021)}
    table.replace(_silver(spark, []).limit(0))
    assert [tuple(r) for r in T.refresh_checks(spark, paths).collect()] == [("silver", "nonempty", 0, False)]
    # Totals of earlier versions stay.
    assert _rows(T.merged_trend(T.saved_rate_parts(spark, paths, 1), ["uf", "ano"]), *COLUMNS) == before


def test_means_are_exact(spark):
    rng = random.Random(2)
    groups = {0: [56.78, 56.79], 1: [0.1] * 7, 2: [None], 3: [1e300, 1e300], 4: [2e9, 1.0, -3.5],
              5: [round(rng.uniform(0, 100), 2) for _ in range(999)] + [None]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g int, v double").repartition(7)
    found = dict(df.groupBy("g").agg(M.mean_of_parts(M.mean_parts("v"))).collect())
    for g, values in groups.items():
        known = [Fraction(str(v)) for v in values if v is not None]
        expected = float(sum(known) / len(known)) if known else None
        # Values from a billion on are added as doubles.
        assert found[g] == (pytest.approx(expected, rel=1e-15) if g in (3, 4) else expected)
