"""The whole pipeline on a small hand-computed landing zone (made-up rows)."""

import pytest
from pyspark.sql import functions as F

from letralake.operators import metrics as M
from letralake.operators.cleaning import clean_indicator, clean_targets
from letralake.plans import pipeline as P
from tests.landing import build, rows_of

IND_HEADER = "co_municipio;no_municipio;uf;ano;taxa_alfabetizacao"
IND_LINES = [
    "3500001;Alfa;SP;2022;70",
    "3500001;Alfa;SP;2023;10",
    "3500001;Alfa;SP;2023;80",
    "3500002;Beta;SP;2023;90",
    "3500003;;SP;2023;",
    "3300001;Gama;RJ;2023;60",
    "3300002;Delta;RJ;2023;20",
    "1200001;Épsilon;AC;2023;",
    "123;Inválido;RJ;2023;10",
]
TGT_HEADER = "co_municipio;ano;meta_alfabetizacao"
TGT_LINES = [
    "3500001;2022;75",
    "3500001;2023;80",
    "3500002;2023;85",
    "3500003;2023;",
    "3300001;2023;65",
    "1200001;2023;60",
]


def golden(spark):
    return build(spark, [
        ("landing/indicador_alfabetizacao/a.csv",
         "CO_MUNICIPIO;NO_MUNICIPIO;UF;Ano;Taxa Alfabetização", rows_of(IND_HEADER, IND_LINES)),
        ("landing/metas_compromisso/m.csv", "CO_MUNICIPIO;Ano;Meta Alfabetização",
         rows_of(TGT_HEADER, TGT_LINES)),
    ])


EXPECTED_SILVER = {
    ("3500001", "Alfa", "SP", 2022, 70.0, 75.0, -5.0, False),
    ("3500002", "Beta", "SP", 2023, 90.0, 85.0, 5.0, True),
    ("3500001", "Alfa", "SP", 2023, 80.0, 80.0, 0.0, True),
    ("3500003", "NAO_INFORMADO", "SP", 2023, 80.0, 75.0, 5.0, True),
    ("1200001", "Épsilon", "AC", 2023, 70.0, 60.0, 10.0, True),
    ("3300001", "Gama", "RJ", 2023, 60.0, 65.0, -5.0, False),
    ("3300002", "Delta", "RJ", 2023, 20.0, None, None, False),
}


def test_silver_rows(spark):
    silver = P.silver_rows(golden(spark))
    got = {tuple(r) for r in silver.select(*M.GOLD_MUNICIPALITY_COLUMNS).collect()}
    assert got == EXPECTED_SILVER


def test_fallback_median_uses_state_filled_values(spark):
    # AC has no observed rate: the file median of 10, 20, 60, 70, 80, 80, 90 is 70.
    rows = clean_indicator(golden(spark)).where(F.col("uf") == "AC").collect()
    assert [r.taxa_alfabetizacao for r in rows] == [70.0]
    assert rows[0].observacao is None  # not in the header, so not filled


def test_target_median(spark):
    rows = clean_targets(golden(spark)).where(F.col("co_municipio") == "3500003").collect()
    assert [r.meta_alfabetizacao for r in rows] == [75.0]


def test_state_trend(spark):
    trend = M.gold_state_trend(P.silver_rows(golden(spark)))
    assert [tuple(r) for r in trend.collect()] == [
        ("AC", 2023, 70.0, 70.0, 70.0, 1, 1),
        ("RJ", 2023, 40.0, 20.0, 60.0, 2, 0),
        ("SP", 2022, 70.0, 70.0, 70.0, 1, 0),
        ("SP", 2023, 83.33, 80.0, 90.0, 3, 3),
    ]


def test_comparison_order_and_ranks(spark):
    silver = P.silver_rows(golden(spark))
    comparison = M.gold_target_comparison(silver).collect()
    assert [r.co_municipio for r in comparison] == [
        "3300001", "3500001", "3500002", "3500003", "1200001", "3300002"]
    assert {r.co_municipio: r.status for r in comparison}["3300002"] == "ABAIXO_DA_META"
    ranking = M.gold_ranking(silver).collect()
    assert [(r.co_municipio, r.ranking_nacional, r.ranking_estadual) for r in ranking] == [
        ("3500002", 1, 1), ("3500001", 2, 2), ("3500003", 2, 2), ("1200001", 4, 1),
        ("3300001", 5, 1), ("3300002", 6, 2)]


def test_unknown_as_null_labels_missing_target(spark):
    silver = P.silver_rows(golden(spark))
    rows = M.gold_target_comparison(silver, unknown_as_null=True).collect()
    assert {r.co_municipio: r.status for r in rows}["3300002"] == "SEM_META"


def test_full_pipeline_twice(spark, scratch):
    tables = golden(spark)
    paths = P.LakePaths(scratch)
    for _ in range(2):
        report = P.run_all(tables, paths)
        rows = {(r.layer, r.check): (r.observed, r.passed) for r in report.collect()}
        assert len(rows) == 16
        assert all(passed for _, passed in rows.values()), rows
    silver = P.read_silver(spark, paths.silver)
    assert silver.count() == 7
    assert silver.select("ano", "uf").distinct().count() == 4
    summary = {r.dataset: r.linhas for r in P.build_gold(spark, paths).collect()}
    assert summary == {"indicador_municipio_ano": 7, "evolucao_temporal_uf": 4,
                       "comparacao_meta_resultado": 6, "ranking_municipios": 6}


def test_no_targets_writes_nothing(spark, scratch):
    tables = build(spark, [
        ("landing/indicador_alfabetizacao/a.csv", "CO_MUNICIPIO;NO_MUNICIPIO;UF;Ano;Taxa Alfabetização",
         rows_of(IND_HEADER, IND_LINES))])
    silver = P.build_silver(tables, f"{scratch}/silver")
    assert silver.count() == 0
    assert P.build_gold(spark, P.LakePaths(scratch)).count() == 0
