"""Audits, imputation stages, failing checks and saved SQL, with hand-computed values
over the made-up landing zone of :mod:`tests.test_golden`."""

from pyspark.sql import functions as F

from letralake import schema as S
from letralake.operators import quality as Q
from letralake.operators.cleaning import Cleaning, imputation_audit
from letralake.sinks.parquet import sql_over_lake
from tests.test_golden import golden

RESULTS, TARGETS = "landing/indicador_alfabetizacao/a.csv", "landing/metas_compromisso/m.csv"


def test_imputation_audit_lists_each_median_used(spark):
    got = {tuple(r) for r in imputation_audit(golden(spark)).select(
        "source_file", "coluna", "etapa", "uf", "mediana", "preenchidos").collect()}
    assert got == {(RESULTS, "taxa_alfabetizacao", "uf", "SP", 80.0, 1),
                   (RESULTS, "taxa_alfabetizacao", "arquivo", None, 70.0, 1),
                   (TARGETS, "meta_alfabetizacao", "arquivo", None, 75.0, 1)}


def test_imputation_stages_fill_one_after_another(spark):
    cleaning = Cleaning(golden(spark), S.INDICATOR_SPEC)

    def filled(stage):
        rows = cleaning.stage(stage).where(F.col("co_municipio").isin("3500003", "1200001"))
        return {r.co_municipio: (r.no_municipio, r.taxa_alfabetizacao) for r in rows.collect()}

    assert filled("group_median") == {"3500003": (None, 80.0), "1200001": ("Épsilon", None)}
    assert filled("file_median") == {"3500003": (None, 80.0), "1200001": ("Épsilon", 70.0)}
    assert filled("text_fill") == {"3500003": ("NAO_INFORMADO", 80.0), "1200001": ("Épsilon", 70.0)}


def _verdicts(report):
    return {r.check: (r.observed, r.passed) for r in report.collect()}


def test_silver_checks_that_fail(spark):
    rows = [("3500001", 2023, 80.0, 75.0), ("3500001", 2023, 101.0, 75.0), ("35", 2023, None, -1.0)]
    silver = spark.createDataFrame(rows, "co_municipio string, ano int, taxa_alfabetizacao double, "
                                         "meta_alfabetizacao double")
    found = _verdicts(Q.silver_checks(silver, spark))
    assert found["nonempty"] == (3, True)
    assert found["unique_key"] == (1, False)
    assert found["code_pattern"] == (1, False)
    assert found["not_null_taxa_alfabetizacao"] == (1, False)
    assert found["range_taxa_alfabetizacao"] == (1, False)
    assert found["range_meta_alfabetizacao"] == (1, False)


def test_gold_checks_that_fail_and_their_summary(spark):
    trend = spark.createDataFrame([("SP", 2023)], "uf string, ano int")
    ranking = spark.createDataFrame([("3500001", None)], "co_municipio string, ranking_nacional long")
    report = Q.gold_checks({S.GOLD_STATE_TREND: trend, S.GOLD_RANKING: ranking,
                            S.GOLD_MUNICIPALITY_YEAR: None, S.GOLD_TARGET_COMPARISON: trend.limit(0)}, spark)
    found = _verdicts(report)
    assert not found[f"exists_{S.GOLD_MUNICIPALITY_YEAR}"][1]
    assert not found[f"exists_{S.GOLD_TARGET_COMPARISON}"][1]
    assert found["rank_complete"] == (1, False)
    assert found["min_years"] == (1, False)
    assert tuple(Q.quality_summary(report).first()) == (2, 6, False)
    assert tuple(Q.quality_summary(report.where("passed")).first()) == (2, 2, True)


def test_sql_results_are_saved(spark, scratch):
    report = sql_over_lake(spark, {"tres": "SELECT id FROM range(3)"}, scratch)
    assert [tuple(r) for r in report.collect()] == [("tres", f"{scratch}/tres", 3)]
    assert {r.id for r in spark.read.parquet(f"{scratch}/tres").collect()} == {0, 1, 2}
