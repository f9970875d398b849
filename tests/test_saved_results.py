"""Results that several steps read are computed once, in small partitions."""

from letralake import schema as S
from letralake.operators.cleaning import Cleaning
from letralake.session import saved
from tests import landing

SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
FULL = "spark.sql.adaptive.coalescePartitions.parallelismFirst"


def test_partitions_are_small_and_settings_stay(spark):
    numbers = spark.range(5_000_000).selectExpr("xxhash64(id) AS n")  # some 40 MB once shuffled
    spark.conf.set(FULL, "false")
    try:
        assert saved(numbers.repartition("n")).rdd.getNumPartitions() > 1
        assert spark.conf.get(SIZE, None) is None
        spark.conf.set(SIZE, "4m")
        assert saved(numbers.repartition("n")).rdd.getNumPartitions() >= 8
        assert spark.conf.get(SIZE) == "4m"
    finally:
        spark.conf.unset(SIZE)
        spark.conf.unset(FULL)


def test_fills_read_saved_medians(spark):
    header = "co_municipio;uf;ano;taxa_alfabetizacao"
    rows = landing.rows_of(header, ["1000001;SP;2020;10", "1000002;SP;2020;30", "1000003;SP;2020;"])
    tables = landing.build(spark, [("landing/indicador_alfabetizacao/a.csv", header, rows)])
    cleaning = Cleaning(tables, S.INDICATOR_SPEC)
    plan = cleaning.plan()
    # Running counts and percentiles are what medians are found with.
    assert "_cum" not in plan._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile" not in plan._jdf.queryExecution().optimizedPlan().toString()
    assert [r.mediana_uf for r in plan.where("coluna = 'taxa_alfabetizacao' AND nulos > 0").collect()] == [20.0]


def test_fills_are_sent_to_the_rows(spark):
    header = "co_municipio;ano;meta_alfabetizacao"
    rows = landing.rows_of(header, ["1000001;2020;50", "1000002;2020;"])
    tables = landing.build(spark, [("landing/metas_compromisso/a.csv", header, rows)])
    cleaned = Cleaning(tables, S.TARGET_SPEC).cleaned()
    assert "rightHint=(strategy=broadcast)" in cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.meta_alfabetizacao for r in cleaned.collect()) == [50.0, 50.0]


def test_kept_rows_are_stored_for_medians_and_output(spark):
    header = "co_municipio;ano;meta_alfabetizacao"
    rows = landing.rows_of(header, ["1000001;2020;50", "1000001;2020;60", "1000002;2020;"])
    tables = landing.build(spark, [("landing/metas_compromisso/a.csv", header, rows)])
    cleaned = Cleaning(tables, S.TARGET_SPEC).cleaned()
    files = cleaned.inputFiles()
    assert files and all("/kept-rows-" in f for f in files)
    assert sorted(r.meta_alfabetizacao for r in cleaned.collect()) == [60.0, 60.0]


def test_input_splits_are_not_sorted_whole(spark):
    header = "co_municipio;ano;meta_alfabetizacao"
    rows = landing.rows_of(header, ["1000001;2020;50", "1000001;2020;60"])
    tables = landing.build(spark, [("landing/metas_compromisso/a.csv", header, rows)])
    kept = Cleaning(tables, S.TARGET_SPEC).deduped()
    assert "WindowGroupLimit" not in kept._jdf.queryExecution().optimizedPlan().toString()
    assert [r.meta_alfabetizacao for r in kept.collect()] == ["60"]


def test_only_medians_of_wanted_columns_are_computed(spark):
    header = "co_municipio;uf;ano;taxa_alfabetizacao;tx_participacao"
    rows = landing.rows_of(header, ["1000001;SP;2020;10;1", "1000002;SP;2020;;"])
    tables = landing.build(spark, [("landing/indicador_alfabetizacao/a.csv", header, rows)])
    cleaning = Cleaning(tables, S.RATE_SPEC)
    assert [r.coluna for r in cleaning.plan().collect()] == [S.RATE]
    assert cleaning.cleaned().columns == [S.CODE, S.STATE, S.YEAR, S.RATE, S.PROCESSED]
    assert sorted(r.taxa_alfabetizacao for r in cleaning.cleaned().collect()) == [10.0, 10.0]
