"""One test per cleaning decision; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from letralake import schema as S
from letralake.operators import cleaning as C
from letralake.operators import metrics as M
from letralake.plans import pipeline as P
from letralake.sinks.parquet import LayoutConflict, write_partitioned, write_unpartitioned
from letralake.sources import landed as L
from tests.landing import build, rows_of

HDR = "co_municipio;uf;ano;taxa_alfabetizacao"
RAW_HDR = "CO_MUNICIPIO;UF;Ano;Taxa Alfabetização"


def ind(spark, lines, header=RAW_HDR, name="a.csv", extra=()):
    return build(spark, [(f"landing/indicador_alfabetizacao/{name}", header, rows_of(HDR, lines)),
                         *extra])


def rates(df):
    return sorted((r.co_municipio, r.taxa_alfabetizacao) for r in df.collect())


def test_null_uf_keeps_observed_value(spark):
    t = ind(spark, ["1000001;SP;2020;10", "1000002;SP;2020;20", "1000003;SP;2020;",
                    "1000004;;2020;99"])
    out = C.clean_indicator(t)
    assert rates(out) == [("1000001", 10.0), ("1000002", 20.0), ("1000003", 15.0), ("1000004", 99.0)]
    assert {r.co_municipio: r.uf for r in out.collect()}["1000004"] == "NAO_INFORMADO"


def test_only_bad_code_and_null_year_rows_are_rejected(spark):
    t = ind(spark, ["1000001;SP;2020;10", ";SP;2020;20", "1000003;SP;;30", " 1000004\t;SP;2019.0;40",
                    "1000005.0;SP;2020;50", "100O006;SP;2020;60"])
    out = C.clean_indicator(t)
    assert sorted((r.co_municipio, r.ano) for r in out.collect()) == [
        ("1000001", 2020), ("1000004", 2019)]


def test_decimal_comma_makes_column_non_numeric_unless_enabled(spark):
    t = ind(spark, ["1000001;SP;2020;80", "1000002;SP;2020;85,5", "1000003;SP;2020;"])
    assert rates(C.clean_indicator(t)) == [("1000001", 80.0), ("1000002", None), ("1000003", None)]
    assert rates(C.clean_indicator(t, decimal_comma=True)) == [
        ("1000001", 80.0), ("1000002", 85.5), ("1000003", 82.75)]


def test_keep_last_is_per_file(spark):
    t = build(spark, [
        ("landing/indicador_alfabetizacao/a.csv", RAW_HDR, rows_of(HDR, ["1000001;SP;2020;10", "1000001;SP;2020;11"])),
        ("landing/indicador_alfabetizacao/b.csv", RAW_HDR, rows_of(HDR, ["1000001;SP;2020;12"])),
        ("landing/metas_compromisso/m.csv", "co_municipio;ano;meta_alfabetizacao",
         rows_of("co_municipio;ano;meta_alfabetizacao", ["1000001;2020;50"])),
        ("landing/metas_compromisso/n.csv", "co_municipio;ano;meta_alfabetizacao",
         rows_of("co_municipio;ano;meta_alfabetizacao", ["1000001;2020;60"])),
    ])
    assert rates(C.clean_indicator(t)) == [("1000001", 11.0), ("1000001", 12.0)]
    silver = P.silver_rows(t)
    assert silver.count() == 4
    from letralake.operators.quality import silver_checks
    checks = {r.check: r.observed for r in silver_checks(silver, spark).collect()}
    assert checks["unique_key"] == 3


def test_rejected_files_are_reported_and_skipped(spark):
    t = build(spark, [
        ("landing/indicador_alfabetizacao/a.csv", RAW_HDR, rows_of(HDR, ["1000001;SP;2020;10"])),
        ("landing/indicador_alfabetizacao/sem_ano.csv", "CO_MUNICIPIO;UF;Taxa",
         rows_of("co_municipio;uf;taxa_alfabetizacao", ["1000002;SP;20"])),
        ("landing/indicador_alfabetizacao/vazio.csv", None, []),
        ("landing/outros/x.csv", "A;B", []),
        ("landing/indicador_alfabetizacao/p.xlsx", None, []),
    ])
    bad = {r.path.rsplit("/", 1)[-1]: r.motivo for r in L.isolate_bad_files(t.landed).collect()}
    assert bad == {"sem_ano.csv": "sem_ano", "vazio.csv": "vazio"}
    assert rates(C.clean_indicator(t)) == [("1000001", 10.0)]
    routes = {r.path.rsplit("/", 1)[-1]: r.ramo for r in L.route_by_path(t.landed).collect()}
    assert routes["x.csv"] == "ignorado" and "p.xlsx" not in routes
    quarantine = C.rejected_rows_quarantine(t).collect()
    assert [(r.motivo, r.co_municipio) for r in quarantine] == [("arquivo_rejeitado", "1000002")]


def test_header_names():
    from letralake.functions import normalize_name_py
    assert normalize_name_py("Código do Município") == "codigo_do_municipio"
    assert normalize_name_py("Meta (%)") == "meta____"
    assert normalize_name_py("Año") == "a_o"
    assert normalize_name_py(" Co_Municipio") == "co_municipio"


def test_header_names_in_spark_match_python(spark):
    from letralake.functions import normalize_name_py
    t = build(spark, [("landing/indicador_alfabetizacao/a.csv",
                       "Código do Município;Meta (%);Año; Co_Municipio;MÉDIA PROFICIÊNCIA \t;TAXA ALFABETIZAÇÃO",
                       [])])
    got = [r.nome for r in L.normalize_headers(t.landed).orderBy("posicao").collect()]
    raw = [r.nome_original for r in L.normalize_headers(t.landed).orderBy("posicao").collect()]
    assert got == [normalize_name_py(n) for n in raw]
    assert got[-2:] == ["media_proficiencia", "taxa_alfabetizacao"]


def test_cast_year_and_numbers(spark):
    from letralake.functions import cast_year, parse_decimal
    df = spark.createDataFrame([(" 2019 ",), ("2019.0",), ("2019.9",), ("-1e3",), ("abc",), ("1e20",),
                                ("NaN",), ("1e999",), (None,)], "x string")
    out = df.select(cast_year("x").alias("y"), parse_decimal("x").alias("v")).collect()
    assert [r.y for r in out] == [2019, 2019, 2019, -1000, None, None, None, None, None]
    assert [r.v for r in out][1:6] == [2019.0, 2019.9, -1000.0, None, 1e20]
    assert out[7].v is None


def test_round_half_even_by_scaling(spark):
    from letralake.functions import round_half_even
    df = spark.createDataFrame([(80.125,), (1.015,), (2.675,), (83.33333333,)], "x double")
    assert [r.r for r in df.select(round_half_even("x").alias("r")).collect()] == [80.12, 1.01, 2.68, 83.33]


def test_null_rate_in_latest_year_gets_null_rank(spark):
    silver = spark.createDataFrame(
        [("1000001", "SP", 2023, 50.0), ("1000002", "SP", 2023, None), ("1000003", "RJ", 2023, 50.0),
         ("1000004", "SP", 2022, 99.0)], "co_municipio string, uf string, ano int, taxa_alfabetizacao double")
    ranked = M.gold_ranking(silver).collect()
    assert [(r.co_municipio, r.ranking_nacional, r.ranking_estadual) for r in ranked] == [
        ("1000001", 1, 1), ("1000003", 1, 1), ("1000002", None, None)]


def test_rerun_replaces_only_its_partitions(spark, scratch):
    path = f"{scratch}/t"
    first = spark.createDataFrame([(2022, "SP", 1), (2023, "SP", 2), (2023, None, 3)], "ano int, uf string, v int")
    write_partitioned(first, path, ["ano", "uf"])
    write_partitioned(spark.createDataFrame([(2023, "SP", 9)], "ano int, uf string, v int"), path, ["ano", "uf"])
    back = sorted((r.ano, r.uf or "", r.v) for r in spark.read.parquet(path).collect())
    assert back == [(2022, "SP", 1), (2023, "", 3), (2023, "SP", 9)]
    with pytest.raises(LayoutConflict):
        write_unpartitioned(first, path)
    flat = f"{scratch}/flat"
    write_unpartitioned(first, flat)
    with pytest.raises(LayoutConflict):
        write_partitioned(first, flat, ["ano", "uf"])


def test_publish_skips_empty_and_keeps_old(spark, scratch):
    from letralake.sinks.parquet import publish_if_nonempty
    path = f"{scratch}/g"
    assert publish_if_nonempty(spark.createDataFrame([(1,)], "x int"), path) == 1
    assert publish_if_nonempty(spark.createDataFrame([], "x int"), path) == 0
    assert spark.read.parquet(path).count() == 1


def test_cleaning_accounts_for_every_row(spark, data_dir):
    t = L.load_landing(spark, f"{data_dir}/odd")
    audit = C.cleaning_audit(t).agg(F.sum("linhas_lidas"), F.sum("duplicatas"), F.sum("invalidos"),
                                    F.sum("mantidas")).first()
    assert audit[0] == audit[1] + audit[2] + audit[3]
    for spec in (S.INDICATOR_SPEC, S.TARGET_SPEC):
        read = C.read_rows(t, spec).count()
        quarantined = C.rejected_rows_quarantine(t).where(F.col("ramo") == spec.branch).count()
        cleaned = C.Cleaning(t, spec).cleaned().count()
        assert read == quarantined + cleaned


def test_cleaning_does_not_depend_on_partition_count(spark, data_dir):
    from tests.compare import OPEN_COLUMNS, normalize
    t = L.load_landing(spark, f"{data_dir}/odd")
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set(key, n)
            df = C.clean_indicator(t)
            cols = [c for c in df.columns if c not in OPEN_COLUMNS]
            results.append(sorted(normalize(df.toPandas(), cols), key=repr))
    finally:
        spark.conf.set(key, previous)
    assert results[0] == results[1]


def test_rows_are_told_apart_by_file_number_rather_than_by_path(spark):
    cleaning = C.Cleaning(ind(spark, ["1000001;SP;2020;10", "1000002;SP;2020;", "1000003;;2020;"]), S.INDICATOR_SPEC)
    for frame in (cleaning.plan(), cleaning.cleaned()):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert windows and not any(S.SOURCE_FILE in line for line in windows)
