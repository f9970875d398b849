"""Target verdicts while files land. All rows are made up for the test."""

from datetime import timedelta

import pytest

from letralake.streaming import verdict_stream as V
from tests.landing import T0, build, rows_of

RESULTS, TARGETS = "landing/indicador_alfabetizacao", "landing/metas_compromisso"


def _tables(spark):
    rate, target = "co_municipio;uf;ano;taxa_alfabetizacao", "co_municipio;ano;meta_alfabetizacao"
    files = [(f"{RESULTS}/1.csv", rate, ["1000001;SP;2020;40", "1000002;SP;2020;40"]),
             (f"{TARGETS}/2.csv", target, ["1000001;2020;50", "1000003;2020;50"]),
             (f"{RESULTS}/3.csv", rate, ["1000001;SP;2020;60"]),
             (f"{RESULTS}/4.csv", rate, ["1000001;SP;2020;70"]),
             (f"{TARGETS}/5.csv", target, ["1000001;2020;80", "1000002;2020;40"])]
    return build(spark, [(path, header, rows_of(header, lines)) for path, header, lines in files])


def _verdicts(frame):
    return sorted((r.co_municipio, r.aviso, r.valido_de.day, r.taxa, r.meta, r.atingiu_meta) for r in frame.collect())


@pytest.mark.parametrize("order", [[[1, 2], [3], [4, 5]], [[5], [4, 1], [3], [2]]])
def test_verdicts_are_the_same_in_any_order(spark, scratch, order):
    tables = _tables(spark)
    tables.landed.write.parquet(f"{scratch}/tables/landed_files.parquet")
    tables.archives.write.parquet(f"{scratch}/tables/archive_entries.parquet")
    tables.indicator_rows.write.parquet(f"{scratch}/tables/literacy_rows.parquet")
    tables.target_rows.write.parquet(f"{scratch}/tables/target_rows.parquet")
    for ids in order:  # each start goes on where the last one ended
        tables.landed.where(tables.landed.file_id.isin(ids)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        V.verdict_stream(spark, f"{scratch}/in", f"{scratch}/tables", f"{scratch}/work")
    found = V.read_verdicts(spark, f"{scratch}/work")
    day = (T0 + timedelta(days=1)).day
    assert _verdicts(found) == [
        ("1000001", 1, day + 1, 40.0, 50.0, False), ("1000001", 2, day + 2, 60.0, 50.0, True),
        ("1000001", 3, day + 4, 70.0, 80.0, False), ("1000002", 1, day + 4, 40.0, 40.0, True)]


def test_files_of_one_time_count_together(spark):
    rows = [("1", 2020, 40.0, None, "2024-01-02", "a"), ("1", 2020, 60.0, None, "2024-01-02", "b"),
            ("1", 2020, None, 50.0, "2024-01-02", "c"), ("1", 2020, 10.0, None, "2024-01-03", "a")]
    values = spark.createDataFrame(rows, "co_municipio string, ano int, taxa double, meta double, at string, "
                                         "source_file string").selectExpr("*", "CAST(at AS timestamp) AS modified_at")
    assert _verdicts(V.target_verdicts(values)) == [("1", 1, 2, 60.0, 50.0, True), ("1", 2, 3, 10.0, 50.0, False)]
