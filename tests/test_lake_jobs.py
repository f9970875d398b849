"""Lake jobs that write: partition refresh and catalog registration."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from letralake import schema as S
from letralake.plans import jobs
from letralake.plans import pipeline as P
from letralake.sinks.parquet import register_tables
from letralake.sources.landed import load_landing
from tests.compare import OPEN_COLUMNS, normalize


def _rows(df):
    cols = [c for c in df.columns if c not in OPEN_COLUMNS]
    return sorted(normalize(df.select(*cols).toPandas(), cols), key=repr)


def test_refresh_replaces_only_new_partitions(spark, data_dir, scratch):
    tables = load_landing(spark, f"{data_dir}/sf0.001")
    cutoff = jobs.DEFAULT_REFRESH_CUTOFF
    first = P.silver_rows(P.files_landed(tables, until=cutoff))
    second = P.silver_rows(P.files_landed(tables, after=cutoff))
    touched = second.select(S.YEAR, S.STATE).distinct()
    kept = first.join(touched, [S.YEAR, S.STATE], "left_anti").select(*first.columns)
    expected = second.unionByName(kept)
    got = P.incremental_silver_refresh(tables, f"{scratch}/silver", cutoff)
    assert second.count() > 0 and kept.count() > 0
    assert _rows(got) == _rows(expected)
    again = P.build_silver(P.files_landed(tables, after=cutoff), f"{scratch}/silver")
    assert _rows(again) == _rows(expected)


def test_registered_tables_see_every_partition(spark, data_dir, scratch):
    tables = load_landing(spark, f"{data_dir}/sf0.001")
    paths = P.LakePaths(scratch)
    silver = P.build_silver(tables, paths.silver)
    P.build_gold(spark, paths)
    report = {r.tabela: (r.particoes, r.linhas) for r in register_tables(
        spark, "lake_test", {S.SILVER_TABLE: (paths.silver, P.SILVER_PARTITIONS),
                             S.GOLD_STATE_TREND: (paths.gold(S.GOLD_STATE_TREND), ())}).collect()}
    partitions = silver.select(S.YEAR, S.STATE).distinct().count()
    assert report[S.SILVER_TABLE] == (partitions, silver.count())
    assert report[S.GOLD_STATE_TREND] == (0, spark.read.parquet(paths.gold(S.GOLD_STATE_TREND)).count())
    assert spark.sql(f"SELECT count(*) FROM lake_test.{S.SILVER_TABLE}").first()[0] == silver.count()


def test_latest_year_reads_only_its_partitions(spark, data_dir, scratch):
    from letralake.operators import metrics as M
    tables = load_landing(spark, f"{data_dir}/sf0.001")
    silver = P.build_silver(tables, f"{scratch}/silver")
    plan = M.gold_target_comparison(silver)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan and "subquery" in plan.lower()
    latest = silver.agg(F.max(S.YEAR)).first()[0]
    assert {r.ano for r in M.gold_target_comparison(silver).collect()} == {latest}


def test_changed_partitions_are_the_ones_rewritten(spark, data_dir, scratch):
    tables = load_landing(spark, f"{data_dir}/sf0.001")
    path = f"{scratch}/silver"

    def by_partition():
        found = defaultdict(Counter)
        stored = P.read_silver(spark, path)
        cols = [c for c in stored.columns if c not in OPEN_COLUMNS]
        for row in stored.select(*cols).collect():
            found[row.ano, row.uf][tuple(row)] += 1
        return found

    P.publish_silver(P.silver_rows(P.files_landed(tables, until=jobs.DEFAULT_REFRESH_CUTOFF)), path)
    before = by_partition()
    changes = P.refresh_changed_partitions(tables, path, f"{scratch}/first").collect()
    after = by_partition()
    assert _rows(P.read_silver(spark, path)) == _rows(P.read_silver(spark, f"{scratch}/first"))
    assert {(r.ano, r.uf): (r.linhas_antes, r.linhas_depois, r.removidas, r.adicionadas) for r in changes} == {
        k: (before[k].total(), after[k].total(), (before[k] - after[k]).total(), (after[k] - before[k]).total())
        for k in before.keys() | after.keys() if before[k] != after[k]}
    assert 0 < len(changes) < len(after)
    assert P.refresh_changed_partitions(tables, path, f"{scratch}/second").count() == 0
    # Without some files again, whole partitions have no rows left.
    fewer = P.files_landed(tables, until=jobs.DEFAULT_REFRESH_CUTOFF)
    undone = {(r.ano, r.uf): r.linhas_depois for r in P.refresh_changed_partitions(fewer, path, f"{scratch}/third").collect()}
    had_rows = {k: rows for k, rows in before.items() if rows}
    assert by_partition() == had_rows
    assert {k for k, n in undone.items() if n == 0} == after.keys() - had_rows.keys()
    assert len(P.silver_versions(spark, path).versions()) == 3


def test_silver_is_compared_without_moving_whole_rows(spark):
    row = dict.fromkeys(S.SILVER_COLUMNS) | {S.CODE: "1200013", S.STATE: "AC", S.YEAR: 2024}
    other = row | {S.YEAR: 2023}

    def silver(*rows):
        return spark.createDataFrame([tuple(r.values()) for r in rows], S.SILVER_DDL)

    # The same value in the next column, beside nulls, and a row that is there once more.
    changes = P._partition_changes(silver(row | {"tx_participacao": 5.0}, row, other),
                                   silver(row | {"media_proficiencia": 5.0}, row, row, other))
    assert [tuple(r) for r in changes.collect()] == [(2024, "AC", 2, 3, 1, 2)]
    plan = changes._jdf.queryExecution().executedPlan().toString()
    moved_by = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert moved_by and not any("tx_participacao" in keys for keys in moved_by)
