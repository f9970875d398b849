"""The Bronze → Silver → Gold → quality pipeline over one lake folder.

Layout under ``root``::

    bronze/manifest               ingestion manifest (fonte, arquivo, ...)
    bronze/objetos                stored files and archive members, with their bytes
    bronze/indice                 where each object is stored
    bronze/leitura                which stored CSVs could be read, and why not
    silver/alfabetizacao_integrado  Parquet partitioned by ano, uf; with versions
                                   where full rebuilds publish it
    silver/alfabetizacao_integrado_mensal  Silver at the end of each month, as versions
    silver/alfabetizacao_integrado_parciais  totals of every Silver partition, for trends
    gold/<dataset>                 one Parquet dataset per Gold output
    quality/report                 the quality report

Silver is written once and every Gold dataset is read back from it, so
Gold jobs prune to the latest year's partitions when they need only that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letralake import schema as S
from letralake.operators import metrics as M
from letralake.operators import quality as Q
from letralake.operators.cleaning import Cleaning, read_rows, valid_row, with_keys
from letralake.session import checkpoint_dir, saved, small_partitions
from letralake.sinks.parquet import (
    folder_layout,
    publish_if_nonempty,
    read_parquet_folder,
    write_partitioned,
    write_table,
)
from letralake.sinks.snapshots import SnapshotTable
from letralake.sources import bronze as B
from letralake.sources.landed import LandingTables

SILVER_PARTITIONS = (S.YEAR, S.STATE)


@dataclass(frozen=True)
class LakePaths:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root.rstrip('/')}/bronze"

    @property
    def manifest(self) -> str:
        return f"{self.bronze}/manifest"

    @property
    def read_report(self) -> str:
        return f"{self.bronze}/leitura"

    @property
    def silver(self) -> str:
        return f"{self.root.rstrip('/')}/silver/{S.SILVER_TABLE}"

    @property
    def monthly_silver(self) -> str:
        return f"{self.root.rstrip('/')}/silver/{S.SILVER_TABLE}_mensal"

    def gold(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/gold/{name}"

    @property
    def rate_parts(self) -> str:
        return f"{self.root.rstrip('/')}/silver/{S.SILVER_TABLE}_parciais"

    @property
    def quality(self) -> str:
        return f"{self.root.rstrip('/')}/quality/report"


def silver_rows(tables: LandingTables, run_ts: Column | None = None,
                unknown_as_null: bool = False, indicator_spec: S.FileSpec = S.INDICATOR_SPEC,
                target_spec: S.FileSpec = S.TARGET_SPEC) -> DataFrame:
    """The integrated Silver rows, computed lazily (nothing is written).

    Rows appear only when both branches have cleaned rows: with no target
    rows at all the EXISTS guard empties the result.
    """
    ts = run_ts if run_ts is not None else F.current_timestamp()
    indicator = Cleaning(tables, indicator_spec).cleaned(ts)
    targets = Cleaning(tables, target_spec).cleaned(ts)
    # The key alone says if a row is valid, and one row of each key is kept, so
    # cleaned targets exist exactly when any row as read has a valid key.
    has_targets = with_keys(read_rows(tables, target_spec, accepted_only=True)).where(valid_row()).exists()
    return M.integrate(indicator, targets, unknown_as_null=unknown_as_null).where(has_targets)


def read_silver(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Silver as stored, columns in their logical order; None if absent.
    ``schema`` is that of a Silver table with columns of its own. Where versions
    are published (:func:`publish_silver`), this is the newest."""
    df = silver_versions(spark, path).read(schema or S.SILVER_DDL)
    if df is None:
        df = read_parquet_folder(spark, path, schema=schema or S.SILVER_DDL)
    return None if df is None else df.select(*(schema.names if schema else S.SILVER_COLUMNS))


def empty_silver(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], S.SILVER_DDL)


def build_silver(tables: LandingTables, silver_path: str, run_ts: Column | None = None) -> DataFrame:
    """Clean both branches, join them and write Silver partitioned by year
    then state, replacing only the partitions this run produces.

    Returns Silver as read back from its folder (empty when nothing was
    written because a branch had no usable rows).
    """
    spark = tables.landed.sparkSession
    rows = silver_rows(tables, run_ts)
    with small_partitions(spark):
        write_partitioned(rows, silver_path, SILVER_PARTITIONS)
    silver = read_silver(spark, silver_path)
    return silver if silver is not None else empty_silver(spark)


def silver_versions(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, path, SILVER_PARTITIONS)


def publish_silver(rows: DataFrame, path: str) -> DataFrame:
    """Publish these rows as all of Silver and return it as stored. Rows and
    partitions that they lack are gone from then on; earlier versions stay
    readable (:class:`letralake.sinks.snapshots.SnapshotTable`)."""
    with small_partitions(rows.sparkSession):
        silver_versions(rows.sparkSession, path).replace(rows)
    return read_silver(rows.sparkSession, path, rows.schema)


GOLD_BUILDERS = {
    S.GOLD_MUNICIPALITY_YEAR: M.gold_municipality_year,
    S.GOLD_STATE_TREND: M.gold_state_trend,
    S.GOLD_TARGET_COMPARISON: M.gold_target_comparison,
    S.GOLD_RANKING: M.gold_ranking,
}


def gold_datasets(silver: DataFrame, only: tuple[str, ...] = S.GOLD_DATASETS) -> dict[str, DataFrame]:
    """The Gold datasets named in ``only``, all from the same Silver snapshot."""
    return {name: build(silver) for name, build in GOLD_BUILDERS.items() if name in only}


GOLD_SUMMARY_DDL = "dataset string, linhas bigint, publicado boolean"


def build_gold(spark: SparkSession, paths: LakePaths, only: tuple[str, ...] = S.GOLD_DATASETS,
               schema: StructType | None = None) -> DataFrame:
    """Publish each non-empty Gold dataset under its name; report row counts.

    Stops without writing when Silver is missing or empty. ``only`` limits
    the run to some of the datasets.
    """
    silver = read_silver(spark, paths.silver, schema)
    if silver is None or silver.isEmpty():
        return spark.createDataFrame([], GOLD_SUMMARY_DDL)
    # With Silver non-empty, the row-level datasets are non-empty too (the
    # latest year has rows); the state trend needs a row with a state, which
    # a partition-pruned probe answers.
    has_state = not silver.where(F.col(S.STATE).isNotNull() & F.col(S.YEAR).isNotNull()).isEmpty()
    known = {S.GOLD_MUNICIPALITY_YEAR: True, S.GOLD_STATE_TREND: has_state,
             S.GOLD_TARGET_COMPARISON: True, S.GOLD_RANKING: True}
    summary = []
    for name, df in gold_datasets(silver, only).items():
        rows = publish_if_nonempty(df, paths.gold(name), nonempty=known[name])
        summary.append((name, rows, rows > 0))
    return spark.createDataFrame(summary, GOLD_SUMMARY_DDL)


def read_gold(spark: SparkSession, paths: LakePaths, name: str) -> DataFrame | None:
    return read_parquet_folder(spark, paths.gold(name))


def land_bronze(tables: LandingTables, paths: LakePaths, run_ts: Column | None = None) -> DataFrame:
    """Record every stored Bronze object in the manifest (upsert by key)."""
    spark = tables.landed.sparkSession
    manifest = B.bronze_manifest(tables.landed, tables.archives, paths.bronze, run_ts)
    return B.merge_manifest(spark, manifest, paths.manifest)


def quality_report(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Bronze, Silver and Gold checks over what the lake holds now."""
    landed = folder_layout(spark, paths.manifest) not in ("missing", "empty")
    bronze = (Q.bronze_checks(B.read_manifest(spark, paths.manifest)) if landed
              else Q.bronze_checks(spark.createDataFrame([], B.MANIFEST_DDL), spark))
    silver = Q.silver_checks(read_silver(spark, paths.silver), spark)
    gold = Q.gold_checks({n: read_gold(spark, paths, n) for n in S.GOLD_DATASETS}, spark)
    return bronze.unionByName(silver).unionByName(gold)


def run_quality(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Write the quality report as a table and return it as stored."""
    write_table(quality_report(spark, paths).coalesce(1), paths.quality)
    return spark.read.parquet(paths.quality)


def run_all(tables: LandingTables, paths: LakePaths, run_ts: Column | None = None) -> DataFrame:
    """Bronze, Silver, Gold and the quality report, in that order."""
    spark = tables.landed.sparkSession
    land_bronze(tables, paths, run_ts)
    build_silver(tables, paths.silver, run_ts)
    build_gold(spark, paths)
    return run_quality(spark, paths)


def files_landed(tables: LandingTables, after=None, until=None) -> LandingTables:
    """The landing tables restricted to files landed in (after, until]."""
    landed = tables.landed
    if after is not None:
        landed = landed.where(F.col("modified_at") > F.lit(after))
    if until is not None:
        landed = landed.where(F.col("modified_at") <= F.lit(until))
    return LandingTables(landed=landed, archives=tables.archives,
                         indicator_rows=tables.indicator_rows, target_rows=tables.target_rows)


def incremental_silver_refresh(tables: LandingTables, silver_path: str, cutoff) -> DataFrame:
    """Silver built from the files landed up to ``cutoff``, then refreshed by
    a run over only the files landed after it: the second run replaces the
    (ano, uf) partitions it produces and leaves all others in place."""
    build_silver(files_landed(tables, until=cutoff), silver_path)
    return build_silver(files_landed(tables, after=cutoff), silver_path)


def refreshed_partitions(tables: LandingTables, silver_path: str, cutoff) -> DataFrame:
    """Rows and municipalities of every Silver partition after
    :func:`incremental_silver_refresh`, and whether the second run wrote it."""
    spark = tables.landed.sparkSession

    def stored() -> DataFrame:
        found = read_parquet_folder(spark, silver_path, schema=S.SILVER_DDL)
        if found is None:
            return empty_silver(spark).withColumn("_arquivo", F.lit(""))
        return found.withColumn("_arquivo", F.col("_metadata.file_path"))

    checkpoint_dir(spark)
    build_silver(files_landed(tables, until=cutoff), silver_path)
    # Saved now, as the second run replaces files; every run names its own.
    first = stored().select("_arquivo").distinct().withColumn("_antigo", F.lit(True)).checkpoint()
    build_silver(files_landed(tables, after=cutoff), silver_path)
    return (stored().groupBy(S.YEAR, S.STATE)
            .agg(F.count("*").alias("linhas"), F.count_distinct(S.CODE).alias("municipios"),
                 F.max("_arquivo").alias("_arquivo"))
            .join(first, "_arquivo", "left")
            .select(S.YEAR, S.STATE, "linhas", "municipios", F.col("_antigo").isNull().alias("renovada")))


def _partition_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per (ano, uf) whose rows differ: rows before and after, and how many rows
    of either side have no equal row on the other. Processing times don't count."""
    compared = [F.col(c) for c in S.SILVER_COLUMNS if not c.startswith(S.PROCESSED)]
    # Rows meet by 128 bits of hashes, far narrower than the rows. A hash passes
    # over nulls, so where they stand is hashed too.
    nulls = [c.isNull() for c in compared]
    row = [F.col(S.YEAR), F.col(S.STATE), F.xxhash64(*nulls, *compared).alias("_h1"),
           F.xxhash64(F.lit(1), *compared, *nulls).alias("_h2")]
    sides = (before.select(*row, F.lit(1).alias("_a"), F.lit(0).alias("_d"))
             .unionByName(after.select(*row, F.lit(0).alias("_a"), F.lit(1).alias("_d"))))
    # Equal rows meet as counts, so copies never gather in one task.
    rows = sides.groupBy(S.YEAR, S.STATE, "_h1", "_h2").agg(F.sum("_a").alias("_a"), F.sum("_d").alias("_d"))
    surplus = F.col("_a") - F.col("_d")
    return (rows.groupBy(S.YEAR, S.STATE)
            .agg(F.sum("_a").alias("linhas_antes"), F.sum("_d").alias("linhas_depois"),
                 F.sum(F.greatest(surplus, F.lit(0))).alias("removidas"),
                 F.sum(F.greatest(-surplus, F.lit(0))).alias("adicionadas"))
            .where((F.col("removidas") > 0) | (F.col("adicionadas") > 0)))


def refresh_changed_partitions(tables: LandingTables, silver_path: str, staging: str) -> DataFrame:
    """Bring published Silver to what a full rebuild from ``tables`` gives, and
    return the partitions that changed, with their row counts.

    The rebuild is written to the empty folder ``staging`` and compared with
    Silver there; only partitions whose rows differ are written again, and those
    that have lost all rows are left out. The result appears as one new version,
    so a run that stops before changes nothing.
    """
    spark = tables.landed.sparkSession
    checkpoint_dir(spark)
    rebuilt = build_silver(tables, staging)
    table = silver_versions(spark, silver_path)
    stored = table.read(S.SILVER_DDL)
    before = empty_silver(spark) if stored is None else stored
    # A row per changed partition, saved for the steps below.
    changes = saved(_partition_changes(before, rebuilt))

    def changed(rows: DataFrame) -> DataFrame:
        keys = changes.select(F.col(S.YEAR).alias("_ano"), F.col(S.STATE).alias("_uf"))
        return rows.join(keys, F.col(S.YEAR).eqNullSafe(F.col("_ano"))
                         & F.col(S.STATE).eqNullSafe(F.col("_uf")), "left_semi")

    if not changes.isEmpty():
        outdated = [] if stored is None else table.folders_of(changed(stored))
        table.update(changed(rebuilt).select(*S.SILVER_COLUMNS), outdated)
    return changes
