"""Trends and quality checks brought up to date from the Silver partitions that changed.

Published Silver consists of folders that never change once written
(:class:`letralake.sinks.snapshots.SnapshotTable`), so totals taken from a folder
stay right for as long as it exists. They are saved once per folder: sums, counts,
extremes and a bitmap of the municipality codes. A refresh reads only folders
without saved totals; trends and checks merge the totals of Silver's folders.
Merging loses nothing, so the results equal those computed from all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letralake import schema as S
from letralake.functions import is_valid_code, round_half_even
from letralake.operators.metrics import mean_of_parts, mean_parts
from letralake.operators.quality import out_of_range, report
from letralake.plans import pipeline as P
from letralake.sinks.parquet import publish_if_nonempty
from letralake.sinks.snapshots import SnapshotTable, folder_of_row

# One row per folder and range of 32,768 municipality codes (``faixa``). Codes that
# aren't seven digits have no range, but a row each, under ``outro_codigo``.
PARTS_DDL = ("pasta string, ano int, uf string, faixa bigint, outro_codigo string, soma decimal(29,10), "
             "soma_grandes double, valores bigint, minima double, maxima double, na_meta bigint, linhas bigint, "
             "taxas_fora bigint, metas_fora bigint, municipios binary")

MEAN = ("soma", "soma_grandes", "valores")
COUNTRY = "BR"


def rate_parts(silver: DataFrame) -> DataFrame:
    """The totals of every folder among these rows of published Silver."""
    valid = is_valid_code(S.CODE)
    code = F.when(valid, F.col(S.CODE)).try_cast("bigint")
    return (silver.select(folder_of_row().alias("pasta"), S.YEAR, S.STATE, S.CODE, S.RATE, S.TARGET, S.MET)
            .groupBy("pasta", S.YEAR, S.STATE, F.bitmap_bucket_number(code).alias("faixa"),
                     F.when(~valid, F.col(S.CODE)).alias("outro_codigo"))
            .agg(*[total.alias(name) for name, total in mean_parts(S.RATE).items()],
                 F.min(S.RATE).alias("minima"), F.max(S.RATE).alias("maxima"), F.count_if(F.col(S.MET)).alias("na_meta"),
                 F.count("*").alias("linhas"), F.count_if(out_of_range(S.RATE)).alias("taxas_fora"),
                 F.count_if(out_of_range(S.TARGET)).alias("metas_fora"),
                 F.bitmap_construct_agg(F.bitmap_bit_position(code)).alias("municipios")))


def refresh_rate_parts(spark: SparkSession, paths: P.LakePaths) -> list[str]:
    """Save the totals of Silver folders that have none yet; returns those folders."""
    silver, parts = P.silver_versions(spark, paths.silver), SnapshotTable(spark, paths.rate_parts)
    saved = parts.read(PARTS_DDL)
    known = set() if saved is None else {r.pasta for r in saved.select("pasta").distinct().collect()}
    new = [folder for folder in silver.folders() if folder not in known]
    if new:
        parts.update(rate_parts(silver.read_folders(S.SILVER_DDL, new)), outdated=[])
    return new


def saved_rate_parts(spark: SparkSession, paths: P.LakePaths, version: int | None = None) -> DataFrame:
    """The saved totals of the folders that make up this Silver version or the newest."""
    folders = P.silver_versions(spark, paths.silver).folders(version)
    saved = SnapshotTable(spark, paths.rate_parts).read(PARTS_DDL)
    if saved is None:
        return spark.createDataFrame([], PARTS_DDL)
    return saved.join(spark.createDataFrame([(f,) for f in folders], "pasta string"), "pasta", "left_semi")


def _merged(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Totals per ``keys`` and range or other code, in which each code counts once."""
    sums = (*MEAN, "na_meta", "linhas", "taxas_fora", "metas_fora")
    return (parts.groupBy(*keys, "faixa", "outro_codigo")
            .agg(*[F.sum(c).alias(c) for c in sums], F.min("minima").alias("minima"), F.max("maxima").alias("maxima"),
                 F.bitmap_count(F.bitmap_or_agg("municipios")).alias("municipios")))


def merged_trend(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The trend per ``keys`` (year, or state and year), as from all Silver rows."""
    for key in keys:
        parts = parts.where(F.col(key).isNotNull())
    return (_merged(parts, keys).groupBy(*keys)
            .agg(round_half_even(mean_of_parts({c: F.sum(c) for c in MEAN})).alias("taxa_media"),
                 F.min("minima").alias("taxa_minima"), F.max("maxima").alias("taxa_maxima"),
                 (F.sum("municipios") + F.count("outro_codigo")).alias("qtd_municipios"),
                 F.sum("na_meta").alias("municipios_na_meta")))


def merged_checks(parts: DataFrame) -> DataFrame:
    """The report of :func:`letralake.operators.quality.silver_checks` on all Silver
    rows. Repeated keys show in the bitmaps, so no Silver row is read or moved."""
    rows, other = F.col("linhas"), F.col("faixa").isNull()
    no_code = other & F.col("outro_codigo").isNull()

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return report(parts.sparkSession, "silver", _merged(parts, [S.YEAR]), [
        ("nonempty", total(rows), "positive"),
        ("unique_key", total(rows - F.when(other, 1).otherwise(F.col("municipios"))), "zero"),
        ("code_pattern", total(F.when(other, rows)), "zero"),
        (f"not_null_{S.CODE}", total(F.when(no_code, rows)), "zero"),
        (f"not_null_{S.YEAR}", total(F.when(F.col(S.YEAR).isNull(), rows)), "zero"),
        (f"not_null_{S.RATE}", total(rows - F.col("valores")), "zero"),
        (f"range_{S.RATE}", total(F.col("taxas_fora")), "zero"),
        (f"range_{S.TARGET}", total(F.col("metas_fora")), "zero"),
    ], gate=total(rows) > 0)


def refresh_trends(spark: SparkSession, paths: P.LakePaths) -> DataFrame:
    """Publish Gold's state trend for the newest Silver, reading only partitions that
    changed since the last refresh. Returns it with the country's own trend (``uf``
    is BR) and whether any partition of the row was read (``atualizada``)."""
    read = refresh_rate_parts(spark, paths)
    parts = saved_rate_parts(spark, paths)
    states = merged_trend(parts, [S.STATE, S.YEAR])
    publish_if_nonempty(states.orderBy(S.STATE, S.YEAR), paths.gold(S.GOLD_STATE_TREND))
    country = merged_trend(parts, [S.YEAR]).withColumn(S.STATE, F.lit(COUNTRY))
    fresh = (parts.join(spark.createDataFrame([(f,) for f in read], "pasta string"), "pasta", "left_semi")
             .select(S.YEAR, F.explode(F.array(F.lit(COUNTRY), S.STATE)).alias(S.STATE)).distinct()
             .withColumn("_lida", F.lit(True)))
    return (states.unionByName(country).join(fresh, [S.YEAR, S.STATE], "left")
            .select(*states.columns, F.col("_lida").isNotNull().alias("atualizada")))


def refresh_checks(spark: SparkSession, paths: P.LakePaths) -> DataFrame:
    """The checks of the newest Silver, reading only partitions that changed since
    the last refresh."""
    refresh_rate_parts(spark, paths)
    return merged_checks(saved_rate_parts(spark, paths))
