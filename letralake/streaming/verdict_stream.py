"""Announce, as files land, whether municipalities met their targets.

Each batch of landed files is cleaned and its rates and targets are added to those
known. The announcements of every municipality and year that the batch touches are
then made anew from all of its values, so a file that arrives late also corrects
earlier ones, and the order of arrival leaves no trace. As both outputs of a batch
replace what an interrupted try left, no file is repeated or lost.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from letralake import schema as S
from letralake.operators.cleaning import Cleaning
from letralake.session import checkpoint_dir
from letralake.sinks.parquet import read_parquet_folder
from letralake.sources.landed import LANDED_COLUMNS, LandingTables, accepted_files, load_landing
from letralake.streaming.landed_stream import _run, listing_files, listing_stream

KEY = [S.CODE, S.YEAR]
VALUES_DDL = ("co_municipio string, ano int, taxa double, meta double, modified_at timestamp, "
              "source_file string, lote int")
VERDICTS_DDL = ("co_municipio string, ano int, aviso int, valido_de timestamp, taxa double, meta double, "
                "atingiu_meta boolean")


def delivered_values(tables: LandingTables) -> DataFrame:
    """Every known rate and target of the landed files, with file and landing time."""
    files = tables.landed.select(F.col("path").alias(S.SOURCE_FILE), "modified_at")
    nothing = F.lit(None).cast("double")
    rates = Cleaning(tables, S.INDICATOR_SPEC).validated().select(
        *KEY, F.col(S.RATE).alias("taxa"), nothing.alias("meta"), S.SOURCE_FILE)
    targets = Cleaning(tables, S.TARGET_SPEC).validated().select(
        *KEY, nothing.alias("taxa"), F.col(S.TARGET).alias("meta"), S.SOURCE_FILE)
    return (rates.unionByName(targets).where(F.coalesce("taxa", "meta").isNotNull())
            .join(files, S.SOURCE_FILE).select(*KEY, "taxa", "meta", "modified_at", S.SOURCE_FILE))


def target_verdicts(values: DataFrame) -> DataFrame:
    """Per municipality and year, the first verdict and every reversal, in order of
    landing time. Files of one time count together, the greater path last. A key's
    window has one row per file that delivers it."""
    landed = Window.partitionBy(*KEY).orderBy("modified_at", S.SOURCE_FILE)
    times = Window.partitionBy(*KEY).orderBy("modified_at")
    known = (values.withColumns({"taxa": F.last("taxa", ignorenulls=True).over(landed),
                                 "meta": F.last("meta", ignorenulls=True).over(landed),
                                 "_seguinte": F.lead("modified_at").over(landed)})
             .where(F.col("_seguinte").isNull() | (F.col("_seguinte") > F.col("modified_at")))
             .where(F.col("taxa").isNotNull() & F.col("meta").isNotNull())
             .withColumn(S.MET, F.col("taxa") >= F.col("meta")))
    return (known.withColumn("_antes", F.lag(S.MET).over(times))
            .where(F.col("_antes").isNull() | (F.col("_antes") != F.col(S.MET)))
            .select(*KEY, F.row_number().over(times).alias("aviso"), F.col("modified_at").alias("valido_de"),
                    "taxa", "meta", S.MET))


def verdict_stream(spark: SparkSession, folder: str, tables_dir: str, work: str,
                   pattern: str = "*.parquet", files_per_batch: int = 1) -> None:
    """Follow the listings in ``folder``. A file is listed once its rows are in the
    row tables of ``tables_dir``."""
    root = work.rstrip("/")
    checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = load_landing(spark, tables_dir)
        listed = batch.select(*LANDED_COLUMNS)

        def rows(branch: str) -> DataFrame:
            ids = [r.file_id for r in accepted_files(listed, branch).select("file_id").collect()]
            return tables.rows(branch).where(F.col("file_id").isin(ids))

        arrived = replace(tables, landed=listed, indicator_rows=rows(S.INDICATOR), target_rows=rows(S.TARGETS))
        delivered_values(arrived).write.mode("overwrite").parquet(f"{root}/valores/lote={batch_id}")
        values = spark.read.schema(VALUES_DDL).parquet(f"{root}/valores")
        touched = values.where(F.col("lote") == batch_id).select(*KEY).distinct()
        (target_verdicts(values.join(touched, KEY, "left_semi"))
         .write.mode("overwrite").parquet(f"{root}/avisos/lote={batch_id}"))

    _run(listing_stream(spark, folder, pattern, files_per_batch), handle, f"{root}/_progress")


def read_verdicts(spark: SparkSession, work: str) -> DataFrame:
    """The announcements as they stand: for each key those of its last batch."""
    found = read_parquet_folder(spark, f"{work.rstrip('/')}/avisos", schema=f"{VERDICTS_DDL}, lote int")
    if found is None:
        return spark.createDataFrame([], VERDICTS_DDL)
    return (found.withColumn("_ultimo", F.max("lote").over(Window.partitionBy(*KEY)))
            .where(F.col("lote") == F.col("_ultimo")).drop("lote", "_ultimo"))


def run_verdict_stream(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    folder, pattern = listing_files(spark, tables_dir)
    verdict_stream(spark, folder, tables_dir, work, pattern)
    return read_verdicts(spark, work)
