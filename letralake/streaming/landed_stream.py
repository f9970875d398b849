"""Structured Streaming over file arrivals.

The stream carries the *listing* of landed files (one row per file), never
loose rows, so every micro-batch holds whole files: the cleaning of a file
reads all of its rows at once from the row table, and each step of the
cleaning is scoped to one file, so a late file never changes the output of
earlier ones.

Exactly once: each micro-batch writes its output to ``lote=<batch id>``
with overwrite. The stream's checkpoint commits offsets before a batch
runs, so after a stop the unfinished batch is replayed with the same id and
the same files, and overwrites its own folder instead of adding a copy.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letralake import schema as S
from letralake.operators.cleaning import clean_indicator
from letralake.session import checkpoint_dir
from letralake.sinks.parquet import fs_and_path, read_parquet_folder
from letralake.sources import bronze as B
from letralake.sources.landed import LANDED_COLUMNS, accepted_files, load_landing


# Columns of a landed-file listing.
LISTING_DDL = ("file_id bigint, path string, size_bytes bigint, modified_at timestamp, "
               "header_line string, file_format string")


def listing_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   files_per_batch: int = 1) -> DataFrame:
    """Stream the listing Parquet files matching ``pattern`` in ``folder``
    as they appear, oldest first. The schema is fixed, so the stream can
    start before the first listing lands."""
    return (spark.readStream.schema(LISTING_DDL)
            .option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(folder))


def listing_files(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Folder and name pattern of the files that hold the ``landed_files`` table,
    which is one Parquet file or a folder of them."""
    fs, table = fs_and_path(spark, f"{tables_dir.rstrip('/')}/landed_files.parquet")
    return (table.toString(), "*.parquet") if fs.getFileStatus(table).isDirectory() else (tables_dir, table.getName())


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def manifest_stream(spark: SparkSession, folder: str, work: str, pattern: str = "*.parquet",
                    files_per_batch: int = 1) -> None:
    """Keep a manifest current from a stream of landed-file listings."""
    root = work.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = B.ingest_manifest(batch, f"{root}/bronze")
        rows.write.mode("overwrite").parquet(f"{root}/manifest/lote={batch_id}")

    _run(listing_stream(spark, folder, pattern, files_per_batch), handle, f"{root}/_progress")


def read_streamed_manifest(spark: SparkSession, work: str) -> DataFrame:
    """The manifest written by :func:`manifest_stream`, one row per key
    (the latest ingestion wins if a key was landed twice)."""
    from pyspark.sql import Window
    rows = spark.read.parquet(f"{work.rstrip('/')}/manifest")
    latest = Window.partitionBy("fonte", "arquivo").orderBy(F.col("ingestao_timestamp").desc(),
                                                            F.col("lote").desc())
    return (rows.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
            .select(*B.MANIFEST_COLUMNS))


def run_manifest_stream(spark: SparkSession, folder: str, work: str,
                        pattern: str = "*.parquet") -> DataFrame:
    manifest_stream(spark, folder, work, pattern)
    return read_streamed_manifest(spark, work)


def cleaning_stream(spark: SparkSession, folder: str, tables_dir: str, work: str,
                    pattern: str = "*.parquet", files_per_batch: int = 1) -> None:
    """Clean indicator files as their listing rows arrive, each whole, once.

    Every batch reads the rows of its files from the row table in ``tables_dir`` as
    it then is. Files whose rows have not arrived yet wait in ``espera``. They are
    tried again with every later batch and at the end of every start, also when no
    new listing has come. One that has only a header stays there.
    """
    root = work.rstrip("/")
    checkpoint_dir(spark)

    def clean(listed: DataFrame, name: str) -> None:
        tables = load_landing(spark, tables_dir)
        files = accepted_files(listed, S.INDICATOR).select("file_id")
        rows = tables.indicator_rows.where(F.col("file_id").isin([r.file_id for r in files.collect()]))
        # Saved, so that both outputs agree on what has arrived.
        arrived = rows.select("file_id").distinct().checkpoint()
        ready = replace(tables, landed=listed.join(arrived, "file_id", "left_semi"), indicator_rows=rows)
        clean_indicator(ready).write.mode("overwrite").parquet(f"{root}/limpo/{name}")
        # Last, so that after a stop the same files are tried under the same name.
        (listed.join(files, "file_id", "left_semi").join(arrived, "file_id", "left_anti")
         .select(*LANDED_COLUMNS).write.mode("overwrite").parquet(f"{root}/espera/{name}"))

    def tries() -> list[tuple[int, int]]:
        """Batches and how often their waiting files were tried again, in order."""
        fs, folder = fs_and_path(spark, f"{root}/espera")
        found = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        done = [p.getName().removeprefix("lote=").split("_") for p in found if fs.exists(p.suffix("/_SUCCESS"))]
        return sorted((int(batch), int(again[0]) if again else 0) for batch, *again in done)

    def waiting(batch: int, again: int) -> DataFrame | None:
        return read_parquet_folder(spark, f"{root}/espera/lote={batch}" + (f"_{again}" if again else ""), schema=LISTING_DDL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = [t for t in tries() if t[0] < batch_id]
        waited = waiting(*before[-1]) if before else None
        listed = batch.select(*LANDED_COLUMNS)
        clean(listed if waited is None else listed.unionByName(waited), f"lote={batch_id}")

    _run(listing_stream(spark, folder, pattern, files_per_batch), handle, f"{root}/_progress")
    if not tries():
        return
    batch, again = tries()[-1]
    waited = waiting(batch, again)
    if waited is not None:
        rows = load_landing(spark, tables_dir).indicator_rows
        ids = [r.file_id for r in waited.select("file_id").collect()]
        if ids and not rows.where(F.col("file_id").isin(ids)).isEmpty():
            clean(waited, f"lote={batch}_{again + 1}")


def read_streamed_clean(spark: SparkSession, work: str) -> DataFrame:
    found = read_parquet_folder(spark, f"{work.rstrip('/')}/limpo")
    return spark.createDataFrame([], _CLEAN_DDL) if found is None else found.select(*S.INDICATOR_SPEC.output)


_CLEAN_DDL = ("co_municipio string, no_municipio string, uf string, ano int, "
              "taxa_alfabetizacao double, observacao string, qt_alunos_avaliados double, "
              "tx_participacao double, media_proficiencia double, processado_em timestamp")


def run_cleaning_stream(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    folder, pattern = listing_files(spark, tables_dir)
    cleaning_stream(spark, folder, tables_dir, work, pattern)
    return read_streamed_clean(spark, work)
