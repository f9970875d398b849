"""Session settings and the shared work folder.

Jobs that write (Silver, Gold, Bronze, manifests, stream progress) need a
folder every executor can reach. On a cluster that is the folder named in
``spark.checkpoint.dir``; it is read from the running session and only set
here when the session has none (local runs and tests).
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: AQE for runtime join selection, partition
# coalescing and skew splitting; UTC so timestamps mean the same everywhere.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app: str = "letralake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above and the web UI off."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder. A session on one machine that names none
    gets one under the system temp folder; on a cluster that is an error, as
    executors could not share it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="letralake-ckpt-"))
    return sc.getCheckpointDir()


_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def small_partitions(spark: SparkSession) -> Iterator[None]:
    """Shuffles of what runs in this block have partitions of 16 MB at most, rather
    than the usual 64 MB or what the session sets.

    Shuffled rows of a few numbers take some fifteen times their size in memory once
    they are sorted or aggregated.
    """
    before = spark.conf.get(_PARTITION_SIZE, None)
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before or "64m")
    spark.conf.set(_PARTITION_SIZE, str(min(size, 16 << 20)))
    try:
        yield
    finally:
        spark.conf.unset(_PARTITION_SIZE) if before is None else spark.conf.set(_PARTITION_SIZE, before)


def saved(rows: DataFrame) -> DataFrame:
    """These rows, computed now in small partitions and kept in the checkpoint folder,
    for results that several later steps read."""
    checkpoint_dir(rows.sparkSession)
    with small_partitions(rows.sparkSession):
        return rows.checkpoint()


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/letralake/{name}-{uuid.uuid4().hex[:12]}"


# Shuffle files go once a query ends, rather than when the driver collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as a table in the shared checkpoint folder and read
    back, so that later steps neither recompute nor depend on one executor.
    The shuffle files behind them are deleted."""
    spark: SparkSession = df.sparkSession
    folder = work_folder(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(folder)
    table.stored_in = folder
    return table
