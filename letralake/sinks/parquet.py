"""Parquet sinks and the SQL catalog over the lake.

Partitioned writes use dynamic partition overwrite: a run replaces only the
partitions its output contains. Spark stages the files of every task and, at
job commit, deletes each old partition and moves the new one into place. A job
stopped before that changes nothing; one stopped during it may leave a
partition missing until a rerun writes it.
Before the write, rows are rebalanced on the partition columns: AQE splits
a partition that is too large (a hot state) over several tasks and merges
small ones, so no single task writes a third of the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class LayoutConflict(RuntimeError):
    """Raised instead of mixing flat and partitioned files in one folder."""


def fs_and_path(spark: SparkSession, path: str):
    """The Hadoop file system of this location, and the location as its path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def folder_layout(spark: SparkSession, path: str) -> str:
    """``missing``, ``empty``, ``flat`` (data files at the top level) or
    ``partitioned`` (``col=value`` folders)."""
    fs, hpath = fs_and_path(spark, path)
    if not fs.exists(hpath):
        return "missing"
    flat = partitioned = False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory() and "=" in name:
            partitioned = True
        elif status.isFile():
            flat = True
    if flat and partitioned:
        return "mixed"
    return "partitioned" if partitioned else ("flat" if flat else "empty")


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write Parquet in ``col=value`` folders, replacing only the partitions
    present in ``df``. Null partition values go to Spark's default
    partition. Refuses a folder that holds flat data."""
    spark = df.sparkSession
    if folder_layout(spark, path) in ("flat", "mixed"):
        raise LayoutConflict(f"{path} holds unpartitioned data; refusing to add partitions")
    (df.hint("rebalance", *partition_cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_unpartitioned(df: DataFrame, path: str) -> None:
    """Replace the folder's content with one flat Parquet dataset. Refuses a
    folder that holds partitioned data."""
    spark = df.sparkSession
    if folder_layout(spark, path) in ("partitioned", "mixed"):
        raise LayoutConflict(f"{path} holds partitioned data; refusing to write flat files")
    df.write.mode("overwrite").parquet(path)


def write_table(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> str:
    """Partitioned write when every requested column exists, else flat.
    Returns the layout used."""
    if partition_cols and all(c in df.columns for c in partition_cols):
        write_partitioned(df, path, partition_cols)
        return "partitioned"
    write_unpartitioned(df, path)
    return "flat"


def publish_if_nonempty(df: DataFrame, path: str, nonempty: bool | None = None) -> int:
    """Write ``df`` to ``path`` unless it is empty; return its row count.

    An empty dataset writes nothing, so earlier output stays in place. A
    caller that knows the answer from cheaper facts passes ``nonempty`` and
    saves the emptiness probe. The count is read back from the written
    files' Parquet footers, so the dataset is not computed a second time.
    """
    if nonempty is None:
        nonempty = not df.isEmpty()
    if not nonempty:
        return 0
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def read_parquet_folder(spark: SparkSession, path: str, schema: str | StructType | None = None,
                        missing_ok: bool = True) -> DataFrame | None:
    """Read every Parquet file under ``path`` as one table; ``None`` when the
    folder is missing or holds no data and ``missing_ok``."""
    if folder_layout(spark, path) in ("missing", "empty"):
        if missing_ok:
            return None
        raise FileNotFoundError(path)
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def register_tables(spark: SparkSession, database: str,
                    tables: Mapping[str, tuple[str, Sequence[str]]]) -> DataFrame:
    """Register each (path, partition columns) as an external Parquet table
    in ``database``, discover its partitions, and report per table the
    partitions and rows seen through the catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    reports = []
    for name, (path, partition_cols) in tables.items():
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        if partition_cols:
            spark.catalog.recoverPartitions(f"{database}.{name}")
        table = spark.table(f"{database}.{name}")
        parts = (F.count_distinct(F.struct(*partition_cols)) if partition_cols else F.lit(0))
        reports.append(table.agg(parts.cast("bigint").alias("particoes"),
                                 F.count("*").alias("linhas"))
                       .select(F.lit(name).alias("tabela"), "particoes", "linhas"))
    if not reports:
        return spark.createDataFrame([], "tabela string, particoes bigint, linhas bigint")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def sql_over_lake(spark: SparkSession, statements: Mapping[str, str], out_root: str) -> DataFrame:
    """Run each named SQL statement over the catalog and save its result
    under ``out_root/<name>``; report the folder and row count of each."""
    rows = []
    for name, text in statements.items():
        target = f"{out_root.rstrip('/')}/{name}"
        spark.sql(text).write.mode("overwrite").parquet(target)
        rows.append((name, target, spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, "consulta string, pasta string, linhas bigint")
