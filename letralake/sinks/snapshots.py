"""Parquet tables that change as a whole and keep their earlier versions.

Every change writes new files beside the old ones and then publishes a version:
a small file that lists the folders the table now consists of. Readers take the
newest version, so they see all of a change or nothing of it, and a run that
stops halfway leaves the version before in place. Partitions that a change
doesn't touch are listed again, not written again::

    <path>/dados/escrita=<run>/<partition folders>   data files, never changed
    <path>/versoes/00000001                          folders of the first version

Two runs that publish at the same time both write version ``n``; the second one
fails and changes nothing. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letralake.sinks.parquet import fs_and_path

WRITE = "escrita"


def folder_of_row() -> Column:
    """The folder that a row of :meth:`SnapshotTable.read` comes from."""
    encoded = F.regexp_extract("_metadata.file_path", rf"/dados/({WRITE}=.*)/[^/]*$", 1)
    # A plus sign stands for itself in locations.
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


class VersionConflict(RuntimeError):
    """Another run has published this version."""


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, partition_cols: Sequence[str] = ()):
        self.spark, self.path, self.partition_cols = spark, path.rstrip("/"), tuple(partition_cols)

    def versions(self) -> list[int]:
        """Numbers of the published versions, oldest first."""
        fs, folder = fs_and_path(self.spark, f"{self.path}/versoes")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n) for n in names if n.isdigit())

    def folders(self, version: int | None = None) -> list[str]:
        """The folders, below ``dados``, of this version or the newest."""
        published = self.versions()
        if not published:
            return []
        fs, file = fs_and_path(self.spark, f"{self.path}/versoes/{version or published[-1]:08d}")
        source = fs.open(file)
        try:
            return bytes(source.readAllBytes()).decode().splitlines()
        finally:
            source.close()

    def read(self, schema: str | StructType, version: int | None = None) -> DataFrame | None:
        """This version or the newest as a table; None if nothing is published."""
        if not self.versions():
            return None
        return self.read_folders(schema, self.folders(version))

    def read_folders(self, schema: str | StructType, folders: Sequence[str]) -> DataFrame:
        """Only the rows of these folders."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        found = (self.spark.read.schema(schema).option("basePath", f"{self.path}/dados")
                 .parquet(*[f"{self.path}/dados/{f}" for f in folders]))
        return found.select(*[c for c in found.columns if c != WRITE])

    def replace(self, rows: DataFrame) -> int:
        """Publish a version that consists of these rows only."""
        return self._publish(self._write(rows))

    def update(self, rows: DataFrame, outdated: Iterable[str]) -> int:
        """Publish a version in which ``rows`` take the place of these folders of
        the newest one (:meth:`folders_of`); all others stay as they are."""
        outdated = set(outdated)
        return self._publish([f for f in self.folders() if f not in outdated] + self._write(rows))

    def folders_of(self, rows: DataFrame) -> list[str]:
        """The folders that rows of :meth:`read` come from, one for each partition."""
        return [r.f for r in rows.select(folder_of_row().alias("f")).distinct().collect()]

    def _write(self, rows: DataFrame) -> list[str]:
        """Write these rows to new folders, and return those."""
        run = f"{WRITE}={uuid.uuid4().hex}"
        target = f"{self.path}/dados/{run}"
        if self.partition_cols:
            rows = rows.hint("rebalance", *self.partition_cols)
        rows.write.partitionBy(*self.partition_cols).parquet(target)
        if not self.partition_cols:
            return [run]
        fs, pattern = fs_and_path(self.spark, target + "/*=*" * len(self.partition_cols))
        depth = len(self.partition_cols)
        return ["/".join([run, *s.getPath().toString().split("/")[-depth:]]) for s in fs.globStatus(pattern) or []]

    def _publish(self, folders: list[str]) -> int:
        version = (self.versions() or [0])[-1] + 1
        fs, draft = fs_and_path(self.spark, f"{self.path}/versoes/_{uuid.uuid4().hex}")
        sink = fs.create(draft, False)
        sink.write("\n".join(folders).encode())
        sink.close()
        final = fs_and_path(self.spark, f"{self.path}/versoes/{version:08d}")[1]
        # Renaming makes the whole list appear at once.
        if fs.exists(final) or not fs.rename(draft, final):
            raise VersionConflict(f"version {version} of {self.path} was published by another run")
        return version
