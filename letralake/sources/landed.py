"""The listing of landed files: discovery, routing, headers and rejection.

Everything here works on the ``landed_files`` listing (one row per file),
which grows with the number of files, never with rows. Functions return
lazy DataFrames; joins against row tables are left to Catalyst and AQE,
which broadcast the listing only when its runtime size is under the
broadcast threshold and fall back to a sort-merge join beyond it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letralake import schema as S
from letralake.functions import header_names, normalize_name

LANDED_COLUMNS = ("file_id", "path", "size_bytes", "modified_at", "header_line", "file_format")


@dataclass(frozen=True)
class LandingTables:
    """The four tables that describe a landing zone.

    ``landed`` lists every landed file, ``archives`` the members of each ZIP,
    and ``indicator_rows`` / ``target_rows`` the parsed rows of the CSVs.
    """

    landed: DataFrame
    archives: DataFrame
    indicator_rows: DataFrame
    target_rows: DataFrame

    def rows(self, branch: str) -> DataFrame:
        return self.indicator_rows if branch == S.INDICATOR else self.target_rows

    @cached_property
    def catalog(self) -> DataFrame:
        """:func:`file_catalog` of ``landed``, built once per instance."""
        return file_catalog(self.landed)


def load_landing(spark: SparkSession, folder: str) -> LandingTables:
    """Open the landing tables stored as Parquet under ``folder``."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

    return LandingTables(
        landed=read("landed_files"),
        archives=read("archive_entries"),
        indicator_rows=read("literacy_rows"),
        target_rows=read("target_rows"),
    )


def discover_files(landed: DataFrame, prefix: str = "landing/",
                   suffixes: tuple[str, ...] = (".csv", ".xlsx")) -> DataFrame:
    """Files under ``prefix`` (any depth) whose name ends with a suffix.

    Comparisons are case-sensitive; zero-byte files are listed.
    """
    path = F.col("path")
    ends = F.lit(False)
    for suffix in suffixes:
        ends = ends | path.endswith(suffix)
    return landed.where(path.startswith(prefix) & ends).select("path", "size_bytes", "modified_at")


def branch_of(path: Column,
              indicator_marker: str = S.INDICATOR_MARKER,
              targets_marker: str = S.TARGETS_MARKER) -> Column:
    """Route by case-sensitive path substrings; the indicator test wins."""
    return (F.when(path.contains(indicator_marker), F.lit(S.INDICATOR))
            .when(path.contains(targets_marker), F.lit(S.TARGETS))
            .otherwise(F.lit(S.IGNORED)))


def route_by_path(landed: DataFrame) -> DataFrame:
    """One row per landed ``.csv`` with its branch (``ramo``)."""
    return (landed.where(F.col("path").endswith(".csv"))
            .select("path", branch_of(F.col("path")).alias("ramo")))


def normalize_headers(landed: DataFrame, sep: str = ";") -> DataFrame:
    """One row per CSV file and header position with raw and normalised name."""
    return (landed
            .where(F.col("path").endswith(".csv") & F.col("header_line").isNotNull())
            .select("file_id", F.posexplode(F.split("header_line", sep, -1)).alias("pos", "nome_original"))
            .select("file_id", (F.col("pos") + 1).cast("int").alias("posicao"), "nome_original",
                    normalize_name(F.col("nome_original")).alias("nome")))


def file_catalog(landed: DataFrame, sep: str = ";") -> DataFrame:
    """Per landed CSV: branch, normalised header names and rejection reason.

    ``motivo`` is null for files the cleaning accepts; otherwise ``vazio``
    (zero bytes or no header), ``sem_co_municipio`` or ``sem_ano``.
    """
    cols = header_names(F.col("header_line"), sep)
    empty = (F.col("size_bytes") == 0) | F.col("header_line").isNull()
    motivo = (F.when(empty, F.lit("vazio"))
              .when(~F.array_contains(cols, S.CODE), F.lit("sem_co_municipio"))
              .when(~F.array_contains(cols, S.YEAR), F.lit("sem_ano")))
    return (landed.where(F.col("path").endswith(".csv"))
            .select("file_id", "path", "modified_at", "size_bytes",
                    branch_of(F.col("path")).alias("ramo"),
                    F.when(F.col("header_line").isNotNull(), cols).alias("colunas"),
                    motivo.alias("motivo")))


def isolate_bad_files(landed: DataFrame) -> DataFrame:
    """Routed CSVs that cannot be cleaned, with their reason."""
    return (file_catalog(landed)
            .where(F.col("ramo").isin(S.INDICATOR, S.TARGETS) & F.col("motivo").isNotNull())
            .select("path", "ramo", "motivo"))


def accepted_files(landed: DataFrame, branch: str) -> DataFrame:
    """Files of one branch that the cleaning accepts, with their header names."""
    return (file_catalog(landed)
            .where((F.col("ramo") == branch) & F.col("motivo").isNull())
            .select("file_id", "path", "modified_at", "colunas"))


def header_variants_report(landed: DataFrame, sep: str = ";") -> DataFrame:
    """Group CSV files by branch and normalised header (in position order)."""
    cols = header_names(F.col("header_line"), sep)
    return (landed
            .where(F.col("path").endswith(".csv") & F.col("header_line").isNotNull())
            .select(branch_of(F.col("path")).alias("ramo"),
                    F.array_join(cols, ";").alias("cabecalho"),
                    (F.array_contains(cols, S.CODE) & F.array_contains(cols, S.YEAR)).alias("completo"),
                    "modified_at")
            .groupBy("ramo", "cabecalho", "completo")
            .agg(F.count("*").alias("arquivos"), F.min("modified_at").alias("primeiro"))
            .select("ramo", "cabecalho", "arquivos", "completo", "primeiro"))
