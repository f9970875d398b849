"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("landed_files", "archive_entries", "literacy_rows", "target_rows")

# Columns whose values are the run's processing time and so never repeat.
OPEN_COLUMNS = ("processado_em", "processado_em_indicador", "processado_em_meta",
                "ingestao_timestamp", "s3_path")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalize(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in rec) for rec in df[columns].itertuples(index=False)]
    return rows


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def compare(spark_df, expected: pd.DataFrame, ordered_by: list[str] | None = None) -> list[str]:
    """Differences between the Spark result and the expected frame."""
    got = spark_frame(spark_df)
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
        return problems
    cols = [c for c in got.columns if c not in OPEN_COLUMNS]
    a, b = normalize(got, cols), normalize(expected, cols)
    if ordered_by:
        idx = [cols.index(c) for c in ordered_by]
        ka = [tuple(r[i] for i in idx) for r in a]
        kb = [tuple(r[i] for i in idx) for r in b]
        if ka != kb:
            problems.append("order differs")
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        missing = list((cb - ca).elements())[:3]
        extra = list((ca - cb).elements())[:3]
        problems.append(f"rows differ: {len(a)} vs {len(b)}; missing {missing}; extra {extra}")
    return problems
