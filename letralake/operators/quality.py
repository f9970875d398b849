"""Data-quality checks of the Bronze, Silver and Gold layers.

Each check yields rows ``(layer, check, observed, passed)``. All checks of a
table are computed in one aggregation pass (partial aggregation, one small
shuffle) and then unpivoted; a check on an absent column is skipped, not
failed, and a missing table observes 0 rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letralake import schema as S
from letralake.functions import CODE_RE

REPORT_DDL = "layer string, check string, observed bigint, passed boolean"


def report(spark: SparkSession, layer: str, agg_source: DataFrame | None,
           checks: list[tuple[str, Column, str]], gate: Column | None = None) -> DataFrame:
    """One aggregate over ``agg_source`` → one row per check.

    ``checks`` holds (name, aggregate, rule) with rule one of ``zero``,
    ``positive`` or ``at_least_2``. ``gate`` (an aggregate) drops every row
    when false, except the first check's.
    """
    if agg_source is None or not checks:
        return spark.createDataFrame([], REPORT_DDL)
    aggs = [agg.cast("bigint").alias(f"_c{i}") for i, (_, agg, _) in enumerate(checks)]
    if gate is not None:
        aggs.append(gate.alias("_gate"))
    wide = agg_source.agg(*aggs)
    rules = {"zero": lambda c: c == 0, "positive": lambda c: c > 0, "at_least_2": lambda c: c >= 2}
    rows = F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(f"_c{i}").alias("observed"),
                 rules[rule](F.col(f"_c{i}")).alias("passed"), F.lit(i).alias("_i"))
        for i, (name, _, rule) in enumerate(checks)])
    out = wide.select(*(["_gate"] if gate is not None else []), F.inline(rows))
    if gate is not None:
        out = out.where(F.col("_gate") | (F.col("_i") == 0))
    return out.select(F.lit(layer).alias("layer"), "check", "observed", "passed")


def bronze_checks(manifest: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """files_present (objects > 0) and files_nonempty (no object of size 0),
    over every stored object."""
    spark = spark or manifest.sparkSession
    return report(spark, "bronze", manifest, [
        ("files_present", F.count("*"), "positive"),
        ("files_nonempty", F.count_if(F.col("tamanho_bytes") == 0), "zero"),
    ])


def out_of_range(percentage: str) -> Column:
    return (F.col(percentage) < 0) | (F.col(percentage) > 100)


def silver_checks(silver: DataFrame | None, spark: SparkSession) -> DataFrame:
    """nonempty, then (only if Silver has rows) unique_key, code_pattern,
    not-null and range checks on the columns present."""
    if silver is None:
        return spark.createDataFrame([("silver", "nonempty", 0, False)], REPORT_DDL)
    cols = set(silver.columns)
    checks: list[tuple[str, Column, str]] = [("nonempty", F.count("*"), "positive")]
    if {S.CODE, S.YEAR} <= cols:
        checks.append(("unique_key", F.count("*") - F.count_distinct(F.struct(S.CODE, S.YEAR)), "zero"))
    if S.CODE in cols:
        checks.append(("code_pattern",
                       F.count_if(~F.coalesce(F.col(S.CODE).rlike(CODE_RE), F.lit(False))), "zero"))
    for c in (S.CODE, S.YEAR, S.RATE):
        if c in cols:
            checks.append((f"not_null_{c}", F.count_if(F.col(c).isNull()), "zero"))
    for c in (S.RATE, S.TARGET):
        if c in cols:
            checks.append((f"range_{c}", F.count_if(out_of_range(c)), "zero"))
    return report(spark, "silver", silver, checks, gate=F.count("*") > 0)


def gold_checks(datasets: Mapping[str, DataFrame | None], spark: SparkSession) -> DataFrame:
    """exists_<name> per dataset (rows > 0; missing observes 0), then
    rank_complete and min_years when their datasets have rows."""
    parts = []
    for name in S.GOLD_DATASETS:
        df = datasets.get(name)
        if df is None:
            parts.append(spark.createDataFrame([("gold", f"exists_{name}", 0, False)], REPORT_DDL))
        else:
            parts.append(report(spark, "gold", df, [(f"exists_{name}", F.count("*"), "positive")]))
    ranking = datasets.get(S.GOLD_RANKING)
    if ranking is not None and "ranking_nacional" in ranking.columns:
        parts.append(_gated_single(spark, ranking, "rank_complete",
                                   F.count_if(F.col("ranking_nacional").isNull()), "zero"))
    trend = datasets.get(S.GOLD_STATE_TREND)
    if trend is not None and S.YEAR in trend.columns:
        parts.append(_gated_single(spark, trend, "min_years", F.count_distinct(S.YEAR), "at_least_2"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _gated_single(spark: SparkSession, df: DataFrame, name: str, agg: Column, rule: str) -> DataFrame:
    """A gold check reported only when ``df`` has rows."""
    rules = {"zero": lambda c: c == 0, "at_least_2": lambda c: c >= 2}
    return (df.agg(agg.cast("bigint").alias("observed"), F.count("*").alias("_n"))
            .where(F.col("_n") > 0)
            .select(F.lit("gold").alias("layer"), F.lit(name).alias("check"), "observed",
                    rules[rule](F.col("observed")).alias("passed")))


def quality_summary(checks: DataFrame) -> DataFrame:
    """Passed and total checks and one overall verdict (true when empty)."""
    return checks.agg(
        F.count_if(F.col("passed")).alias("aprovados"),
        F.count("*").alias("total"),
        F.coalesce(F.bool_and(F.col("passed")), F.lit(True)).alias("sucesso"))
