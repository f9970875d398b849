"""Competition ranks ("1, 2, 2, 4") without a single-partition window.

``rank() over (order by x)`` without a partition moves every row into one
task. Instead rows are first reduced to a histogram of distinct values per
group (map-side aggregation, so a hot value costs one row), the histogram
is cut into value-range buckets, and prefix sums run per bucket plus a
per-bucket offset. The rank of a row is ``1 + rows of its group with a
strictly greater value``; it is joined back on (group, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letralake.session import checkpoint_dir

# Value-range buckets of the histogram; the per-bucket offset window holds at
# most this many rows per group.
DEFAULT_BUCKETS = 512


def rows_before(hist: DataFrame, by: Sequence[str], value: str, weight: str,
                descending: bool = True, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For a histogram (``by``, ``value``, ``weight``) with one row per value,
    add ``_before``: total weight of the group's strictly greater values
    (strictly smaller if not ``descending``)."""
    by = list(by)
    fractions = [i / buckets for i in range(1, buckets)]
    # The bucket bounds are value quantiles of the histogram: at most
    # ``buckets - 1`` numbers, fetched once; rows find their bucket by a
    # binary search on the executors.
    bounds = hist.agg(F.percentile_approx(value, fractions, 10 * buckets)).first()[0] or []
    splits = [float("-inf")] + sorted(set(float(b) for b in bounds)) + [float("inf")]
    hist = _bucketize(hist.withColumn("_v", F.col(value).cast("double")), "_v", splits).drop("_v")
    order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    offsets = (hist.groupBy(*by, "_bucket").agg(F.sum(weight).alias("_in_bucket"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_in_bucket").over(Window.partitionBy(*by).orderBy(order)
                                            .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .drop("_in_bucket"))
    vorder = F.col(value).desc() if descending else F.col(value).asc()
    within = F.coalesce(
        F.sum(weight).over(Window.partitionBy(*by, "_bucket").orderBy(vorder)
                           .rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    return (hist.withColumn("_within", within)
            .join(offsets, [*by, "_bucket"])
            .withColumn("_before", F.col("_offset") + F.col("_within"))
            .drop("_bucket", "_offset", "_within"))


def _bucketize(df: DataFrame, column: str, splits: list[float]) -> DataFrame:
    """``_bucket`` = index of the split interval holding ``column``; equal
    values share a bucket and buckets grow with the value."""
    from pyspark.ml.feature import Bucketizer
    if len(splits) < 3:
        return df.withColumn("_bucket", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=column, outputCol="_bucket").transform(df)


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group and distinct non-null value (``_n``), saved, so that
    several ranks use one pass over ``df``."""
    checkpoint_dir(df.sparkSession)
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("_n")).checkpoint()


def join_rank(df: DataFrame, counts: DataFrame, value: str, by: Sequence[str] = (), out: str = "rank",
              descending: bool = True, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """:func:`competition_rank` from the :func:`value_counts` of ``df``, which
    may be by more columns than ``by``."""
    by = list(by)
    present = F.lit(True)
    for c in by:
        present = present & F.col(c).isNotNull()
    hist = counts.where(present).groupBy(*by, value).agg(F.sum("_n").alias("_n"))
    ranks = (rows_before(hist, by, value, "_n", descending, buckets)
             .select(*by, value, (F.col("_before") + 1).cast("bigint").alias(out)))
    return df.join(ranks, [*by, value], "left").select(*df.columns, out)


def competition_rank(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "rank",
                     descending: bool = True, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out`` = 1 + rows of the same ``by`` group with a strictly
    greater ``value`` (smaller if not ``descending``). Rows with a null
    value, or a null in ``by``, get a null rank and are not counted."""
    return join_rank(df, value_counts(df, value, by), value, by, out, descending, buckets)
