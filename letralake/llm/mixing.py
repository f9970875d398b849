"""Mix sources to target weights by Poisson replication.

Each source has a target share of the mixed corpus, so each of its documents
should appear ``rate`` times on average. The number of copies is drawn from
a Poisson distribution of that mean by inverting it at a number between 0
and 1 that comes from a hash of the document's id and the seed. The draw
needs no state and gives the same copies on every run and partitioning.

Null sources form a source of their own. Rows that repeat an id get the same
number of copies; a row without an id is drawn by its text. Empty and null
texts count one character, so that they have a size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake.llm.columns import sent_if_small, stored

# Largest mean drawn at once; a higher rate is the sum of several draws, as
# exp(-mean) would otherwise reach zero.
LARGEST_MEAN = 64.0
# Steps of the inversion: beyond them lies less than 2**-53 of a distribution
# with the largest mean.
STEPS = int(LARGEST_MEAN + 10 * math.sqrt(LARGEST_MEAN) + 30)


def source_rates(docs: DataFrame, weights: DataFrame | None = None, text_col: str = "text",
                 source_col: str = "source", smoothing: float = 0.5) -> DataFrame:
    """Rows ``mixed_source, rate``: mean copies that bring every source to
    its share while the corpus keeps its size.

    ``weights`` has ``source`` and ``weight``; sources it does not list get
    none. Without it a source's weight is its size to the power
    ``smoothing``, which lifts small sources.
    """
    sizes = (docs.groupBy(F.col(source_col).alias("mixed_source"))
             .agg(F.sum(F.greatest(F.lit(1), F.coalesce(F.length(text_col), F.lit(1))))
                  .cast("double").alias("size")))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        w = weights.groupBy(F.col("source").alias("w_source")).agg(F.max("weight").alias("weight"))
        weighted = (sizes.join(w, F.col("mixed_source").eqNullSafe(F.col("w_source")), "left")
                    .select("mixed_source", "size",
                            F.greatest(F.lit(0.0), F.coalesce("weight", F.lit(0.0))).alias("weight")))
    totals = weighted.agg(F.sum("size").alias("total"), F.sum("weight").alias("weights"))
    total, all_weights = totals.first() or (None, None)
    if not all_weights:
        return weighted.select("mixed_source", F.lit(0.0).alias("rate"))
    return weighted.select("mixed_source", (F.col("weight") / F.lit(float(all_weights))
                                            * F.lit(float(total)) / F.col("size")).alias("rate"))


def _uniform(seed: int, *parts: Column) -> Column:
    """A number above 0 and below 1 from a hash of these columns."""
    top = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11).cast("double")
    return (top + 0.5) / F.lit(float(2 ** 53))


def _poisson(mean: Column, u: Column) -> Column:
    """The smallest count whose cumulative probability reaches ``u``."""
    start = F.struct(F.lit(0).alias("k"), F.exp(-mean).alias("p"), F.exp(-mean).alias("upto"))

    def step(acc: Column, i: Column) -> Column:
        p = acc["p"] * mean / i
        return F.when(acc["upto"] >= u, acc).otherwise(
            F.struct(i.cast("int").alias("k"), p.alias("p"), (acc["upto"] + p).alias("upto")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda acc: acc["k"])


def copies(rate: Column, seed: int, *identity: Column) -> Column:
    """How often a row with this rate appears in the mix."""
    draws = F.greatest(F.lit(1), F.ceil(rate / F.lit(LARGEST_MEAN)).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0),
                       lambda n, i: n + _poisson(rate / draws, _uniform(seed, i, *identity)))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                smoothing: float = 0.5) -> DataFrame:
    """The mixed corpus in global random order: the columns of ``docs`` and
    ``copy_no``, from 1. A column of that name in ``docs`` is replaced."""
    docs = docs.drop("copy_no")
    # A few sources are sent to the documents, which then move only once.
    rates = sent_if_small(stored(source_rates(docs, weights, text_col, source_col, smoothing), "rates"))
    doc = docs.select(F.struct(*docs.columns).alias("doc"))  # keeps clear of the names used here
    row_id = F.col("doc")[id_col]
    identity = (row_id, F.when(row_id.isNull(), F.col("doc")[text_col]))
    counted = (doc.join(rates, F.col("doc")[source_col].eqNullSafe(F.col("mixed_source")))
               .select("doc", copies(F.col("rate"), seed, *identity).alias("n"))
               .where(F.col("n") > 0))
    repeated = counted.select("doc", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy_no"))
    order = F.xxhash64(F.lit(seed + 1), F.col("copy_no"), *identity)
    return repeated.orderBy(order, row_id, "copy_no").select("doc.*", "copy_no")
