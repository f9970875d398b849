"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letralake.llm.columns import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``node, label`` for every node of ``edges`` (``a, b``); the label
    is the component's smallest node.

    Each round hangs every neighbour of a node onto the smallest node around,
    first from the larger ends and then from all, which at least halves the
    depth of what is left. Every round's edges are aggregated before they are
    shuffled, and no node's neighbours are ever gathered in one place.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "edges")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        # Large star: neighbours above a node go to the smallest around it.
        large = (edges.select(F.col("b").alias("node"), F.col("a").alias("above"))
                 .join(least.withColumnRenamed("a", "node"), "node")
                 .select(F.col("above").alias("a"), F.col("m").alias("b")).distinct())
        # Small star: a node and its neighbours below go to the smallest of these.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                         .alias("e")).select("e.a", "e.b").where("a <> b").distinct())
        after = stored(small, "edges")
        # Done when every edge leads to a root: no node has two parents or is one.
        deep = after.join(after.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        twice = after.groupBy("a").count().where("count > 1").limit(1).count()
        edges = after
        if not deep and not twice:
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("label", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(roots)
