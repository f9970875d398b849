"""Remove lines that many sites share.

A line's spread is the number of distinct sites it appears on. One sketch
per line estimates it; sketches merge in the aggregation, so that a line on
every page costs no more than any other. Where the estimate is too close to
the threshold to decide, the sites are counted exactly.

Lines are compared without white space around them; blank lines are never
removed. A null site is a site of its own. Null texts stay null. Rows that
repeat are cleaned alike and all kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake.llm.columns import packed, stored, unpacked

# Distinct sites that make a line boilerplate.
MIN_SITES = 10
# Sketches of 2**12 registers: a standard error of 1.04 / 64.
LOG_REGISTERS = 12
# Estimates this many standard errors from the threshold are decided.
SURE = 5


def _line_hashes(text: Column) -> Column:
    """The hash of every line; null for blank ones."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(
        F.length(F.btrim(line, F.lit(" \t\r\f\v"))) > 0, F.xxhash64(F.btrim(line, F.lit(" \t\r\f\v")))))


def widespread_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source",
                     min_sites: int = MIN_SITES) -> DataFrame:
    """Rows ``line``: the hashes of lines on at least ``min_sites`` sites."""
    site = F.coalesce(F.col(site_col).cast("string"), F.lit("\0"))
    lines = (docs.select(site.alias("site"), F.explode(F.array_distinct(_line_hashes(F.col(text_col)))).alias("line"))
             .where(F.col("line").isNotNull()))
    band = max(1.0, SURE * 1.04 / math.sqrt(2 ** LOG_REGISTERS) * min_sites)
    spread = stored(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", LOG_REGISTERS)).alias("sites"))
        .where(F.col("sites") >= min_sites - band), "line-spread")
    near = spread.where(F.col("sites") <= min_sites + band).select("line")
    counted = (lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
               .where(F.col("count") >= min_sites).select("line"))
    return spread.where(F.col("sites") > min_sites + band).select("line").union(counted)


def remove_widespread_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source",
                            min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` sites share, and
    ``lines_removed``. A column of that name is replaced."""
    docs = docs.drop("lines_removed")
    text = F.col(text_col)
    wide = stored(widespread_lines(docs, text_col, site_col, min_sites), "wide-lines")
    # By the hash of the text: copies of a document need its lines only once.
    found = (docs.select(F.xxhash64(text).alias("of_text"),
                         F.explode(F.array_distinct(_line_hashes(text))).alias("line"))
             .join(wide, "line", "left_semi")
             .groupBy("of_text").agg(F.collect_set("line").alias("wide_lines")))
    text = F.col("row")[text_col]
    hashes = F.arrays_zip(F.split(text, "\n").alias("line"), _line_hashes(text).alias("hash"))
    kept = F.filter(hashes, lambda x: x["hash"].isNull() | ~F.array_contains("wide_lines", x["hash"]))
    joined = packed(docs).join(found, F.xxhash64(text) == F.col("of_text"), "left")
    cleaned = F.when(F.col("wide_lines").isNotNull(), F.transform(kept, lambda x: x["line"]))
    return (joined.withColumn("kept_lines", cleaned)
            .select(*unpacked(docs.columns, **{text_col: F.coalesce(F.array_join("kept_lines", "\n"), text)}),
                    F.coalesce(F.size(F.split(text, "\n")) - F.size(F.when(
                        F.col("kept_lines").isNotNull(), F.col("kept_lines"))), F.lit(0)).alias("lines_removed")))
