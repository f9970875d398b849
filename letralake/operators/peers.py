"""Compare each municipality with those of similar size, without pairing them.

Municipalities are numbered by size, so peers are a range of numbers. Every number
lies in one block per power of two, and every range is made of at most two blocks
of each size. Counts and sums per block then answer all ranges exactly, with work
that grows as n log n however many peers there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake import schema as S
from letralake.operators.cleaning import Cleaning
from letralake.operators.ranking import rows_before
from letralake.session import checkpoint_dir
from letralake.sources.landed import LandingTables

STUDENTS = "qt_alunos_avaliados"
BLOCK = ["_nivel", "_bloco"]


def latest_results(tables: LandingTables) -> DataFrame:
    """One row per municipality of the latest year in all cleaned results, with rate
    and students of the file that landed last among those that have both."""
    kept = Cleaning(tables, S.INDICATOR_SPEC).validated().select(S.CODE, S.YEAR, STUDENTS, S.RATE, S.SOURCE_FILE)
    files = tables.landed.select(F.col("path").alias(S.SOURCE_FILE), "modified_at")
    newest = F.max_by(F.struct(STUDENTS, S.RATE), F.struct("modified_at", S.SOURCE_FILE))
    return (kept.where((F.col(S.YEAR) == kept.agg(F.max(S.YEAR)).scalar())
                       & F.col(STUDENTS).isNotNull() & F.col(S.RATE).isNotNull())
            .join(files, S.SOURCE_FILE).groupBy(S.CODE, S.YEAR).agg(newest.alias("_linha"))
            .select(S.CODE, S.YEAR, "_linha.*"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``_n``, how many rows are smaller, and the range ``_de`` to ``_ate`` (not
    included) of the numbers that rows within a tenth of the own size have."""
    # Ten times the size, so that bounds of whole numbers are whole.
    sizes = rows.groupBy(STUDENTS).agg(F.count("*").alias("_linhas"))
    own, low, high = (F.col(STUDENTS) * factor for factor in (10, 9, 11))
    marks = (sizes.select(F.explode(F.array(F.struct(own.alias("_valor"), F.col("_linhas").alias("_peso")),
                                            F.struct(low.alias("_valor"), F.lit(0).cast("bigint").alias("_peso")),
                                            F.struct(high.alias("_valor"), F.lit(0).cast("bigint").alias("_peso")))))
             .select("col.*").groupBy("_valor").agg(F.sum("_peso").alias("_peso")).checkpoint())
    smaller = rows_before(marks, [], "_valor", "_peso", descending=False).checkpoint()

    def position(name: str, count: Column) -> DataFrame:
        return smaller.select(F.col("_valor").alias(f"_v{name}"), count.alias(name))

    before = F.col("_before")
    return (rows.withColumns({"_v_n": own, "_v_de": low, "_v_ate": high})
            .join(position("_n", before), "_v_n").join(position("_de", before), "_v_de")
            .join(position("_ate", before + F.col("_peso")), "_v_ate").drop("_v_n", "_v_de", "_v_ate"))


def peer_comparison(results: DataFrame) -> DataFrame:
    """Per municipality, its peers (others whose number of students is within a tenth
    of its own), their mean rate, and how many have a greater one.

    ``results`` has one row per municipality, with students and rate."""
    checkpoint_dir(results.sparkSession)
    rows = _numbered(results.checkpoint()).checkpoint()
    levels = F.sequence(F.lit(0), F.lit(max(rows.count(), 1).bit_length()))

    def shifted(value: Column) -> Column:
        return F.floor(value / F.pow(F.lit(2), F.col("_nivel"))).cast("bigint")

    points = (rows.select("_n", S.RATE, F.explode(levels).alias("_nivel"))
              .select("_nivel", shifted(F.col("_n")).alias("_bloco"), S.RATE))
    # The blocks of a range: where it starts or ends at an odd block of a size, that
    # block is no half of a larger one inside the range.
    first, end = -shifted(-F.col("_de")), shifted(F.col("_ate"))
    ranges = (rows.select(S.CODE, S.RATE, "_de", "_ate", F.explode(levels).alias("_nivel"))
              .withColumns({"_primeiro": first, "_fim": end}).where("_primeiro < _fim")
              .select(S.CODE, S.RATE, "_nivel", F.explode(F.array_compact(F.array(
                  F.when(F.col("_primeiro") % 2 == 1, F.col("_primeiro")),
                  F.when(F.col("_fim") % 2 == 1, F.col("_fim") - 1)))).alias("_bloco")).checkpoint())
    hist = (points.withColumn("_peso", F.lit(1)).unionByName(ranges.drop(S.CODE).withColumn("_peso", F.lit(0)))
            .groupBy(*BLOCK, S.RATE).agg(F.sum("_peso").alias("_peso")).checkpoint())
    above = rows_before(hist, BLOCK, S.RATE, "_peso").select(*BLOCK, S.RATE, "_before")
    totals = hist.groupBy(*BLOCK).agg(F.sum("_peso").alias("_linhas"),
                                      F.sum(F.col(S.RATE) * F.col("_peso")).alias("_soma"))
    found = (ranges.join(above, [*BLOCK, S.RATE]).join(totals, BLOCK).groupBy(S.CODE)
             .agg(F.sum("_linhas").alias("_linhas"), F.sum("_soma").alias("_soma"), F.sum("_before").alias("_acima")))
    # A municipality lies in its own range, but is no peer of its own.
    peers = F.coalesce(F.col("_linhas") - 1, F.lit(0))
    return (rows.join(found, S.CODE, "left").withColumn("pares", peers)
            .select(S.CODE, S.YEAR, STUDENTS, S.RATE, "pares",
                    F.when(F.col("pares") > 0, (F.col("_soma") - F.col(S.RATE)) / F.col("pares")).alias("taxa_media_pares"),
                    F.coalesce("_acima", F.lit(0)).cast("bigint").alias("pares_acima")))
