"""Integration with targets and the analytical datasets built on Silver.

All aggregates here are algebraic or two-phase (partial aggregation before
the shuffle), ranks use the histogram ranking of :mod:`ranking`, and the
"latest year" is a scalar subquery, so on a year-partitioned Silver table
only the latest partitions are scanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letralake import schema as S
from letralake.functions import NOT_INFORMED, round_half_even, strip
from letralake.operators.ranking import join_rank, value_counts


def left_join_suffixed(left: DataFrame, right: DataFrame, keys: Sequence[str] = (S.CODE, S.YEAR),
                       suffixes: tuple[str, str] = ("_indicador", "_meta"),
                       shared: Sequence[str] = (S.STATE, S.NAME)) -> DataFrame:
    """Left outer equi-join; non-key columns present on both sides get the
    suffixes. Columns keep left-then-right order. For each name in
    ``shared`` present on both sides, an unsuffixed column is added that
    prefers the left value, so state outputs still find it."""
    keys = list(keys)
    overlap = [c for c in left.columns if c in right.columns and c not in keys]
    lname = {c: (c + suffixes[0] if c in overlap else c) for c in left.columns}
    rname = {c: (c + suffixes[1] if c in overlap else c) for c in right.columns if c not in keys}
    lhs = left.select(*[F.col(c).alias(n) for c, n in lname.items()])
    rhs = right.select(*keys, *[F.col(c).alias(n) for c, n in rname.items()])
    joined = lhs.join(rhs, keys, "left")
    order = list(lname.values())
    extra = {c: F.coalesce(F.col(lname[c]), F.col(rname[c])) for c in shared if c in overlap}
    if extra:
        joined = joined.withColumns(extra)
        order = [c for c in order if c in keys] + list(extra) + [c for c in order if c not in keys]
    return joined.select(*order, *rname.values())


def integrate(indicator: DataFrame, targets: DataFrame, unknown_as_null: bool = False) -> DataFrame:
    """Cleaned indicator rows left-joined to cleaned targets on (code, year),
    with the gap to target and whether it was met.

    A missing gap counts as not met unless ``unknown_as_null`` keeps it null.
    """
    joined = left_join_suffixed(indicator, targets)
    gap = F.col(S.RATE) - F.col(S.TARGET)
    met = gap >= 0
    return joined.withColumns({
        S.GAP: gap,
        S.MET: met if unknown_as_null else F.coalesce(met, F.lit(False)),
    })


def unmatched_targets(indicator: DataFrame, targets: DataFrame) -> DataFrame:
    """Cleaned targets whose (code, year) has no cleaned result."""
    return (targets.join(indicator.select(S.CODE, S.YEAR), [S.CODE, S.YEAR], "left_anti")
            .select(S.CODE, S.YEAR, S.TARGET))


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[c for c in columns if c in df.columns])


def latest_year(silver: DataFrame) -> Column:
    """The greatest year in all of Silver, as a scalar subquery."""
    return silver.agg(F.max(S.YEAR)).scalar()


def latest_period(silver: DataFrame) -> DataFrame:
    """Rows of the table-wide latest year (not each municipality's own)."""
    return silver.where(F.col(S.YEAR) == latest_year(silver))


GOLD_MUNICIPALITY_COLUMNS = (S.CODE, S.NAME, S.STATE, S.YEAR, S.RATE, S.TARGET, S.GAP, S.MET)


def gold_municipality_year(silver: DataFrame) -> DataFrame:
    """Every Silver row's code, name, state, year, rate, target, gap, flag."""
    return select_existing(silver, GOLD_MUNICIPALITY_COLUMNS)


def mean_parts(column: str) -> dict[str, Column]:
    """Aggregates that give a mean (:func:`mean_of_parts`) and can be summed up over
    parts of a group: the sum in decimals, which doesn't depend on the order of rows,
    the sum of the values from a billion on, which decimals have no room for, and the count."""
    small = F.col(column).try_cast("decimal(19,10)")
    return {"soma": F.sum(small), "soma_grandes": F.sum(F.when(small.isNull(), F.col(column))), "valores": F.count(column)}


def mean_of_parts(parts: dict[str, Column]) -> Column:
    """The mean; null without values. Halves of a later rounding come out the same
    on every run and partitioning."""
    n = F.nullif(parts["valores"], F.lit(0))
    small = F.coalesce(parts["soma"], F.lit(0)).cast("decimal(32,10)") / n.cast("decimal(14,0)")
    return small.cast("double") + F.coalesce(parts["soma_grandes"], F.lit(0.0)) / n


def _rate_summary(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    met = (F.count_if(F.col(S.MET)) if S.MET in silver.columns else F.count(S.CODE))
    return (silver.where(present).groupBy(*keys).agg(
        round_half_even(mean_of_parts(mean_parts(S.RATE))).alias("taxa_media"),
        F.min(S.RATE).alias("taxa_minima"),
        F.max(S.RATE).alias("taxa_maxima"),
        F.count_distinct(S.CODE).alias("qtd_municipios"),
        met.alias("municipios_na_meta")))


def gold_state_trend(silver: DataFrame) -> DataFrame:
    """Per state and year: rounded mean, min and max rate, distinct
    municipalities and rows that met their target; ordered by state, year."""
    if S.STATE not in silver.columns or S.YEAR not in silver.columns:
        return silver.sparkSession.createDataFrame([], _STATE_TREND_DDL)
    return _rate_summary(silver, [S.STATE, S.YEAR]).orderBy(S.STATE, S.YEAR)


_STATE_TREND_DDL = ("uf string, ano int, taxa_media double, taxa_minima double, "
                    "taxa_maxima double, qtd_municipios bigint, municipios_na_meta bigint")


def national_trend(silver: DataFrame) -> DataFrame:
    """The same summary per year over all states."""
    return _rate_summary(silver, [S.YEAR]).orderBy(S.YEAR)


def status_label(flag: Column) -> Column:
    return (F.when(flag, F.lit(S.STATUS_MET))
            .when(~flag, F.lit(S.STATUS_BELOW))
            .otherwise(F.lit(S.STATUS_UNKNOWN)))


COMPARISON_COLUMNS = (S.CODE, S.NAME, S.STATE, S.YEAR, S.RATE, S.TARGET, S.GAP, "status")


def gold_target_comparison(silver: DataFrame, unknown_as_null: bool = False) -> DataFrame:
    """Latest-year rows labelled met / below target, worst gap first.

    With ``unknown_as_null`` a row whose gap is null (no rate or no target)
    is labelled SEM_META instead of below target.
    """
    if S.MET not in silver.columns:
        return silver.sparkSession.createDataFrame([], _COMPARISON_DDL)
    flag = (F.col(S.GAP) >= 0) if unknown_as_null else F.col(S.MET)
    return (select_existing(latest_period(silver).withColumn("status", status_label(flag)),
                            COMPARISON_COLUMNS)
            .orderBy(F.col(S.GAP).asc_nulls_last(), F.col(S.CODE).asc_nulls_last()))


_COMPARISON_DDL = ("co_municipio string, no_municipio string, uf string, ano int, "
                   "taxa_alfabetizacao double, meta_alfabetizacao double, "
                   "diferenca_meta double, status string")


def add_ranks(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """National and state competition ranks by rate, highest first, within
    ``by``; a null rate gets null ranks."""
    state = [S.STATE] if S.STATE in rows.columns else []
    counts = value_counts(rows, S.RATE, [*by, *state])
    ranked = join_rank(rows, counts, S.RATE, by, out="ranking_nacional")
    return join_rank(ranked, counts, S.RATE, [*by, *state], out="ranking_estadual") if state else ranked


def gold_ranking(silver: DataFrame) -> DataFrame:
    """Latest-year rows with national and state ranks, best first."""
    if S.RATE not in silver.columns:
        return silver.limit(0)
    return (add_ranks(latest_period(silver))
            .orderBy(F.col("ranking_nacional").asc_nulls_last(), F.col(S.CODE).asc_nulls_last()))


def rank_all_years(silver: DataFrame) -> DataFrame:
    """National and state ranks computed separately for every year."""
    rows = silver.select(S.CODE, S.STATE, S.YEAR, S.RATE)
    return add_ranks(rows, by=[S.YEAR])


def state_attainment_share(silver: DataFrame) -> DataFrame:
    """Per state and year: rows with a target, rows that met it, and the share."""
    return (silver.where(F.col(S.STATE).isNotNull() & F.col(S.YEAR).isNotNull())
            .groupBy(S.STATE, S.YEAR)
            .agg(F.count(S.TARGET).alias("com_meta"), F.count_if(F.col(S.MET)).alias("na_meta"))
            .withColumn("percentual", F.when(F.col("com_meta") > 0,
                                             F.lit(100.0) * F.col("na_meta") / F.col("com_meta"))))


def target_coverage_by_state(silver: DataFrame) -> DataFrame:
    """Per state and year: municipalities with a rate, those of them that also
    have a target, and their share in percent."""
    reported = silver.where(F.col(S.STATE).isNotNull() & F.col(S.YEAR).isNotNull() & F.col(S.RATE).isNotNull())
    return (reported.groupBy(S.STATE, S.YEAR, S.CODE)
            .agg(F.bool_or(F.col(S.TARGET).isNotNull()).alias("_meta"))
            .groupBy(S.STATE, S.YEAR)
            .agg(F.count("*").alias("com_resultado"), F.count_if("_meta").alias("com_meta"))
            .withColumn("percentual", F.lit(100.0) * F.col("com_meta") / F.col("com_resultado")))


def municipality_register(indicator: DataFrame) -> DataFrame:
    """One row per municipality: the name and state that most of its cleaned rows
    give, how many different ones there are, and its first and last year.

    Names count as equal whatever their case and outer white space. Rows are
    counted per spelling first, so a municipality's rows never meet in one task.
    """
    def known(column: str) -> Column:
        form = F.upper(strip(column))
        return F.when(~form.isin("", NOT_INFORMED), form)

    counted = (indicator.select(S.CODE, S.YEAR, F.inline(F.array(
                   F.struct(F.lit(S.NAME).alias("_campo"), known(S.NAME).alias("_forma")),
                   F.struct(F.lit(S.STATE).alias("_campo"), known(S.STATE).alias("_forma")))))
               .groupBy(S.CODE, "_campo", "_forma")
               .agg(F.count("*").alias("_n"), F.min(S.YEAR).alias("_de"), F.max(S.YEAR).alias("_ate")))

    def forms(column: str) -> Column:
        return F.when((F.col("_campo") == column) & F.col("_forma").isNotNull(), F.col("_forma"))

    def agreed(column: str) -> Column:
        # Most rows first, then by code point.
        ranked = F.when(forms(column).isNotNull(), F.struct(-F.col("_n"), F.col("_forma").alias("forma")))
        return F.min(ranked)["forma"].alias(column)

    return counted.groupBy(S.CODE).agg(
        agreed(S.NAME), agreed(S.STATE), F.count(forms(S.NAME)).alias("nomes"), F.count(forms(S.STATE)).alias("ufs"),
        F.min("_de").alias("primeiro_ano"), F.max("_ate").alias("ultimo_ano"))


def worst_gaps_per_state(silver: DataFrame, top: int = 10) -> DataFrame:
    """Per state, the ``top`` latest-year rows furthest below target.

    ``row_number() <= top`` is planned as a partial group limit before the
    shuffle, so a large state sends at most ``top`` rows per map task.
    """
    order = Window.partitionBy(S.STATE).orderBy(F.col(S.GAP).asc(), F.col(S.CODE).asc())
    return (latest_period(silver).where(F.col(S.GAP).isNotNull())
            .select(S.STATE, S.CODE, S.GAP)
            .withColumn("posicao", F.row_number().over(order))
            .where(F.col("posicao") <= top)
            .select(S.STATE, "posicao", S.CODE, S.GAP))


def yearly_rate(silver: DataFrame) -> DataFrame:
    """One value per (code, year): the mean of its non-null rates."""
    return (silver.where(F.col(S.RATE).isNotNull())
            .groupBy(S.CODE, S.YEAR).agg(F.avg(S.RATE).alias("taxa")))


def municipality_rate_change(silver: DataFrame) -> DataFrame:
    """Change in rate since the municipality's previous reported year.

    The window runs per municipality over its yearly means, so it holds at
    most one row per year whatever the number of input rows.
    """
    w = Window.partitionBy(S.CODE).orderBy(S.YEAR)
    return (yearly_rate(silver)
            .withColumn("ano_anterior", F.lag(S.YEAR).over(w))
            .withColumn("variacao", F.col("taxa") - F.lag("taxa").over(w))
            .select(S.CODE, S.YEAR, "taxa", "ano_anterior", "variacao"))


def cross_file_key_conflicts(kept: DataFrame, landed: DataFrame) -> DataFrame:
    """Keys kept from two or more indicator files, and how their rates differ.

    ``kept`` holds cleaned rows with their ``source_file``.
    """
    files = landed.select(F.col("path").alias(S.SOURCE_FILE), "modified_at")
    latest = F.max_by(S.SOURCE_FILE, F.struct("modified_at", S.SOURCE_FILE))
    return (kept.join(files, S.SOURCE_FILE, "left")
            .groupBy(S.CODE, S.YEAR)
            .agg(F.count_distinct(S.SOURCE_FILE).alias("arquivos"),
                 F.count("*").alias("linhas"),
                 F.count_distinct(S.RATE).alias("taxas_distintas"),
                 F.min(S.RATE).alias("taxa_min"),
                 F.max(S.RATE).alias("taxa_max"),
                 latest.alias("ultimo_arquivo"))
            .where(F.col("arquivos") >= 2))


def result_versions(kept: DataFrame, landed: DataFrame) -> DataFrame:
    """Every version of each municipality's yearly rate, with the time from
    which it held and the time a later file replaced it (null: still holds).

    ``kept`` holds cleaned rows with their ``source_file``. A file that repeats
    the rate known before starts no version. A key's window has one row per
    file that delivers it.
    """
    files = landed.select(F.col("path").alias(S.SOURCE_FILE), F.col("modified_at").alias("valido_de"))
    delivered = Window.partitionBy(S.CODE, S.YEAR).orderBy("valido_de", S.SOURCE_FILE)
    starts = (kept.select(S.CODE, S.YEAR, S.RATE, S.SOURCE_FILE).join(files, S.SOURCE_FILE)
              .withColumns({"_n": F.row_number().over(delivered), "_antes": F.lag(S.RATE).over(delivered)})
              .where((F.col("_n") == 1) | ~F.col(S.RATE).eqNullSafe(F.col("_antes"))))
    return starts.select(S.CODE, S.YEAR, F.row_number().over(delivered).alias("versao"), S.RATE, "valido_de",
                         F.lead("valido_de").over(delivered).alias("valido_ate"), S.SOURCE_FILE)
