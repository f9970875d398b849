"""Where published values come from, which ones to doubt, and what can be learnt
from them: provenance of rates and targets, recovery of rows without a valid code,
results out of line with a municipality's history, and features for models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letralake import schema as S
from letralake.functions import is_valid_code, strip
from letralake.operators import cleaning as C
from letralake.operators.metrics import municipality_register
from letralake.session import saved, small_partitions, stored
from letralake.sources.landed import LandingTables

OBSERVED, STATE_MEDIAN, FILE_MEDIAN, ABSENT = "observada", "mediana_uf", "mediana_arquivo", "ausente"


def _traced(cleaning: C.Cleaning, measure: str, origin: str) -> DataFrame:
    """Cleaned rows with the origin of one measure, from what each median pass
    left of its nulls."""
    read = cleaning.parsed().withColumn("_lido", F.col(measure))
    by_state = (C.apply_fills(read, cleaning.fills(), cleaning.spec, file_pass=False)
                .withColumn("_por_uf", F.col(measure)))
    filled = C.apply_fills(by_state, cleaning.fills(), cleaning.spec)
    return C.validate_code(filled).select(
        S.SOURCE_FILE, S.LINE_NO, S.CODE, S.YEAR, measure,
        F.when(F.col("_lido").isNotNull(), OBSERVED).when(F.col("_por_uf").isNotNull(), STATE_MEDIAN)
        .when(F.col(measure).isNotNull(), FILE_MEDIAN).otherwise(ABSENT).alias(origin))


def result_provenance(tables: LandingTables) -> DataFrame:
    """One row per Silver row: file and line of its result and of its target, and
    whether each value was observed or which median filled it."""
    results = (_traced(C.Cleaning(tables, S.RATE_SPEC), S.RATE, "origem_taxa")
               .withColumnsRenamed({S.SOURCE_FILE: "arquivo_resultado", S.LINE_NO: "linha_resultado"}))
    targets = (_traced(C.Cleaning(tables, S.TARGET_SPEC), S.TARGET, "origem_meta")
               .withColumnsRenamed({S.SOURCE_FILE: "arquivo_meta", S.LINE_NO: "linha_meta"}))
    with small_partitions(tables.landed.sparkSession):
        return stored(results.join(targets, [S.CODE, S.YEAR], "left")
                      .select("arquivo_resultado", "linha_resultado", "arquivo_meta", "linha_meta", S.CODE, S.YEAR,
                              S.RATE, "origem_taxa", S.TARGET, "origem_meta"), "provenance")


def _known_form(column: str) -> Column:
    """A name or state as it is compared: upper case, without outer white space."""
    form = F.upper(strip(column))
    return F.when(~form.isin("", C.NOT_INFORMED), form)


def recover_invalid_codes(tables: LandingTables) -> DataFrame:
    """Result rows with a broken or missing code, and the one municipality that
    cleaned rows with the same name and state have, if it is only one."""
    forms = {"_nome": _known_form(S.NAME), "_uf": _known_form(S.STATE)}
    clean = saved(C.Cleaning(tables, S.INDICATOR_SPEC).validated().withColumns(forms)
                  .select(S.CODE, S.YEAR, *forms).distinct())
    places = saved(clean.where(F.col("_nome").isNotNull() & F.col("_uf").isNotNull()).groupBy(*forms)
                   .agg(F.count_distinct(S.CODE).alias("candidatos"), F.min(S.CODE).alias("_codigo")))
    published = clean.select(F.col(S.CODE).alias("co_recuperado"), S.YEAR, F.lit(True).alias("_publicado")).distinct()
    rows = C.read_rows(tables, S.INDICATOR_SPEC, accepted_only=True)
    invalid = (rows.where(~F.coalesce(is_valid_code(strip(S.CODE)), F.lit(False))).withColumns(forms)
               .select(S.SOURCE_FILE, S.LINE_NO, S.CODE, C.cast_year(S.YEAR).alias(S.YEAR), *forms))
    found = (invalid.join(places, list(forms), "left")
             .withColumn("candidatos", F.coalesce("candidatos", F.lit(0)))
             .withColumn("co_recuperado", F.when(F.col("candidatos") == 1, F.col("_codigo"))))
    known = F.col("co_recuperado").isNotNull() & F.col(S.YEAR).isNotNull()
    return (found.join(published, ["co_recuperado", S.YEAR], "left")
            .select(S.SOURCE_FILE, S.LINE_NO, S.CODE, S.YEAR, "candidatos", "co_recuperado",
                    F.when(known, F.coalesce("_publicado", F.lit(False))).alias("ja_publicado")))


def latest_values(kept: DataFrame, landed: DataFrame, value: str, out: str) -> DataFrame:
    """Per municipality and year, the value of the file that landed last among those
    that have one (of equal times, the greater path), and that file."""
    files = landed.select(F.col("path").alias(S.SOURCE_FILE), "modified_at")
    newest = F.max_by(F.struct(F.col(value).alias(out), S.SOURCE_FILE), F.struct("modified_at", S.SOURCE_FILE))
    return (kept.where(F.col(value).isNotNull()).select(S.CODE, S.YEAR, value, S.SOURCE_FILE)
            .join(files, S.SOURCE_FILE).groupBy(S.CODE, S.YEAR).agg(newest.alias("_valor"))
            .select(S.CODE, S.YEAR, "_valor.*"))


def implausible_results(tables: LandingTables) -> DataFrame:
    """Rates whose distance from the municipality's median over all years exceeds
    3.5 robust standard deviations (median absolute deviation / 0.6745). A
    municipality's window has one row per year."""
    kept = C.Cleaning(tables, S.INDICATOR_SPEC).validated()
    years = Window.partitionBy(S.CODE)
    distance = F.abs(F.col("taxa") - F.col("mediana"))
    return (latest_values(kept, tables.landed, S.RATE, "taxa")
            .withColumn("mediana", F.median("taxa").over(years))
            .withColumn("dispersao", F.median(distance).over(years))
            .where(0.6745 * distance > 3.5 * F.col("dispersao"))
            .select(S.CODE, S.YEAR, "taxa", "mediana", "dispersao", S.SOURCE_FILE))


def attainment_features(tables: LandingTables) -> DataFrame:
    """One row per municipality and year with a target: whether it was met, and what
    was known before that year. Nothing of the year itself or later enters a feature."""
    spec = S.with_columns_only(S.INDICATOR_SPEC, [S.NAME, S.RATE])
    kept = saved(C.Cleaning(tables, spec).validated()
                 .select(S.CODE, S.YEAR, S.NAME, S.STATE, S.RATE, S.SOURCE_FILE))
    targets = C.Cleaning(tables, S.TARGET_SPEC).validated()
    rates = latest_values(kept, tables.landed, S.RATE, "taxa").drop(S.SOURCE_FILE)
    goals = latest_values(targets, tables.landed, S.TARGET, "meta").drop(S.SOURCE_FILE)
    states = municipality_register(kept).select(S.CODE, S.STATE)
    years = saved(rates.join(goals, [S.CODE, S.YEAR], "full").join(states, S.CODE, "left"))
    state_means = (years.where(F.col(S.STATE).isNotNull()).groupBy(S.STATE, (F.col(S.YEAR) + 1).alias(S.YEAR))
                   .agg(F.avg("taxa").alias("taxa_uf")))
    before = Window.partitionBy(S.CODE).orderBy(S.YEAR).rowsBetween(Window.unboundedPreceding, -1)
    met = F.col("taxa") >= F.col("meta")
    features = {
        "atingiu_meta": met,
        "anos": F.count("taxa").over(before),
        "ano_anterior": F.last(F.when(F.col("taxa").isNotNull(), F.col(S.YEAR)), ignorenulls=True).over(before),
        "taxa_anterior": F.last("taxa", ignorenulls=True).over(before),
        "taxa_media": F.avg("taxa").over(before),
        "metas_avaliadas": F.count(met).over(before),
        "metas_cumpridas": F.count_if(met).over(before)}
    return (years.withColumns(features).where(F.col("meta").isNotNull()).join(state_means, [S.STATE, S.YEAR], "left")
            .select(S.CODE, S.YEAR, "meta", *features, "taxa_uf"))
