"""Per-file cleaning of indicator and target rows.

Every step is scoped to one source file, as the files are delivered and
corrected independently. The chain is::

    read (null tokens) -> keys (strip code, cast year) -> keep-last dedup
      -> state median fill -> file median fill -> text fill -> validation

How it maps onto Spark at scale:

* keep-last looks for rows with none after them in ``(code, year, file)``.
  Rows are sorted after the shuffle only, in small partitions, so memory
  doesn't follow the size of the input's splits;
* the kept rows are stored once, as columns, and both the medians and the
  output read them;
* medians are exact and come from counts of distinct values that are merged
  map-side, so a file or state holding a third of the rows is fine;
* the file-wide median of the already state-filled column counts each state's
  median as often as it fills a null, so the big table is joined back to the
  fills exactly once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letralake import schema as S
from letralake.functions import (
    NOT_INFORMED,
    cast_year,
    is_number,
    is_valid_code,
    null_tokens_to_null,
    parse_decimal,
    strip,
)
from letralake.session import saved, stored, small_partitions
from letralake.sources.landed import LandingTables, accepted_files

_RN = "_rn"
_LATER = "_posterior"
# A number for each path: far narrower to move, sort and compare than the path.
_FILE = "_id_arquivo"
# Rows of medians that may be sent to every executor: some 50 MB.
MAX_SENT_FILLS = 500_000


def _has(col: str) -> str:
    return f"_tem_{col}"


def read_rows(tables: LandingTables, spec: S.FileSpec, accepted_only: bool = False,
              with_file_info: bool = False, map_tokens: bool = True) -> DataFrame:
    """Rows of the files routed to ``spec.branch``, null tokens as nulls.

    ``accepted_only`` keeps only files the cleaning accepts. ``with_file_info``
    adds the file's id and what :func:`file_info` knows of it. Without
    ``map_tokens`` values are left exactly as read.
    """
    files = tables.catalog.where(F.col("ramo") == spec.branch)
    if accepted_only:
        files = files.where(F.col("motivo").isNull())
    rows = tables.rows(spec.branch)
    values = [(null_tokens_to_null(c) if map_tokens else F.col(c)).alias(c) for c in spec.columns]
    if not with_file_info:
        return (rows.join(files.select("file_id"), "file_id", "left_semi")
                .select(S.SOURCE_FILE, S.LINE_NO, *values))
    info = file_info(files, spec)
    return (rows.join(info, S.FILE_ID)
            .select(S.SOURCE_FILE, S.LINE_NO, *values, *info.columns))


def file_info(files: DataFrame, spec: S.FileSpec) -> DataFrame:
    """Per file id of this catalog: a number for its path (``_id_arquivo``), its
    rejection reason (``_motivo``) and, per text column to fill, whether its header
    has it (``_tem_<col>``)."""
    return files.select(
        S.FILE_ID, F.min(S.FILE_ID).over(Window.partitionBy("path")).alias(_FILE), F.col("motivo").alias("_motivo"),
        *[F.coalesce(F.array_contains("colunas", c), F.lit(False)).alias(_has(c))
          for c in spec.categorical])


def with_keys(rows: DataFrame) -> DataFrame:
    """Strip the code of white space and cast the year text to int."""
    return rows.withColumns({S.CODE: strip(S.CODE), S.YEAR: cast_year(S.YEAR)})


def cast_year_report(rows: DataFrame) -> DataFrame:
    """The year text next to the integer year it casts to."""
    return rows.select(S.SOURCE_FILE, S.LINE_NO, F.col(S.YEAR).alias("ano_texto"),
                       cast_year(S.YEAR).alias(S.YEAR))


def coerce_numeric(rows: DataFrame, column: str = S.RATE, decimal_comma: bool = False) -> DataFrame:
    """Parse one measure; text that is not a decimal number becomes null."""
    return rows.select(S.SOURCE_FILE, S.LINE_NO, parse_decimal(column, decimal_comma).alias(column))


def keep_last_window(scope: tuple[str, ...] = (S.SOURCE_FILE,),
                     keys: tuple[str, ...] = (S.CODE, S.YEAR),
                     order: str = S.LINE_NO) -> Window:
    # Keys tell most rows apart at the first comparison, files hardly any.
    return Window.partitionBy(*keys, *scope).orderBy(F.col(order).desc())


def dedupe_keep_last(rows: DataFrame, scope: tuple[str, ...] = (S.SOURCE_FILE,),
                     keys: tuple[str, ...] = (S.CODE, S.YEAR),
                     order: str = S.LINE_NO) -> DataFrame:
    """Keep the last row in ``order`` per key within each scope; null keys
    count as equal. Rows of different scopes never remove each other."""
    # For row_number() = 1 Spark would sort every input split whole before the shuffle too.
    later = F.lag(F.lit(True)).over(keep_last_window(scope, keys, order))
    return rows.withColumn(_LATER, later).where(F.col(_LATER).isNull()).drop(_LATER)


def parse_measures(rows: DataFrame, spec: S.FileSpec, decimal_comma: bool = False) -> DataFrame:
    return rows.withColumns({m: parse_decimal(m, decimal_comma) for m in spec.measures})


def infer_column_types(tables: LandingTables, spec: S.FileSpec,
                       decimal_comma: bool = False, header_only: bool = True) -> DataFrame:
    """Per accepted file and measure: is every non-null value a number?

    Looks at all rows of the file, before deduplication. With
    ``header_only`` only measures present in the file's header are listed.
    """
    rows = read_rows(tables, spec, accepted_only=True, with_file_info=True)
    per_file = rows.groupBy(_FILE).agg(F.min(S.SOURCE_FILE).alias(S.SOURCE_FILE), *[
        agg
        for m in spec.measures
        for agg in (F.bool_and(F.col(m).isNull() | is_number(m, decimal_comma)).alias(f"_num_{m}"),
                    F.count_if(F.col(m).isNull()).alias(f"_nul_{m}"))
    ])
    long = per_file.select(S.SOURCE_FILE, _FILE, F.inline(F.array(*[
        F.struct(F.lit(m).alias("coluna"), F.col(f"_num_{m}").alias("numerica"),
                 F.col(f"_nul_{m}").alias("nulos"))
        for m in spec.measures])))
    if not header_only:
        return long
    headers = (tables.catalog
               .where((F.col("ramo") == spec.branch) & F.col("motivo").isNull())
               .select(F.col("path").alias(S.SOURCE_FILE), "colunas"))
    # A file without data rows has no value that is not a number.
    measures = F.array(*[F.lit(m) for m in spec.measures])
    return (headers.select(S.SOURCE_FILE, F.explode(F.array_intersect("colunas", measures)).alias("coluna"))
            .join(long, [S.SOURCE_FILE, "coluna"], "left")
            .select(S.SOURCE_FILE, "coluna", F.coalesce("numerica", F.lit(True)).alias("numerica"),
                    F.coalesce("nulos", F.lit(0)).alias("nulos")))


def imputation_plan(deduped: DataFrame, types: DataFrame, spec: S.FileSpec) -> DataFrame:
    """One row per (file, group, measure) that holds nulls, with the medians
    that fill them.

    ``deduped`` has the measures already parsed. Columns: source_file, _id_arquivo,
    _grupo, coluna, nulos, mediana_uf (median of the group's observed
    values), mediana_arquivo (median of the file's column after the group
    pass), numerica. The medians are computed and saved at once, as every fill reads them.
    """
    group = F.col(spec.group) if spec.group else F.lit(None).cast("string")
    # Rows without a group have no group median, so they fall through to the file pass.
    by_group = saved(deduped.groupBy(_FILE, group.alias("_grupo")).agg(
        *[F.count_if(F.col(m).isNull()).alias(f"_nulos_{m}") for m in spec.measures],
        *[(F.median(F.when(group.isNotNull(), F.col(m))) if spec.group else F.lit(None).cast("double"))
          .alias(f"_uf_{m}") for m in spec.measures]))
    observed = deduped.select(_FILE, *[c for m in spec.measures for c in (m, F.lit(1).cast("long").alias(f"_n_{m}"))])
    group_filled = by_group.select(_FILE, *[
        c for m in spec.measures for c in (F.col(f"_uf_{m}").alias(m), F.col(f"_nulos_{m}").alias(f"_n_{m}"))])
    by_file = (observed.unionByName(group_filled).groupBy(_FILE)
               .agg(*[F.percentile(m, 0.5, F.col(f"_n_{m}")).alias(f"_arq_{m}") for m in spec.measures]))
    medians = saved(by_group.join(by_file, _FILE))
    long = medians.select(_FILE, "_grupo", F.inline(F.array(*[
        F.struct(F.lit(m).alias("coluna"), F.col(f"_nulos_{m}").alias("nulos"),
                 F.col(f"_uf_{m}").alias("mediana_uf"), F.col(f"_arq_{m}").alias("mediana_arquivo"))
        for m in spec.measures]))).where("nulos > 0")
    return long.join(types.select(S.SOURCE_FILE, _FILE, "coluna", "numerica"), [_FILE, "coluna"])


def fill_table(plan: DataFrame, spec: S.FileSpec) -> DataFrame:
    """Wide fill values per (file, group), saved: ``_uf_<m>`` and ``_arq_<m>``."""
    aggs = []
    for m in spec.measures:
        this = (F.col("coluna") == m) & F.col("numerica")
        aggs.append(F.max(F.when(this, F.col("mediana_uf"))).alias(f"_uf_{m}"))
        aggs.append(F.max(F.when(this, F.col("mediana_arquivo"))).alias(f"_arq_{m}"))
    fills = saved(plan.groupBy(F.col(_FILE).alias("_arquivo"), "_grupo").agg(*aggs))
    # Where they are sent to the rows, these aren't shuffled by file and group.
    return F.broadcast(fills) if fills.count() <= MAX_SENT_FILLS else fills


def apply_fills(deduped: DataFrame, fills: DataFrame, spec: S.FileSpec,
                file_pass: bool = True) -> DataFrame:
    """Fill measure nulls from a :func:`fill_table`; observed values never change.

    The group pass always runs; ``file_pass`` adds the file-wide fallback.
    """
    cond = F.col(_FILE) == F.col("_arquivo")
    if spec.group:
        cond = cond & F.col(spec.group).eqNullSafe(F.col("_grupo"))
    joined = deduped.join(fills, cond, "left")
    filled = {}
    for m in spec.measures:
        sources = [F.col(m), F.col(f"_uf_{m}")] + ([F.col(f"_arq_{m}")] if file_pass else [])
        filled[m] = F.coalesce(*sources)
    return joined.withColumns(filled).select(*deduped.columns)


def fill_categorical(rows: DataFrame, spec: S.FileSpec, label: str = NOT_INFORMED) -> DataFrame:
    """Nulls in the text columns become ``label`` where the file's header
    has the column (``_tem_<col>`` flags from :func:`read_rows`)."""
    return rows.withColumns({
        c: F.when(F.col(c).isNull() & F.col(_has(c)), F.lit(label)).otherwise(F.col(c))
        for c in spec.categorical})


def valid_row(code: str = S.CODE, year: str = S.YEAR) -> Column:
    return is_valid_code(code) & F.col(year).isNotNull()


def validate_code(rows: DataFrame) -> DataFrame:
    """Keep rows whose (stripped) code is seven digits and whose year is known."""
    return rows.where(valid_row())


def _stage_columns(spec: S.FileSpec) -> list[str]:
    return [S.SOURCE_FILE, S.LINE_NO, *spec.columns]


class Cleaning:
    """The cleaning chain of one branch, exposing every intermediate stage.

    Stages share their sub-plans, so a job that uses several of them still
    scans the row table once per distinct sub-plan.
    """

    def __init__(self, tables: LandingTables, spec: S.FileSpec, decimal_comma: bool = False):
        self.tables = tables
        self.spec = spec
        self.decimal_comma = decimal_comma

    def raw(self) -> DataFrame:
        return self._raw

    @cached_property
    def _raw(self) -> DataFrame:
        return read_rows(self.tables, self.spec, accepted_only=True, with_file_info=True)

    def deduped(self) -> DataFrame:
        """Kept rows, code stripped and year cast; other values as read."""
        return self._deduped

    @cached_property
    def _deduped(self) -> DataFrame:
        """Keep-last rows.

        Only the keys are prepared before the shuffle; the other columns'
        null tokens are mapped on the reduce side.
        """
        raw = read_rows(self.tables, self.spec, accepted_only=True, with_file_info=True,
                        map_tokens=False)
        keyed = with_keys(raw.withColumns({S.CODE: null_tokens_to_null(S.CODE),
                                           S.YEAR: null_tokens_to_null(S.YEAR)}))
        rest = [c for c in self.spec.columns if c not in (S.CODE, S.YEAR)]
        return dedupe_keep_last(keyed, scope=(_FILE,)).withColumns({c: null_tokens_to_null(c) for c in rest})

    def types(self) -> DataFrame:
        return self._types

    @cached_property
    def _types(self) -> DataFrame:
        return infer_column_types(self.tables, self.spec, self.decimal_comma, header_only=False)

    def parsed(self) -> DataFrame:
        """Kept rows with their measures as numbers, before any is filled."""
        return self._parsed

    @cached_property
    def _parsed(self) -> DataFrame:
        """Stored, as the medians read a few of the columns twice before the output
        reads all. What is known of a row's file is added when they are read."""
        rows = parse_measures(self._deduped, self.spec, self.decimal_comma)
        with small_partitions(rows.sparkSession):
            kept = stored(rows.select(S.FILE_ID, *_stage_columns(self.spec)), "kept-rows")
        files = self.tables.catalog.where((F.col("ramo") == self.spec.branch) & F.col("motivo").isNull())
        return kept.join(F.broadcast(file_info(files, self.spec).dropDuplicates([S.FILE_ID])), S.FILE_ID)

    def plan(self) -> DataFrame:
        return self._plan

    @cached_property
    def _plan(self) -> DataFrame:
        return imputation_plan(self._parsed, self._types, self.spec)

    def fills(self) -> DataFrame:
        return self._fills

    @cached_property
    def _fills(self) -> DataFrame:
        return fill_table(self._plan, self.spec)

    def imputed(self, file_pass: bool = True) -> DataFrame:
        return apply_fills(self._parsed, self._fills, self.spec, file_pass=file_pass)

    def filled(self) -> DataFrame:
        return self._filled

    @cached_property
    def _filled(self) -> DataFrame:
        return fill_categorical(self.imputed(), self.spec)

    def validated(self) -> DataFrame:
        return self._validated

    @cached_property
    def _validated(self) -> DataFrame:
        return validate_code(self._filled)

    def cleaned(self, run_ts: Column | None = None) -> DataFrame:
        """The cleaned rows without file columns, stamped with the run time."""
        ts = run_ts if run_ts is not None else F.current_timestamp()
        return (self.validated()
                .withColumn(S.PROCESSED, ts.cast("timestamp"))
                .select(*self.spec.output))

    def stage(self, name: str) -> DataFrame:
        """A named intermediate stage with the file columns and the raw-table columns."""
        frames = {
            "dedupe": self.deduped,
            "group_median": lambda: self.imputed(file_pass=False),
            "file_median": self.imputed,
            "text_fill": self.filled,
            "validate": self.validated,
        }
        return frames[name]().select(*_stage_columns(self.spec))


def clean_indicator(tables: LandingTables, decimal_comma: bool = False,
                    run_ts: Column | None = None) -> DataFrame:
    return Cleaning(tables, S.INDICATOR_SPEC, decimal_comma).cleaned(run_ts)


def clean_targets(tables: LandingTables, decimal_comma: bool = False,
                  run_ts: Column | None = None) -> DataFrame:
    return Cleaning(tables, S.TARGET_SPEC, decimal_comma).cleaned(run_ts)


def imputation_audit(tables: LandingTables, decimal_comma: bool = False) -> DataFrame:
    """Each median used to fill nulls, per file, measure and pass, with the
    number of values it filled (counted before invalid rows are dropped)."""
    frames = []
    for spec in (S.INDICATOR_SPEC, S.TARGET_SPEC):
        plan = Cleaning(tables, spec, decimal_comma).plan().where(F.col("numerica") & (F.col("nulos") > 0))
        by_group = (plan.where(F.col("mediana_uf").isNotNull())
                    .select(S.SOURCE_FILE, "coluna", F.lit("uf").alias("etapa"),
                            F.col("_grupo").alias("uf"), F.col("mediana_uf").alias("mediana"),
                            F.col("nulos").alias("preenchidos")))
        by_file = (plan.where(F.col("mediana_uf").isNull() & F.col("mediana_arquivo").isNotNull())
                   .groupBy(S.SOURCE_FILE, "coluna")
                   .agg(F.max("mediana_arquivo").alias("mediana"), F.sum("nulos").alias("preenchidos"))
                   .select(S.SOURCE_FILE, "coluna", F.lit("arquivo").alias("etapa"),
                           F.lit(None).cast("string").alias("uf"), "mediana", "preenchidos"))
        frames += [by_group, by_file]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _keep_flags(tables: LandingTables, spec: S.FileSpec, accepted_only: bool) -> DataFrame:
    """Every routed row with its keep-last position and validity."""
    rows = with_keys(read_rows(tables, spec, accepted_only=accepted_only, with_file_info=True)
                     .withColumn("_co_raw", F.col(S.CODE)).withColumn("_ano_raw", F.col(S.YEAR)))
    return rows.withColumn(_RN, F.row_number().over(keep_last_window()))


def cleaning_audit(tables: LandingTables) -> DataFrame:
    """Per accepted file: rows read, duplicates, invalid rows and rows kept."""
    frames = []
    for spec in (S.INDICATOR_SPEC, S.TARGET_SPEC):
        # Only one row of each key is kept, and the key alone says if it is valid.
        per_key = (with_keys(read_rows(tables, spec, accepted_only=True))
                   .groupBy(S.SOURCE_FILE, S.CODE, S.YEAR).agg(F.count("*").alias("_n")))
        counts = per_key.groupBy(S.SOURCE_FILE).agg(
            F.sum("_n").alias("linhas_lidas"),
            (F.sum("_n") - F.count("*")).alias("duplicatas"),
            F.count_if(~valid_row()).alias("invalidos"),
            F.count_if(valid_row()).alias("mantidas"))
        # From the catalog, so that files with a header only are listed too.
        files = accepted_files(tables.landed, spec.branch).select(F.col("path").alias(S.SOURCE_FILE))
        frames.append(files.join(counts, S.SOURCE_FILE, "left").select(
            S.SOURCE_FILE, F.lit(spec.branch).alias("ramo"),
            *[F.coalesce(c, F.lit(0)).alias(c)
              for c in ("linhas_lidas", "duplicatas", "invalidos", "mantidas")]))
    return frames[0].unionByName(frames[1])


def rejected_rows_quarantine(tables: LandingTables) -> DataFrame:
    """Every routed row that cleaning removes, with the reason."""
    frames = []
    for spec in (S.INDICATOR_SPEC, S.TARGET_SPEC):
        flagged = _keep_flags(tables, spec, accepted_only=False)
        motivo = (F.when(F.col("_motivo").isNotNull(), F.lit("arquivo_rejeitado"))
                  .when(F.col(_RN) > 1, F.lit("duplicata"))
                  .when(~is_valid_code(S.CODE), F.lit("codigo_invalido"))
                  .when(F.col(S.YEAR).isNull(), F.lit("ano_nulo")))
        frames.append(flagged.withColumn("motivo", motivo).where(F.col("motivo").isNotNull())
                      .select(S.SOURCE_FILE, S.LINE_NO, F.lit(spec.branch).alias("ramo"), "motivo",
                              F.col("_co_raw").alias(S.CODE), F.col("_ano_raw").alias(S.YEAR)))
    return frames[0].unionByName(frames[1])


def raw_quality_profile(tables: LandingTables) -> DataFrame:
    """Profile each raw indicator file (rejected ones included) before cleaning."""
    rows = read_rows(tables, S.INDICATOR_SPEC, accepted_only=False)
    rate = F.col(S.RATE)
    value = parse_decimal(rate)
    per_key = (rows.groupBy(S.SOURCE_FILE, S.CODE, S.YEAR)
               .agg(F.count("*").alias("n"),
                    F.count_if(~is_valid_code(S.CODE)).alias("bad_code"),
                    F.count_if(rate.isNull()).alias("nulls"),
                    F.count_if(rate.isNotNull() & ~is_number(rate)).alias("non_numeric"),
                    F.count_if((value < 0) | (value > 100)).alias("out_of_range")))
    return (per_key.groupBy(S.SOURCE_FILE)
            .agg(F.sum("n").alias("linhas"),
                 (F.sum("n") - F.count("*")).alias("chaves_repetidas"),
                 F.sum("bad_code").alias("codigos_invalidos"),
                 F.sum("nulls").alias("taxa_nula"),
                 F.sum("non_numeric").alias("taxa_nao_numerica"),
                 F.sum("out_of_range").alias("taxa_fora_faixa")))
