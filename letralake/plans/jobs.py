"""Runnable jobs: each takes a session and the folder holding the landing
tables (``landed_files``, ``archive_entries``, ``literacy_rows``,
``target_rows`` as Parquet) and returns a DataFrame.

Jobs that write (Bronze, Silver, Gold, reports) work in a fresh folder
under the session's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letralake import schema as S
from letralake.operators import analytics as A
from letralake.operators import cleaning as C
from letralake.operators import metrics as M
from letralake.operators import peers
from letralake.operators import quality as Q
from letralake.operators import tracing as T
from letralake.plans import history as H
from letralake.plans import pipeline as P
from letralake.plans import raw_lake as R
from letralake.plans import totals
from letralake.session import saved, work_folder
from letralake.sinks import parquet as K
from letralake.sources import bronze as B
from letralake.sources import landed as L

# Default cutoff of the incremental refresh: files landed up to this instant
# form the first run, later ones the second.
DEFAULT_REFRESH_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _tables(spark: SparkSession, tables_dir: str) -> L.LandingTables:
    return L.load_landing(spark, tables_dir)


def _lake(spark: SparkSession, name: str) -> P.LakePaths:
    return P.LakePaths(work_folder(spark, name))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- landing files -------------------------------------------------------------

def discover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.discover_files(_tables(spark, tables_dir).landed)


def route_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.route_by_path(_tables(spark, tables_dir).landed)


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.normalize_headers(_tables(spark, tables_dir).landed)


def isolate_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.isolate_bad_files(_tables(spark, tables_dir).landed)


def header_variants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.header_variants_report(_tables(spark, tables_dir).landed)


def read_indicator_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.read_rows(_tables(spark, tables_dir), S.INDICATOR_SPEC)


def read_target_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.read_rows(_tables(spark, tables_dir), S.TARGET_SPEC)


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _union([C.infer_column_types(t, spec) for spec in (S.INDICATOR_SPEC, S.TARGET_SPEC)])


def cast_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _union([C.cast_year_report(C.read_rows(t, spec))
                   for spec in (S.INDICATOR_SPEC, S.TARGET_SPEC)])


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.coerce_numeric(C.read_rows(_tables(spark, tables_dir), S.INDICATOR_SPEC))


# --- cleaning stages -----------------------------------------------------------

def _stage(spark: SparkSession, tables_dir: str, spec: S.FileSpec, name: str) -> DataFrame:
    return C.Cleaning(_tables(spark, tables_dir), spec).stage(name)


def dedupe_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage(spark, tables_dir, S.INDICATOR_SPEC, "dedupe")


def dedupe_targets_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage(spark, tables_dir, S.TARGET_SPEC, "dedupe")


def impute_group_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage(spark, tables_dir, S.INDICATOR_SPEC, "group_median")


def impute_global_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage(spark, tables_dir, S.INDICATOR_SPEC, "file_median")


def fill_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage(spark, tables_dir, S.INDICATOR_SPEC, "text_fill")


def validate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage(spark, tables_dir, S.INDICATOR_SPEC, "validate")


def clean_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_indicator(_tables(spark, tables_dir))


def clean_indicator_decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_indicator(_tables(spark, tables_dir), decimal_comma=True)


def clean_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_targets(_tables(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cleaning_audit(_tables(spark, tables_dir))


def imputation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.imputation_audit(_tables(spark, tables_dir))


def raw_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.raw_quality_profile(_tables(spark, tables_dir))


def rejected_rows_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows, written as a table and read back."""
    path = f"{work_folder(spark, 'quarantine')}/linhas_rejeitadas"
    K.write_table(C.rejected_rows_quarantine(_tables(spark, tables_dir)), path)
    return spark.read.parquet(path)


# --- integration and analyses over Silver rows ----------------------------------

def integrate_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return M.integrate(C.clean_indicator(t), C.clean_targets(t)).select(*S.SILVER_COLUMNS)


def unmatched_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    results = C.Cleaning(t, S.RATE_SPEC).cleaned()
    return saved(M.unmatched_targets(results, C.clean_targets(t)))


def cross_file_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    kept = C.Cleaning(t, S.INDICATOR_SPEC).validated()
    return M.cross_file_key_conflicts(kept, t.landed)


def result_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All published versions of the yearly rates, written as a table."""
    t = _tables(spark, tables_dir)
    path = f"{work_folder(spark, 'versions')}/historico_taxas"
    K.write_table(M.result_versions(C.Cleaning(t, S.INDICATOR_SPEC).validated(), t.landed), path)
    return spark.read.parquet(path)


def result_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.result_provenance(_tables(spark, tables_dir))


def recover_invalid_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.recover_invalid_codes(_tables(spark, tables_dir))


def implausible_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.implausible_results(_tables(spark, tables_dir))


def attainment_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.attainment_features(_tables(spark, tables_dir))


def peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peers.peer_comparison(peers.latest_results(_tables(spark, tables_dir)))


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows checkpointed once to the shared checkpoint folder, so
    analyses that use them in several branches (scalar subqueries, ranks,
    fits) read the saved rows instead of recomputing the cleaning lineage
    in each branch, and a lost executor does not replay the cleaning."""
    return saved(P.silver_rows(_tables(spark, tables_dir)))


def _rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved Silver rows with rates and targets only, for analyses of these."""
    return saved(P.silver_rows(_tables(spark, tables_dir), indicator_spec=S.RATE_SPEC))


def national_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.national_trend(P.silver_rows(_tables(spark, tables_dir)))


def state_attainment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.state_attainment_share(P.silver_rows(_tables(spark, tables_dir)))


def target_coverage_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.target_coverage_by_state(_rates(spark, tables_dir))


def municipality_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.municipality_register(C.clean_indicator(_tables(spark, tables_dir)))


def rate_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rate_correlations(P.silver_rows(_tables(spark, tables_dir)))


def worst_gaps_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.worst_gaps_per_state(_silver(spark, tables_dir))


def municipality_rate_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.municipality_rate_change(P.silver_rows(_tables(spark, tables_dir)))


def rank_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rank_all_years(_silver(spark, tables_dir))


def gold_target_comparison_unknown_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.gold_target_comparison(_silver(spark, tables_dir), unknown_as_null=True)


def approx_state_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_state_rate_quantiles(_rates(spark, tables_dir))


def approx_distinct_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_municipalities(_silver(spark, tables_dir))


def state_rate_gini(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.state_rate_gini(_silver(spark, tables_dir))


def forecast_next_year_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.forecast_next_year_rate(_silver(spark, tables_dir))


def cluster_municipality_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cluster_municipality_profiles(_rates(spark, tables_dir))


def predict_target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.predict_target_attainment(_rates(spark, tables_dir))


# --- lake jobs that write ---------------------------------------------------------

def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _lake(spark, "silver")
    return P.build_silver(_tables(spark, tables_dir), paths.silver)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows written by (ano, uf); one row per stored partition."""
    path = f"{work_folder(spark, 'partitioned')}/silver"
    K.write_partitioned(P.silver_rows(_tables(spark, tables_dir)), path, P.SILVER_PARTITIONS)
    stored = spark.read.schema(S.SILVER_DDL).parquet(path)
    return stored.groupBy(S.YEAR, S.STATE).agg(F.count("*").alias("linhas"))


def write_unpartitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned targets asked to be partitioned by (ano, uf); without uf they
    are written flat."""
    path = f"{work_folder(spark, 'flat')}/metas"
    layout = K.write_table(C.clean_targets(_tables(spark, tables_dir)), path, P.SILVER_PARTITIONS)
    if layout != "flat":
        raise RuntimeError(f"cleaned targets unexpectedly carry every partition column; wrote {layout}")
    return spark.read.parquet(path)


def incremental_silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _lake(spark, "refresh")
    return P.incremental_silver_refresh(_tables(spark, tables_dir), paths.silver,
                                        DEFAULT_REFRESH_CUTOFF)


def refresh_changed_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of the files landed up to the cutoff, brought up to date with all
    files; returns the partitions that were written again."""
    tables, paths = _tables(spark, tables_dir), _lake(spark, "changed-partitions")
    P.publish_silver(P.silver_rows(P.files_landed(tables, until=DEFAULT_REFRESH_CUTOFF)), paths.silver)
    return P.refresh_changed_partitions(tables, paths.silver, f"{paths.root}/staging")


def _silver_brought_up_to_date(spark: SparkSession, tables_dir: str, name: str) -> P.LakePaths:
    """Silver of the files landed up to the cutoff with the totals of its partitions,
    then only Silver brought up to date with all files."""
    tables, paths = _tables(spark, tables_dir), _lake(spark, name)
    P.publish_silver(P.silver_rows(P.files_landed(tables, until=DEFAULT_REFRESH_CUTOFF)), paths.silver)
    totals.refresh_rate_parts(spark, paths)
    P.refresh_changed_partitions(tables, paths.silver, f"{paths.root}/staging")
    return paths


def refresh_gold_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and country trends after new files, computed again only where they changed."""
    return totals.refresh_trends(spark, _silver_brought_up_to_date(spark, tables_dir, "trends"))


def refresh_silver_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All checks of Silver after new files, from the partitions that changed and the
    saved totals of the others."""
    return totals.refresh_checks(spark, _silver_brought_up_to_date(spark, tables_dir, "checks"))


def silver_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.refreshed_partitions(_tables(spark, tables_dir), _lake(spark, "inventory").silver,
                                  DEFAULT_REFRESH_CUTOFF)


def _silver_and_gold(spark: SparkSession, tables_dir: str, name: str) -> P.LakePaths:
    paths = _lake(spark, name)
    P.build_silver(_tables(spark, tables_dir), paths.silver)
    P.build_gold(spark, paths)
    return paths


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _lake(spark, "gold")
    P.build_silver(_tables(spark, tables_dir), paths.silver)
    return P.build_gold(spark, paths)


def _gold_dataset(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Build Silver, publish one Gold dataset from it, return it as stored."""
    paths = _lake(spark, name)
    P.build_silver(_tables(spark, tables_dir), paths.silver)
    P.build_gold(spark, paths, only=(name,))
    stored = P.read_gold(spark, paths, name)
    if stored is not None:
        return stored
    silver = P.read_silver(spark, paths.silver)
    return P.gold_datasets(silver if silver is not None else P.empty_silver(spark), (name,))[name].limit(0)


def gold_municipality_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_dataset(spark, tables_dir, S.GOLD_MUNICIPALITY_YEAR)


def gold_state_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_dataset(spark, tables_dir, S.GOLD_STATE_TREND).orderBy(S.STATE, S.YEAR)


def gold_target_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_gold_dataset(spark, tables_dir, S.GOLD_TARGET_COMPARISON)
            .orderBy(F.col(S.GAP).asc_nulls_last(), F.col(S.CODE).asc_nulls_last()))


def gold_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_gold_dataset(spark, tables_dir, S.GOLD_RANKING)
            .orderBy(F.col("ranking_nacional").asc_nulls_last(), F.col(S.CODE).asc_nulls_last()))


def land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.land_bronze(_tables(spark, tables_dir), _lake(spark, "bronze"))


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _lake(spark, "manifest")
    manifest = B.ingest_manifest(_tables(spark, tables_dir).landed, paths.bronze)
    return B.merge_manifest(spark, manifest, paths.manifest)


def _raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/raw_files.parquet")


def _delivered_files(spark: SparkSession, tables_dir: str, paths: P.LakePaths) -> DataFrame:
    """Store the delivered files (``raw_files``) in Bronze; returns the manifest."""
    return R.store_files(_raw_files(spark, tables_dir), paths)


def store_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _delivered_files(spark, tables_dir, _lake(spark, "raw-files"))


def raw_file_read_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _lake(spark, "read-report")
    _delivered_files(spark, tables_dir, paths)
    return R.report_files(spark, paths).drop("colunas")


def lake_from_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver, built from the delivered files' bytes; Gold is published beside it."""
    paths = _lake(spark, "raw-lake")
    _delivered_files(spark, tables_dir, paths)
    return R.build_from_bronze(spark, paths)


def silver_snapshots_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's figures as they stood at the end of every month with a delivery."""
    paths = _lake(spark, "monthly")
    files = _raw_files(spark, tables_dir)
    R.store_files(files, paths)
    months = files.select(F.trunc("delivered_at", "month").alias("mes")).distinct().orderBy("mes").collect()
    return H.publish_monthly_silver(spark, paths, [r.mes for r in months])


def file_correction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring Silver up to date with all deliveries, and list what corrected files changed."""
    paths = _lake(spark, "corrections")
    _delivered_files(spark, tables_dir, paths)
    R.build_from_bronze(spark, paths)
    return H.correction_changes(spark, paths)


def expand_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return B.expand_archives(t.landed, t.archives)


def run_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.run_all(_tables(spark, tables_dir), _lake(spark, "quality"))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quality_summary(run_quality_report(spark, tables_dir))


def _bronze_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.bronze_checks(land_bronze(spark, tables_dir))


def _silver_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.silver_checks(build_silver(spark, tables_dir), spark)


def _gold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _silver_and_gold(spark, tables_dir, "gold-checks")
    return Q.gold_checks({n: P.read_gold(spark, paths, n) for n in S.GOLD_DATASETS}, spark)


def check_files_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze_report(spark, tables_dir).where(F.col("check") == "files_present")


def check_files_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze_report(spark, tables_dir).where(F.col("check") == "files_nonempty")


def check_silver_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_report(spark, tables_dir).where(F.col("check") == "nonempty")


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_report(spark, tables_dir).where(F.col("check") == "unique_key")


def check_code_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_report(spark, tables_dir).where(F.col("check") == "code_pattern")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_report(spark, tables_dir).where(F.col("check").startswith("not_null_"))


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver_report(spark, tables_dir).where(F.col("check").startswith("range_"))


def check_datasets_exist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_report(spark, tables_dir).where(F.col("check").startswith("exists_"))


def check_rank_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_report(spark, tables_dir).where(F.col("check") == "rank_complete")


def check_min_distinct_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_report(spark, tables_dir).where(F.col("check") == "min_years")


# --- catalog and SQL ----------------------------------------------------------------

LAKE_DATABASE = "letralake"

# Ad hoc questions answered over the registered tables.
SAMPLE_LAKE_QUERIES = {
    "estados_abaixo_da_meta": (
        "SELECT uf, count(*) AS municipios, avg(diferenca_meta) AS diferenca_media "
        "FROM {db}.comparacao_meta_resultado WHERE status = 'ABAIXO_DA_META' "
        "GROUP BY uf ORDER BY municipios DESC"),
    "evolucao_nacional": (
        "SELECT ano, sum(municipios_na_meta) AS na_meta, sum(qtd_municipios) AS municipios "
        "FROM {db}.evolucao_temporal_uf GROUP BY ano ORDER BY ano"),
    "silver_por_particao": (
        "SELECT ano, uf, count(*) AS linhas FROM {db}.alfabetizacao_integrado "
        "GROUP BY ano, uf ORDER BY ano, uf"),
}


def _registered(spark: SparkSession, tables_dir: str, database: str) -> tuple[P.LakePaths, DataFrame]:
    paths = _silver_and_gold(spark, tables_dir, "catalog")
    tables = {S.SILVER_TABLE: (paths.silver, P.SILVER_PARTITIONS)}
    for name in S.GOLD_DATASETS:
        if P.read_gold(spark, paths, name) is not None:
            tables[name] = (paths.gold(name), ())
    return paths, K.register_tables(spark, database, tables)


def register_lake_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _registered(spark, tables_dir, LAKE_DATABASE)[1]


def sql_over_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths, _ = _registered(spark, tables_dir, LAKE_DATABASE)
    statements = {k: v.format(db=LAKE_DATABASE) for k, v in SAMPLE_LAKE_QUERIES.items()}
    return K.sql_over_lake(spark, statements, f"{paths.root}/consultas")


# --- streaming -------------------------------------------------------------------------

def stream_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    from letralake.streaming import landed_stream
    folder, pattern = landed_stream.listing_files(spark, tables_dir)
    return landed_stream.run_manifest_stream(spark, folder, work_folder(spark, "stream-manifest"), pattern)


def stream_clean_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    from letralake.streaming import landed_stream
    return landed_stream.run_cleaning_stream(spark, tables_dir, work_folder(spark, "stream-clean"))


def stream_target_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from letralake.streaming import verdict_stream
    return verdict_stream.run_verdict_stream(spark, tables_dir, work_folder(spark, "stream-verdicts"))
