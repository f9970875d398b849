"""Each job with a DuckDB statement agrees with it on the given tables."""

import pytest

from letralake.plans import jobs, reference_sql
from tests.compare import compare, duckdb_frame

ORDERED = {
    "gold_state_trend": ["uf", "ano"],
    "national_trend": ["ano"],
    "gold_target_comparison": ["diferenca_meta", "co_municipio"],
    "gold_target_comparison_unknown_null": ["diferenca_meta", "co_municipio"],
    "gold_ranking": ["ranking_nacional", "co_municipio"],
}

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql.ORACLES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables_dir = f"{data_dir}/{folder}"
    expected = duckdb_frame(tables_dir, reference_sql.ORACLES[name])
    problems = compare(getattr(jobs, name)(spark, tables_dir), expected, ORDERED.get(name))
    assert not problems, problems
