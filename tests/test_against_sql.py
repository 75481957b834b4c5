"""Check every query that can be expressed in SQL against its DuckDB reference query."""

import pytest

from jobtide.cli import JOBS
from jobtide.operators import joins
from jobtide.plans import (
    exports_sql,
    load_sql,
    market_sql,
    marts_sql,
    quality_sql,
    skills_sql,
    streams_sql,
)
from tests.support import assert_same_rows, configured, query_duckdb

MODULES = (
    exports_sql,
    load_sql,
    marts_sql,
    market_sql,
    skills_sql,
    quality_sql,
    streams_sql,
)
SQL = {
    name: getattr(module, name.upper())
    for module in MODULES
    for name in JOBS
    if hasattr(module, name.upper())
}
SQL["stream_entry_level_postings"] = marts_sql.MART_ENTRY_LEVEL_POSTINGS


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, any_dir, name):
    assert_same_rows(JOBS[name](spark, any_dir), query_duckdb(any_dir, SQL[name]))


@pytest.mark.parametrize(
    "name",
    [
        "raw_layer_load",
        "raw_layer_upsert",
        "cascade_purge",
        "stored_layer_repair",
        "stored_layer_reorganise",
        "posting_csv_export",
        "integrity_audit",
        "dimension_distributions",
        "monthly_skill_trend",
        "skill_pair_demand",
        "crawl_run_changes",
        "repost_clusters",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled_and_salted_keys(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 3)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(JOBS[name](spark, odd_dir), query_duckdb(odd_dir, SQL[name]))
