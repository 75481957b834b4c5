"""Tests for load job output, failure recovery and idempotency."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from jobtide.load import first_load
from jobtide.plans import end_to_end, load, load_sql, marts_sql, quality
from jobtide.quality.constraints import ConstraintError
from jobtide.sources.schemas import SCHEMAS
from jobtide.sources.store import Store
from jobtide.sources.tables import STORED_TABLES
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_rows,
    stopping_at_commit,
    read_table_rows,
    write_tables,
)

LOAD_TIME = datetime(2026, 3, 8, 2, 30)


def read_published_tables(spark, store_dir):
    store = Store(spark, store_dir)
    return {name: collect_rows(store.read(name)) for name in STORED_TABLES}


def assert_same_tables(actual, expected):
    for name in STORED_TABLES:
        assert_same_rows(actual[name], expected[name])


def test_each_feed_row_is_valid_or_quarantined(spark, odd_dir, tmp_path):
    violations = collect_rows(load.feed_validation(spark, odd_dir, tmp_path))
    valid_ids, quarantined_ids = (
        [row["row_id"] for row in collect_rows(Store(spark, tmp_path).read(name))]
        for name in ("valid_feed", "quarantine")
    )
    input_ids = {row["row_id"] for row in read_table_rows(odd_dir, "posting_feed")}
    assert sorted(valid_ids + quarantined_ids) == sorted(input_ids)
    assert set(quarantined_ids) == {row["row_id"] for row in violations}


def test_initial_load_writes_valid_tables_with_declared_schemas(
    spark, odd_dir, tmp_path
):
    load.raw_layer_load(spark, odd_dir, tmp_path, LOAD_TIME)
    store = Store(spark, tmp_path)
    tables = read_published_tables(spark, tmp_path)

    for name in STORED_TABLES:
        assert spark.read.parquet(*store.paths(name)).schema == SCHEMAS[name]
    assert {row["created_at"] for row in tables["company"] + tables["job_posting"]} == {
        LOAD_TIME
    }
    assert quality.integrity_audit(spark, tmp_path).isEmpty()
    expected_runs = query_duckdb(
        odd_dir,
        f"""WITH {load_sql.FEED}
        SELECT run_id AS id, arg_min(crawled_at, row_id) AS crawled_at,
               arg_min(coalesce(left(source_url, 255), ''), row_id) AS source_url,
               13 AS total_pages,
               count(*) FILTER (row_id IN (SELECT row_id FROM earliest)) AS total_rows,
               'success' AS status, NULL AS note
        FROM cleaned GROUP BY run_id""",
    )
    assert_same_rows(store.read("crawl_log"), expected_runs)
    assert (
        quality.stored_constraint_audit(spark, tmp_path)
        .filter("violating_rows > 0")
        .isEmpty()
    )


def test_interrupted_initial_load_publishes_nothing_and_restarts_cleanly(
    spark, odd_dir, tmp_path
):
    with stopping_at_commit(1):
        load.raw_layer_load(spark, odd_dir, tmp_path)
    assert Store(spark, tmp_path).names == []
    assert_same_rows(
        load.raw_layer_load(spark, odd_dir, tmp_path),
        query_duckdb(odd_dir, load_sql.RAW_LAYER_LOAD),
    )


@pytest.mark.parametrize("damage", [lambda df: df.union(df), lambda df: df.limit(1)])
def test_tables_with_key_violations_are_not_published(
    spark, odd_dir, tmp_path, monkeypatch, damage
):
    original_feed_runs = first_load.feed_runs
    monkeypatch.setattr(
        first_load, "feed_runs", lambda *tables: damage(original_feed_runs(*tables))
    )
    with pytest.raises(ConstraintError, match="crawl_log.id"):
        load.raw_layer_load(spark, odd_dir, tmp_path)
    assert Store(spark, tmp_path).names == []


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    load.raw_layer_upsert(spark, odd_dir, tmp_path)
    initial_tables = read_published_tables(spark, tmp_path)
    rerun_df = load.raw_layer_upsert(spark, odd_dir, tmp_path)

    assert rerun_df.filter("action = 'inserted'").isEmpty()
    assert_same_tables(read_published_tables(spark, tmp_path), initial_tables)
    assert all(
        len({row["id"] for row in rows}) == len(rows)
        for rows in initial_tables.values()
    )
    for name in ("company", "crawl_log"):
        assert all(
            row in initial_tables[name] for row in read_table_rows(odd_dir, name)
        )
    feed_run_ids = {row["run_id"] for row in read_table_rows(odd_dir, "posting_feed")}
    assert feed_run_ids <= {row["id"] for row in initial_tables["crawl_log"]}


def test_upsert_matches_company_id_assign_and_deduplicates_skills(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        company=[{"id": 1, "company_name": "Old"}],
        job_posting=[{"id": 1, "url": "a"}, {"id": 2, "url": "b", "company_id": 50}],
        job_skill=[{"id": n, "posting_id": 1, "skill_name": "SQL"} for n in (7, 4)],
        posting_feed=[{"row_id": 1, "url": "a", "skills": "SQL, R"}],
    )
    load.raw_layer_upsert(spark, input_dir, tmp_path / "out")
    tables = read_published_tables(spark, tmp_path / "out")
    assert {row["id"] for row in tables["company"]} == {1, 2}
    assert load.company_id_assign(spark, input_dir).first().id == 2
    assert {row["id"]: row["skill_name"] for row in tables["job_skill"]} == {
        4: "SQL",
        8: "R",
    }


def test_restarted_upsert_matches_uninterrupted_run(spark, odd_dir, tmp_path):
    with stopping_at_commit(2):
        load.raw_layer_upsert(spark, odd_dir, tmp_path / "stopped")
    interrupted_store = Store(spark, tmp_path / "stopped")
    assert interrupted_store.names == []

    load.raw_layer_upsert(spark, odd_dir, tmp_path / "stopped")
    started_at = datetime.fromisoformat(interrupted_store.notes["merge_started_at"])
    load.raw_layer_upsert(spark, odd_dir, tmp_path / "whole", started_at)
    assert_same_tables(
        read_published_tables(spark, tmp_path / "stopped"),
        read_published_tables(spark, tmp_path / "whole"),
    )


def test_new_companies_are_inserted_once(spark, odd_dir, tmp_path):
    resolved_df = load.company_id_assign(spark, odd_dir, tmp_path, LOAD_TIME)
    new_companies = collect_rows(
        resolved_df.filter("is_new").select("id", "company_name", "company_size")
    )
    expected = read_table_rows(odd_dir, "company") + [
        row | {"created_at": LOAD_TIME} for row in new_companies
    ]
    assert load.company_id_assign(spark, odd_dir, tmp_path).filter("is_new").isEmpty()
    assert_same_rows(Store(spark, tmp_path).read("company"), expected)


def test_purge_deletes_exactly_reported_rows_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    with stopping_at_commit(1):
        load.cascade_purge(spark, odd_dir, tmp_path)
    deleted_keys = {
        (row.table_name, row.id)
        for row in load.cascade_purge(spark, odd_dir, tmp_path).collect()
    }
    expected_tables = {
        name: [
            row
            for row in read_table_rows(odd_dir, name)
            if (name, row["id"]) not in deleted_keys
        ]
        for name in STORED_TABLES
    }
    assert_same_tables(read_published_tables(spark, tmp_path), expected_tables)
    existing_violations_df = quality.integrity_audit(spark, odd_dir)
    assert (
        quality.integrity_audit(spark, tmp_path)
        .exceptAll(existing_violations_df)
        .isEmpty()
    )

    assert load.cascade_purge(spark, odd_dir, tmp_path).isEmpty()
    assert_same_tables(read_published_tables(spark, tmp_path), expected_tables)


def test_backfill_applies_only_reported_changes_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    backfilled_df = load.label_backfill(spark, odd_dir, tmp_path).select(
        "id", "employment_type", "city"
    )
    updates_by_id = {row["id"]: row for row in collect_rows(backfilled_df)}
    expected = [
        row | updates_by_id.get(row["id"], {})
        for row in read_table_rows(odd_dir, "job_posting")
    ]
    assert load.label_backfill(spark, odd_dir, tmp_path).isEmpty()
    assert_same_rows(Store(spark, tmp_path).read("job_posting"), expected)


def expected_summary(input_dir, temp_dir):
    """Compute the job summary for pages in ``input_dir`` using brute-force and SQL references."""
    runs_by_id = {run["run_id"]: run for run in plain.summarize_crawl_runs(input_dir)}
    postings = sorted(
        plain.postings(input_dir), key=lambda row: (row["run_id"], row["url"])
    )
    feed = [
        row | runs_by_id[row["run_id"]] | {"row_id": n}
        for n, row in enumerate(postings)
    ]
    loaded_rows = query_duckdb(
        write_tables(temp_dir / "feed", posting_feed=feed), load_sql.RAW_LAYER_LOAD
    )
    rows = [row | {"id": n, "company_id": n} for n, row in enumerate(loaded_rows)]
    return query_duckdb(
        write_tables(temp_dir / "stored", job_posting=rows, company=rows),
        marts_sql.MART_JOB_SUMMARY,
    )


def test_pages_to_marts_matches_reference(spark, any_dir, tmp_path):
    summary_df = end_to_end.pages_to_marts(spark, any_dir, tmp_path / "out")
    assert_same_rows(summary_df, expected_summary(any_dir, tmp_path))
    runs_df = Store(spark, tmp_path / "out").read("crawl_log")
    runs_df = runs_df.select(
        F.col("id").alias("run_id"), "crawled_at", "total_rows", "status"
    )
    assert_same_rows(
        runs_df,
        plain.select_columns(plain.summarize_crawl_runs(any_dir), runs_df.columns),
    )


def test_pages_to_marts_resumes_and_detects_changed_input(
    spark, odd_dir, empty_dir, tmp_path
):
    output_dir = tmp_path / "out"
    with stopping_at_commit(2):
        end_to_end.pages_to_marts(spark, odd_dir, output_dir)
    posting_paths = Store(spark, output_dir).paths("postings")

    assert_same_rows(
        end_to_end.pages_to_marts(spark, odd_dir, output_dir),
        expected_summary(odd_dir, tmp_path),
    )
    end_to_end.pages_to_marts(spark, odd_dir, output_dir)
    assert (
        Store(spark, output_dir).paths("postings"),
        Store(spark, output_dir).version,
    ) == (posting_paths, 2)
    assert end_to_end.pages_to_marts(spark, empty_dir, output_dir).isEmpty()
