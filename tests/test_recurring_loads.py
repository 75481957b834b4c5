"""Tests for incremental upserts of pages and exports, against SQL over a brute-force feed."""

import os
from collections import Counter
from datetime import datetime, timezone

from jobtide.analytics.marts import create_database_session
from jobtide.plans import end_to_end, load, load_sql, marts_sql
from jobtide.sources.schemas import CSV_HEADER, STORED_TABLES
from jobtide.sources.store import Store
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_rows,
    stopping_at_commit,
    read_table_rows,
    write_tables,
)


def read_stored_tables(spark, store_dir):
    return {
        name: collect_rows(Store(spark, store_dir).read(name)) for name in STORED_TABLES
    }


def expected_outcomes(input_dir, scratch_dir):
    stored_tables = {name: read_table_rows(input_dir, name) for name in STORED_TABLES}
    feed = plain.build_crawl_feed(input_dir)
    tables_dir = write_tables(scratch_dir, posting_feed=feed, **stored_tables)
    merged_by_url = {
        row["url"][:255].lower(): row
        for row in query_duckdb(tables_dir, load_sql.RAW_LAYER_UPSERT)
    }
    valid_ids, latest_ids = (
        {
            row["row_id"]
            for row in query_duckdb(tables_dir, f"WITH {load_sql.FEED} FROM {name}")
        }
        for name in ("valid", "latest")
    )
    status_by_run = {
        run["run_id"]: run["status"] for run in plain.summarize_crawl_runs(input_dir)
    }
    status_by_run |= {run["id"]: run["status"] for run in stored_tables["crawl_log"]}
    columns = (
        "outcome",
        "stored_run_id",
        "stored_run_status",
        "company_name",
        "skills",
    )
    listing_counts = Counter()
    for row in feed:
        listing_counts[row["run_id"]] += 1
        values = ["quarantined", None, None, None, None]
        if row["row_id"] in valid_ids:
            merged_row = merged_by_url[row["url"].strip()[:255].lower()]
            outcome = (
                merged_row["action"] if row["row_id"] in latest_ids else "superseded"
            )
            run_id = merged_row["crawl_log_id"]
            values = [
                outcome,
                run_id,
                status_by_run[run_id],
                merged_row["company_name"],
                merged_row["skills"],
            ]
        listing = {
            "run_id": row["run_id"],
            "list_no": listing_counts[row["run_id"]],
            "url": row["url"],
        }
        yield listing | dict(zip(columns, values))


def test_upsert_reports_outcome_for_every_listed_posting(spark, any_dir, tmp_path):
    outcomes_df = end_to_end.pages_to_upsert(spark, any_dir, tmp_path / "out")
    assert_same_rows(outcomes_df, expected_outcomes(any_dir, tmp_path / "feed"))
    run_ids = {
        row.id for row in Store(spark, tmp_path / "out").read("crawl_log").collect()
    }
    assert run_ids >= {run["run_id"] for run in plain.summarize_crawl_runs(any_dir)}


def test_upsert_is_resumable_and_idempotent(spark, odd_dir, empty_dir, tmp_path):
    with stopping_at_commit(2, noting="fed_from"):
        end_to_end.pages_to_upsert(spark, odd_dir, tmp_path, stored_dir=empty_dir)
    feed_paths = Store(spark, tmp_path).paths("posting_feed")
    end_to_end.pages_to_upsert(spark, odd_dir, tmp_path, stored_dir=empty_dir)
    assert Store(spark, tmp_path).paths("posting_feed") == feed_paths

    tables_before_rerun = read_stored_tables(spark, tmp_path)
    end_to_end.pages_to_upsert(spark, odd_dir, tmp_path)
    for name, rows in read_stored_tables(spark, tmp_path).items():
        assert_same_rows(rows, tables_before_rerun[name])


def test_marts_reflect_each_export_delivery(spark, small_data_dir, tmp_path):
    feed = plain.build_export_feed(small_data_dir)
    expected = []
    for delivery_no in (1, 2):
        rows = [
            row
            for row in feed
            if (row["crawled_at"] < datetime(2026, 5, 1)) == (delivery_no == 1)
        ]
        delivery_dir = write_tables(tmp_path / f"feed {delivery_no}", posting_feed=rows)
        load.raw_layer_upsert(spark, delivery_dir, tmp_path / "merged")
        snapshot_dir = write_tables(
            tmp_path / f"state {delivery_no}",
            **read_stored_tables(spark, tmp_path / "merged"),
        )
        expected += [
            {"delivery_no": delivery_no, **row}
            for row in query_duckdb(snapshot_dir, marts_sql.MART_PUBLISH)
        ]

    with stopping_at_commit(1, after=True, noting="exports_merged_until"):
        end_to_end.exports_to_marts(spark, small_data_dir, tmp_path / "out")
    assert_same_rows(
        end_to_end.exports_to_marts(spark, small_data_dir, tmp_path / "out"), expected
    )
    assert Store(spark, tmp_path / "out").read("posting_feed").count() == len(feed)


def test_empty_deliveries_still_report_mart_counts(spark, empty_dir):
    mart_counts = end_to_end.exports_to_marts(spark, empty_dir).collect()
    assert [(row.row_count, row.posting_total) for row in mart_counts] == [(0, 0)] * 10


def test_incremental_load_ingests_only_newer_files(spark, tmp_path):
    (export_dir := tmp_path / "exports").mkdir()
    for day in (1, 2):
        # Synthetic export with one valid record and one with a missing company.
        records = [
            ",".join(CSV_HEADER.values()),
            f"A,B,,,,,,,,,,url {day}",
            ",B,,,,,,,,,,url",
        ]
        (export_dir / f"{day}.csv").write_text("\n".join(records), "utf-8")
        exported_at = datetime(2026, 6, day, tzinfo=timezone.utc).timestamp()
        os.utime(export_dir / f"{day}.csv", (exported_at, exported_at))
        end_to_end.exports_to_marts(
            spark, export_dir, tmp_path / "out", "lasting", cut_offs=[]
        )

    store = Store(spark, tmp_path / "out")
    assert (
        create_database_session(spark, "lasting")
        .table("mart_job_summary")
        .first()
        .posting_count
        == 2
    )
    assert (
        store.read("posting_feed").count(),
        store.read("invalid_postings").count(),
    ) == (4, 2)
    crawl_times = sorted(row.crawled_at for row in store.read("crawl_log").collect())
    assert crawl_times == [datetime(2026, 6, 1), datetime(2026, 6, 2)]
