"""Tests for incremental file rewrites, monthly partitioning and table repairs."""

from datetime import date, datetime
from pathlib import Path

import pytest

from jobtide.load import layout
from jobtide.load.repair import QUARANTINE_TABLES
from jobtide.plans import load, load_sql, marts, marts_sql, quality
from jobtide.quality.constraints import ConstraintError
from jobtide.sources.schemas import STORED_TABLES
from jobtide.sources.store import Store
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_rows,
    stopping_at_commit,
    read_table_rows,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


def list_stored_files(spark, store_dir):
    store = Store(spark, store_dir)
    return {file for name in STORED_TABLES for file in store.read(name).inputFiles()}


def read_stored_tables(spark, store_dir):
    return {
        name: collect_rows(Store(spark, store_dir).read(name)) for name in STORED_TABLES
    }


@pytest.fixture
def three_months(tmp_path):
    """Write ten postings each for three monthly runs and run 4 (in the feed, not in crawl_log)."""
    return write_tables(
        tmp_path,
        company=[{"id": 1, "company_name": "Acme"}],
        crawl_log=[{"id": n, "crawled_at": datetime(2026, n, 1)} for n in (1, 2, 3)],
        job_posting=[
            {"id": n, "crawl_log_id": n // 10, "url": str(n)} for n in range(10, 50)
        ],
        job_skill=[
            {"id": n, "posting_id": n, "skill_name": "SQL"} for n in range(10, 51)
        ],
        posting_feed=[
            {"row_id": n, "run_id": 4, "url": str(n), "skills": "SQL"} for n in (10, 99)
        ],
    )


def test_small_upsert_rewrites_only_affected_files(spark, small_data_dir, tmp_path):
    output_dir = tmp_path / "out"
    load.raw_layer_upsert(spark, small_data_dir, output_dir)
    files_before = list_stored_files(spark, output_dir)
    for skills in ("SQL", "R"):
        feed = [{"row_id": n, "url": f"new {n}", "skills": skills} for n in range(10)]
        feed_dir = write_tables(tmp_path / skills, posting_feed=feed)
        merged_df = load.raw_layer_upsert(spark, feed_dir, output_dir)
    assert files_before < list_stored_files(spark, output_dir)
    assert [row.skills for row in merged_df.filter("url LIKE 'new %'").collect()] == [
        ["R"]
    ] * 10


def remove_company(store, company_id):
    draft = store.draft()
    delete_ids_df = store.spark.range(company_id, company_id + 1)
    current_tables = {"company": store.read("company")}
    layout.write_changes(
        draft, current_tables, {"company": layout.Change(delete_ids_df)}
    )
    return sorted(row.id for row in draft.commit().read("company").dropna().collect())


def test_write_changes_publishes_only_directory_paths(spark):
    store = Store(spark).publish({"company": spark.range(0, 8, 1, 4)})
    assert remove_company(store, 0) == list(range(1, 8))
    assert all(Path(path).is_dir() for path in store.paths("company"))


def test_write_changes_rewrites_only_affected_id_range(spark, monkeypatch):
    monkeypatch.setattr("jobtide.sources.ranges.ROWS_PER_RANGE", 10)
    draft = Store(spark).draft()
    edge_case_ids_df = spark.sql(f"VALUES (NULL), ({2**62})")
    layout.write_by_id(draft, "company", spark.range(39).union(edge_case_ids_df))
    store = draft.commit()
    paths_before = set(store.paths("company"))
    assert remove_company(store, 0) == [*range(1, 39), 2**62]
    assert store.read("company").filter("id IS NULL").count() == 1
    assert (len(paths_before), len(paths_before & set(store.paths("company")))) == (
        4,
        3,
    )


def test_rewrite_does_not_restore_files_excluded_from_manifest(spark):
    store = Store(spark).publish({"company": spark.range(0, 8, 1, 4)})
    _, *retained_files = sorted(
        map(str, Path(*store.paths("company")).glob("*.parquet"))
    )
    draft = store.draft()
    draft.write("company", spark.range(8, 9), keep=retained_files)
    assert remove_company(draft.commit(), 2) == list(range(3, 9))


def test_upsert_across_multiple_id_ranges(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("jobtide.sources.ranges.ROWS_PER_RANGE", 20)
    merged_df = load.raw_layer_upsert(spark, odd_dir, tmp_path)
    assert len(Store(spark, tmp_path).paths("job_posting")) > 1
    assert_same_rows(merged_df, query_duckdb(odd_dir, load_sql.RAW_LAYER_UPSERT))
    snapshot_dir = write_tables(
        tmp_path / "copy", **read_stored_tables(spark, tmp_path)
    )
    assert_same_rows(
        marts.mart_publish(spark, tmp_path),
        query_duckdb(snapshot_dir, marts_sql.MART_PUBLISH),
    )


def test_upsert_preserves_partitioning_and_rewrites_only_affected_months(
    spark, three_months, tmp_path
):
    load.stored_layer_reorganise(spark, three_months, three_months)
    files_before = list_stored_files(spark, three_months)
    merged_df = load.raw_layer_upsert(spark, three_months, three_months)
    assert_same_rows(merged_df, query_duckdb(three_months, load_sql.RAW_LAYER_UPSERT))

    removed_files = files_before - list_stored_files(spark, three_months)
    rewritten_partitions = {file.split("=")[-1].split("/")[0] for file in removed_files}
    assert rewritten_partitions == {str(JANUARY), "none"}
    snapshot_dir = write_tables(
        tmp_path / "copy", **read_stored_tables(spark, three_months)
    )
    partition_sizes = layout.get_month_partition_sizes(Store(spark, three_months))
    assert_same_rows(
        partition_sizes, query_duckdb(snapshot_dir, load_sql.STORED_LAYER_REORGANISE)
    )
    assert_same_rows(
        marts.mart_publish(spark, three_months),
        query_duckdb(snapshot_dir, marts_sql.MART_PUBLISH),
    )


def test_month_partition_is_read_and_replaced_independently(spark, three_months):
    load.stored_layer_reorganise(spark, three_months, three_months)
    store = Store(spark, three_months)
    files_before = list_stored_files(spark, three_months)
    skills_df = layout.read_run(store, 2).job_skill
    assert sorted(row.id for row in skills_df.collect()) == list(range(20, 30))
    assert all(str(FEBRUARY) in file for file in skills_df.inputFiles())

    runs_df, _, postings_df, skills_df = layout.read_month(store, MARCH)
    with pytest.raises(ConstraintError, match="don't belong"):
        layout.replace_month(store, FEBRUARY, runs_df, postings_df, skills_df)
    layout.replace_month(
        store, MARCH, runs_df, postings_df.filter("id = 30"), skills_df.limit(0)
    )
    assert (store.read("job_posting").count(), store.read("job_skill").count()) == (
        31,
        31,
    )
    assert all(
        str(MARCH) in file
        for file in files_before ^ list_stored_files(spark, three_months)
    )


def test_rewrite_with_missing_row_is_not_published(spark, three_months, monkeypatch):
    original_with_month = layout._with_month
    monkeypatch.setattr(
        layout,
        "_with_month",
        lambda *args: original_with_month(*args).filter("id != 50"),
    )
    with pytest.raises(ConstraintError, match="rows of job_skill"):
        load.stored_layer_reorganise(spark, three_months, three_months)
    assert Store(spark, three_months).names == []


def test_repair_passes_audits_quarantines_originals_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    with stopping_at_commit(1):
        load.stored_layer_repair(spark, odd_dir, tmp_path)
    assert Store(spark, tmp_path).names == []
    actions = load.stored_layer_repair(spark, odd_dir, tmp_path).collect()
    repaired_tables = read_stored_tables(spark, tmp_path)
    audits = (
        quality.integrity_audit,
        quality.url_fragment_duplicates,
        quality.skill_count_reconcile,
    )
    assert all(audit(spark, tmp_path).isEmpty() for audit in audits)

    assert load.stored_layer_repair(spark, odd_dir, tmp_path).isEmpty()
    for name, rows in read_stored_tables(spark, tmp_path).items():
        assert_same_rows(rows, repaired_tables[name])
    for name, quarantine_table in QUARANTINE_TABLES.items():
        repaired_ids = {row.id for row in actions if row.table_name == name}
        original_rows = [
            row for row in read_table_rows(odd_dir, name) if row["id"] in repaired_ids
        ]
        quarantine_df = Store(spark, tmp_path).read(quarantine_table)
        assert_same_rows(quarantine_df.select(*original_rows[0]), original_rows)
