"""Tests that streaming results match batch results after stops, restarts and out-of-order input."""

import os
import random
import shutil
from functools import partial

import pytest

from jobtide.plans import load_sql, marts_sql, streams, streams_sql
from jobtide.sources.schemas import POSTING_COLUMNS, SCHEMAS
from jobtide.sources.store import ResumeError, Store
from jobtide.sources.tables import read_tables
from jobtide.streaming import feed, stored
from jobtide.streaming.landing import read_stream
from jobtide.streaming.sinks import MergedTable
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    query_duckdb,
    stopping_at_commit,
    read_table_rows,
    write_file,
)

PAGE_TABLES = ("list_page", "detail_page")
STREAMS = {
    streams.stream_posting_assembly: (PAGE_TABLES, None),
    streams.stream_fetch_health: (PAGE_TABLES, streams_sql.STREAM_FETCH_HEALTH),
    streams.stream_first_seen_urls: (
        ("posting_feed",),
        streams_sql.STREAM_FIRST_SEEN_URLS,
    ),
    streams.stream_feed_upsert: (("posting_feed",), streams_sql.STREAM_FEED_UPSERT),
    streams.stream_skill_demand: (
        ("job_posting", "job_skill"),
        streams_sql.STREAM_SKILL_DEMAND,
    ),
    streams.stream_entry_level_postings: (
        ("job_posting",),
        marts_sql.MART_ENTRY_LEVEL_POSTINGS,
    ),
}


def expected_rows(job, input_dir):
    if sql := STREAMS[job][1]:
        return query_duckdb(input_dir, sql)
    return plain.select_columns(plain.postings(input_dir), ["run_id", *POSTING_COLUMNS])


def name_of(job):
    return job.__name__


@pytest.mark.parametrize("job", STREAMS, ids=name_of)
def test_late_files_and_replayed_batches_do_not_change_results(
    spark, odd_dir, tmp_path, job
):
    streamed_tables = STREAMS[job][0]
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for name in set(SCHEMAS) - set(streamed_tables):
        write_file(
            landing_dir / f"{name}.parquet", name, read_table_rows(odd_dir, name)
        )

    for delivery_no in range(2):
        for name in streamed_tables:
            rows = read_table_rows(odd_dir, name)
            random.Random(5).shuffle(rows)
            file = landing_dir / f"{name}.parquet" / f"{delivery_no}.parquet"
            write_file(file, name, rows[delivery_no::2])
            backdated_mtime = file.stat().st_mtime - delivery_no * 30 * 86_400
            os.utime(file, (backdated_mtime, backdated_mtime))
        job(spark, landing_dir, output_dir)
        # Delete the last batch's commit log entry so that Spark replays the batch.
        for commit_file in output_dir.glob(f"_checkpoints/*/commits/*{delivery_no}*"):
            commit_file.unlink()

    assert_same_rows(job(spark, landing_dir, output_dir), expected_rows(job, odd_dir))


@pytest.mark.parametrize(
    "after", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize(
    ("job", "progress"),
    [
        (streams.stream_fetch_health, "fetch_health_batch"),
        (streams.stream_first_seen_urls, "page_tracking_batch"),
    ],
)
def test_counters_recover_from_mid_batch_failure(
    spark, odd_dir, tmp_path, job, progress, after
):
    with stopping_at_commit(2, after, noting=progress):
        job(spark, odd_dir, tmp_path)
    assert Store(spark, tmp_path).notes[progress] == (1 if after else 0)
    assert_same_rows(job(spark, odd_dir, tmp_path), expected_rows(job, odd_dir))
    assert Store(spark, tmp_path).notes[progress] >= 2


def test_resume_raises_on_changed_input_or_missing_checkpoint(
    spark, odd_dir, small_data_dir, tmp_path
):
    streams.stream_skill_demand(spark, odd_dir, tmp_path)
    with pytest.raises(ResumeError, match="other input"):
        streams.stream_skill_demand(spark, small_data_dir, tmp_path)
    shutil.rmtree(tmp_path / "_checkpoints")
    with pytest.raises(ResumeError, match="lost the checkpoint"):
        streams.stream_skill_demand(spark, odd_dir, tmp_path)


def test_each_invalid_row_is_quarantined_once_with_its_violations(
    spark, odd_dir, tmp_path
):
    streams.stream_feed_upsert(spark, odd_dir, tmp_path)
    violations_df = feed.QUARANTINE.read(Store(spark, tmp_path)).selectExpr(
        "row_id", "inline(violations)"
    )
    assert_same_rows(violations_df, query_duckdb(odd_dir, load_sql.FEED_VALIDATION))


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    stream_df = read_stream(spark, str(landing_dir), "posting_feed")
    query = feed.start_page_tracking(
        stream_df, Store(spark, tmp_path / "out"), every="0 seconds"
    )
    try:
        for run_id in (1, 2):
            row = {"row_id": run_id, "run_id": run_id, "url": f"page#{run_id}"}
            write_file(tmp_path / "arriving.parquet", "posting_feed", [row])
            (tmp_path / "arriving.parquet").rename(landing_dir / f"{run_id}.parquet")
            query.processAllAvailable()
            seen_pages = feed.SEEN_PAGES.read(Store(spark, tmp_path / "out")).collect()
            assert [(page.page_url, page.run_count) for page in seen_pages] == [
                ("page", run_id)
            ]
    finally:
        query.stop()


def write_landing_file(landing_dir, table, number, **row):
    """Atomically write a single-row file to the table's landing directory."""
    write_file(
        landing_dir / f"{table}.parquet" / f".{number}", table, [{"id": number, **row}]
    )
    (landing_dir / f"{table}.parquet" / f".{number}").rename(
        landing_dir / f"{table}.parquet" / str(number)
    )


def test_running_stream_joins_late_arriving_parent_rows(spark, tmp_path):
    def write_parents(parent_id):
        write_landing_file(
            tmp_path, "company", parent_id, company_name=f"Company {parent_id}"
        )
        write_landing_file(tmp_path, "crawl_log", parent_id)

    def write_posting(number, parent_id):
        foreign_keys = {"company_id": parent_id, "crawl_log_id": parent_id}
        write_landing_file(
            tmp_path, "job_posting", number, employment_type="인턴", **foreign_keys
        )

    def await_emitted_ids():
        query.processAllAvailable()
        return sorted(
            row.id
            for row in stored.ENTRY_LEVEL.read(Store(spark, output_dir)).collect()
        )

    write_parents(1)
    write_posting(1, parent_id=1)
    output_dir = tmp_path / "out"
    postings_path = str(tmp_path / "job_posting.parquet")
    read_parents = partial(read_tables, spark, tmp_path, "company", "crawl_log")
    stream_df = read_stream(spark, postings_path, "job_posting")
    query = stored.start_entry_level_alerts(
        stream_df, read_parents, Store(spark, output_dir), "0 seconds"
    )
    try:
        write_posting(2, parent_id=2)
        assert await_emitted_ids() == [1]
        write_parents(2)
        write_posting(3, parent_id=2)
        assert await_emitted_ids() == [1, 2, 3]
    finally:
        query.stop()


def test_duplicate_skill_is_counted_once_across_restarts(spark, tmp_path):
    write_landing_file(tmp_path, "job_posting", 1)
    for skill_id in (1, 2):
        write_landing_file(
            tmp_path, "job_skill", skill_id, posting_id=1, skill_name="SQL"
        )
        ranking_df = streams.stream_skill_demand(spark, tmp_path, tmp_path / "out")
        assert ranking_df.collect() == [("SQL", 1, 100.0, 1)]


@pytest.mark.parametrize("job", STREAMS, ids=name_of)
def test_stream_over_empty_directories_returns_no_rows(spark, tmp_path, job):
    for name in SCHEMAS:
        if name in STREAMS[job][0]:
            (tmp_path / f"{name}.parquet").mkdir()
        else:
            write_file(tmp_path / f"{name}.parquet", name, [])
    assert job(spark, tmp_path).isEmpty()


def test_merged_table_compacts_parts(spark, tmp_path):
    table = MergedTable("sums", lambda df: df.groupBy("id").sum("n").toDF("id", "n"))
    store, part_counts = Store(spark, tmp_path), []
    for batch_id in range(8):
        draft = store.draft()
        table.add(
            store,
            draft,
            spark.range(batch_id + 1).selectExpr("id", "1L AS n"),
            batch_id,
        )
        draft.commit()
        part_counts.append(len(store.paths("sums")))
        assert dict(table.read(store).collect()) == {
            n: batch_id + 1 - n for n in range(batch_id + 1)
        }
    assert part_counts == [1, 1, 2, 1, 2, 2, 3, 1]
