"""Structured Streaming jobs.

Each job processes the available input files and returns its output table. A rerun with the same
``output_dir`` resumes from the checkpoint and processes only new files. If ``every`` is set to a
trigger interval such as "1 minute", the job keeps running until it is stopped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobtide.sources.schemas import POSTING_COLUMNS
from jobtide.sources.store import Store
from jobtide.sources.tables import read_rules, read_skill_dictionary, read_tables
from jobtide.streaming import feed, pages, stored
from jobtide.streaming.landing import open_streams


def stream_posting_assembly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Assemble classified postings from list and detail pages, which may arrive in either order."""
    store = Store(spark, output_dir)
    streams = open_streams(store, data_dir, "list_page", "detail_page")
    rules = read_rules(spark, data_dir)
    skill_dictionary = read_skill_dictionary(spark, data_dir)
    pages.start_posting_assembly(
        *streams, rules, skill_dictionary, store, every
    ).awaitTermination()
    return pages.POSTINGS.read(store).select("run_id", *POSTING_COLUMNS)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count fetch successes, rate limits, timeouts and retries per hour as pages arrive."""
    store = Store(spark, output_dir)
    streams = open_streams(store, data_dir, "list_page", "detail_page")
    pages.start_fetch_health(*streams, store, every).awaitTermination()
    return pages.FETCH_HEALTH.read(store)


def stream_first_seen_urls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track when each posting page was first and last seen, and by how many runs."""
    store = Store(spark, output_dir)
    streams = open_streams(store, data_dir, "posting_feed")
    feed.start_page_tracking(*streams, store, every).awaitTermination()
    seen_pages = feed.SEEN_PAGES.read(store)
    return seen_pages.select(
        "page_url", "first_seen", "last_seen", "first_run_id", "run_count"
    )


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming postings and upsert the latest version of each."""
    store = Store(spark, output_dir)
    streams = open_streams(store, data_dir, "posting_feed")
    feed.start_feed_upsert(*streams, store, every).awaitTermination()
    return feed.LATEST_POSTINGS.read(store).select(
        "url_key",
        "row_id",
        "run_id",
        "crawled_at",
        "url",
        "company",
        "position_name",
        "position_category",
        "employment_type",
        "city",
        "salary",
        "skill_count",
    )


def stream_skill_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the skill demand ranking as postings and their skills arrive."""
    store = Store(spark, output_dir)
    streams = open_streams(store, data_dir, "job_posting", "job_skill")
    stored.start_skill_demand(*streams, store, every).awaitTermination()
    return store.read(stored.SKILL_DEMAND)


def stream_entry_level_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit each newly stored intern or new-graduate posting once, with company and crawl time."""
    store = Store(spark, output_dir)
    streams = open_streams(store, data_dir, "job_posting")
    read_lookup_tables = partial(read_tables, spark, data_dir, "company", "crawl_log")
    stored.start_entry_level_alerts(
        *streams, read_lookup_tables, store, every
    ).awaitTermination()
    return stored.ENTRY_LEVEL.read(store)
