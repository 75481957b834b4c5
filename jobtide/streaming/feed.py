"""Streaming queries over the incoming feed of denormalised postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.functions.text import trim
from jobtide.functions.urls import page_url
from jobtide.load.postings import latest_postings
from jobtide.load.validation import validate_feed
from jobtide.sources.store import Draft, Store
from jobtide.streaming.arrivals import track_arrivals
from jobtide.streaming.sinks import MergedTable, publish_batches


def _merge_seen_pages(rows: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct("first_seen", "first_row_id", "first_run_id"))
    pages = rows.groupBy("page_url").agg(
        first_occurrence.alias("first"),
        F.max("last_seen").alias("last_seen"),
        F.sum("run_count").alias("run_count"),
    )
    return pages.select("page_url", "first.*", "last_seen", "run_count")


SEEN_PAGES = MergedTable("seen_pages", _merge_seen_pages)
LATEST_POSTINGS = MergedTable("latest_postings", latest_postings)
QUARANTINE = MergedTable("quarantine", lambda rows: rows.distinct())


def start_page_tracking(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates ``SEEN_PAGES``.

    State is keyed by page and run, which avoids an unbounded list of runs for pages that appear
    in every run. Each new key increments the page's run count.
    """
    pages = feed.withColumn("page_url", page_url(trim("url"))).filter("page_url != ''")
    page_runs = track_arrivals(
        pages,
        ["page_url", "run_id"],
        first=F.min(F.struct("crawled_at", "row_id")),
        last_seen=F.max("crawled_at"),
    )
    changes = page_runs.selectExpr(
        "page_url",
        "first.crawled_at AS first_seen",
        "first.row_id AS first_row_id",
        "run_id AS first_run_id",
        "last_seen",
        "CAST(is_new AS bigint) AS run_count",
    )
    store.declare(SEEN_PAGES.name, changes.schema)
    return publish_batches(changes, store, "page_tracking", SEEN_PAGES.add, every)


def start_feed_upsert(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that atomically updates ``LATEST_POSTINGS`` and ``QUARANTINE``.

    The upsert keeps the latest version regardless of merge order, so the query is stateless.
    """

    def write_batch(
        store: Store, draft: Draft, batch_df: DataFrame, batch_id: int
    ) -> None:
        is_valid = F.size("violations") == 0
        batch_df.persist()
        try:
            LATEST_POSTINGS.add(
                store, draft, batch_df.filter(is_valid).drop("violations"), batch_id
            )
            QUARANTINE.add(store, draft, batch_df.filter(~is_valid), batch_id)
        finally:
            batch_df.unpersist()

    validated_df = validate_feed(feed)
    store.declare(LATEST_POSTINGS.name, latest_postings(feed).schema)
    store.declare(QUARANTINE.name, validated_df.schema)
    return publish_batches(
        validated_df, store, "feed_upsert", write_batch, every, mode="append"
    )
