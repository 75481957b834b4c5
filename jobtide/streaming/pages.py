"""Streaming queries over incoming list and detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.crawl.fetches import PAGE_KEY, is_successful_fetch
from jobtide.crawl.postings import assemble_postings
from jobtide.functions.keywords import KeywordClassifier, SkillDictionary
from jobtide.operators.dedup import last_per_key
from jobtide.sources.schemas import POSTING_COLUMNS
from jobtide.sources.store import Draft, Store
from jobtide.streaming.arrivals import track_arrivals
from jobtide.streaming.sinks import MergedTable, publish_batches

_OUTCOMES = ("good", "rate_limited", "unanswered", "other_failures")
_COUNTERS = ("fetches", *_OUTCOMES, "retries")


def _sum_counters(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "kind").agg(
        *(F.sum(name).alias(name) for name in _COUNTERS)
    )


POSTINGS = MergedTable(
    "postings", lambda rows: last_per_key(rows, PAGE_KEY, ["batch_id"])
)
FETCH_HEALTH = MergedTable("fetch_health", _sum_counters)


def start_posting_assembly(
    list_page: DataFrame,
    detail_page: DataFrame,
    classifier: KeywordClassifier,
    skill_dictionary: SkillDictionary,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts into ``POSTINGS``. State holds extracted fields, not raw HTML."""

    def write_batch(
        store: Store, draft: Draft, batch_df: DataFrame, batch_id: int
    ) -> None:
        versioned_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        POSTINGS.add(store, draft, versioned_df, batch_id)

    postings = assemble_postings(list_page, detail_page, classifier, skill_dictionary)
    changes = postings.select("run_id", *POSTING_COLUMNS)
    store.declare(POSTINGS.name, changes.schema)
    return publish_batches(changes, store, "posting_assembly", write_batch, every)


def _classify_fetches(fetches: DataFrame, kind: str) -> DataFrame:
    # date_trunc converts through the session time zone, which would shift hours in a DST gap.
    time_parts = (extract("fetched_at") for extract in (F.year, F.month, F.day, F.hour))
    outcome = (
        F.when(is_successful_fetch(), "good")
        .when(F.col("http_status") == 429, "rate_limited")
        .when(F.isnull("http_status"), "unanswered")
        .otherwise("other_failures")
    )
    return fetches.select(
        "fetch_id",
        F.make_timestamp_ntz(*time_parts, F.lit(0), F.lit(0)).alias("hour_start"),
        F.lit(kind).alias("kind"),
        outcome.alias("outcome"),
        (F.col("attempt") > 1).alias("is_retry"),
    )


def start_fetch_health(
    list_page: DataFrame, detail_page: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts deduplicated fetches by event-time hour in ``FETCH_HEALTH``."""
    fetches = _classify_fetches(list_page, "list").union(
        _classify_fetches(detail_page, "detail")
    )
    conditions = {
        "fetches": F.lit(True),
        **{name: F.col("outcome") == name for name in _OUTCOMES},
        "retries": F.col("is_retry"),
    }
    new_fetches = track_arrivals(fetches, fetches.columns).filter("is_new")
    increments = (
        condition.cast("bigint").alias(name) for name, condition in conditions.items()
    )
    changes = new_fetches.select("hour_start", "kind", *increments)
    store.declare(FETCH_HEALTH.name, changes.schema)
    return publish_batches(changes, store, "fetch_health", FETCH_HEALTH.add, every)
