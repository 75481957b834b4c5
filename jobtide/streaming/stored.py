"""Streaming queries over the stored posting and skill tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jobtide import domain
from jobtide.analytics.marts import ENTRY_LEVEL_COLUMNS
from jobtide.analytics.skills import count_postings_by_skill
from jobtide.functions.numbers import percent
from jobtide.load.flatten import with_parents
from jobtide.operators.ranking import with_rank
from jobtide.sources.store import Draft, Store
from jobtide.streaming.sinks import MergedTable, publish_batches

SKILL_DEMAND = "skill_demand"
ENTRY_LEVEL = MergedTable("entry_level_postings", lambda df: df)
PENDING_POSTINGS = "postings_without_parents"

_SKILL_DEMAND_SCHEMA = (
    "skill_name string, posting_count bigint, demand_rate_pct double, skill_rank bigint"
)


def start_skill_demand(
    job_posting: DataFrame, job_skill: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that publishes ``SKILL_DEMAND`` after each batch.

    Posting-skill pairs are deduplicated across batches. Total postings are counted under a null
    skill name to avoid a stream-stream join.
    """

    def write_batch(
        _store: Store, draft: Draft, batch_df: DataFrame, _batch_id: int
    ) -> None:
        counts = draft.write("skill_counts", batch_df)
        total_postings = (
            counts.filter("skill_name IS NULL").agg(F.sum("posting_count")).scalar()
        )
        demand_df = counts.filter("skill_name IS NOT NULL").withColumn(
            "demand_rate_pct", percent("posting_count", total_postings)
        )
        draft.write(SKILL_DEMAND, with_rank(demand_df, "skill_rank"))

    unique_pairs = job_skill.select("posting_id", "skill_name").dropDuplicates()
    mentions = unique_pairs.select("skill_name").union(
        job_posting.select(F.lit(None).cast("string"))
    )
    store.declare(SKILL_DEMAND, StructType.fromDDL(_SKILL_DEMAND_SCHEMA))
    return publish_batches(
        count_postings_by_skill(mentions),
        store,
        "skill_demand",
        write_batch,
        every,
        "complete",
    )


def start_entry_level_alerts(
    job_posting: DataFrame,
    read_parents: Callable[[], Sequence[DataFrame]],
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append new entry-level postings to ``ENTRY_LEVEL``, enriched with company and crawl time.

    ``read_parents`` is called for each batch to load the current ``company`` and ``crawl_log``.
    Postings with missing parent rows are buffered in ``PENDING_POSTINGS`` and retried each batch.
    """
    has_parents = F.isnotnull("company_name") & F.isnotnull("crawled_at")

    def write_batch(
        store: Store, draft: Draft, batch_df: DataFrame, batch_id: int
    ) -> None:
        postings = draft.write("arrived_postings", batch_df).unionByName(
            store.read(PENDING_POSTINGS)
        )
        joined_df = with_parents(postings, *read_parents())
        alerts = joined_df.filter(has_parents).select(*ENTRY_LEVEL_COLUMNS)
        ENTRY_LEVEL.add(store, draft, alerts, batch_id)
        draft.write(
            PENDING_POSTINGS, joined_df.filter(~has_parents).select(*batch_df.columns)
        )

    store.declare(PENDING_POSTINGS, job_posting.schema)
    output_df = with_parents(store.read(PENDING_POSTINGS), *read_parents()).select(
        *ENTRY_LEVEL_COLUMNS
    )
    store.declare(ENTRY_LEVEL.name, output_df.schema)
    entry_level = job_posting.filter(
        F.col("employment_type").isin(*domain.ENTRY_LEVEL_TYPES)
    )
    return publish_batches(
        entry_level, store, "entry_level_alerts", write_batch, every, "append"
    )
