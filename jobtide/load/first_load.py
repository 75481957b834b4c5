"""Run the initial load of a feed into empty stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import fold
from jobtide.load.companies import extract_companies
from jobtide.load.layout import write_by_id
from jobtide.load.postings import (
    get_earliest_postings,
    feed_runs,
    explode_posting_skills,
)
from jobtide.load.validation import stage_feed
from jobtide.operators.joins import lookup_join
from jobtide.operators.parallel import run_concurrently
from jobtide.quality.constraints import require_valid_keys
from jobtide.sources.schemas import STORED_TABLES, conform_to_schema
from jobtide.sources.scratch import materialize
from jobtide.sources.store import Draft
from jobtide.sources.tables import StoredLayer


def load_feed(
    draft: Draft,
    feed: DataFrame,
    created_at: Column,
    crawl_log: DataFrame | None = None,
    may_repeat: bool = True,
) -> StoredLayer:
    """Write the four tables and the quarantine to ``draft`` and validate key constraints.

    Each company and posting uses the ``row_id`` of its earliest feed row as its id, which is
    unique and deterministic without a global sort. Runs are derived from the feed unless
    ``crawl_log`` is provided.
    """
    valid_feed = stage_feed(draft, feed, may_repeat)
    companies = extract_companies(valid_feed).withColumns(
        {"id": F.col("first_row_id"), "created_at": created_at}
    )
    company, postings = run_concurrently(
        feed.sparkSession,
        [
            lambda: write_by_id(
                draft, "company", conform_to_schema(companies, "company")
            ),
            lambda: materialize(
                get_earliest_postings(valid_feed).drop("url_key", "sightings")
            ),
        ],
    )

    company_ids = company.select(
        fold("company_name").alias("company_key"), F.col("id").alias("company_id")
    )
    keyed_postings = postings.withColumn("company_key", fold("company"))
    job_posting = lookup_join(
        keyed_postings, company_ids, "company_key", "row_id"
    ).withColumns(
        {
            "id": F.col("row_id"),
            "crawl_log_id": F.col("run_id"),
            "created_at": created_at,
        }
    )
    job_skill = explode_posting_skills(
        postings, F.col("row_id").alias("posting_id")
    ).withColumn("id", F.monotonically_increasing_id() + 1)
    tables = {
        "crawl_log": feed_runs(feed, postings) if crawl_log is None else crawl_log,
        "job_posting": job_posting,
        "job_skill": job_skill,
    }
    run_concurrently(
        feed.sparkSession,
        [
            partial(write_by_id, draft, name, conform_to_schema(df, name))
            for name, df in tables.items()
        ],
    )

    layer = StoredLayer(*map(draft.read, STORED_TABLES))
    require_valid_keys(layer)
    return layer
