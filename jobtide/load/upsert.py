"""Upsert a feed into stored tables that already contain postings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import fold
from jobtide.functions.urls import url_key
from jobtide.load.companies import extract_companies, resolve_companies
from jobtide.load.layout import Change, write_changes
from jobtide.load.postings import (
    feed_runs,
    latest_postings,
    load_timestamp,
    skill_names,
)
from jobtide.load.validation import stage_feed
from jobtide.operators.joins import lookup_join
from jobtide.operators.numbering import next_id, number_rows
from jobtide.operators.parallel import run_concurrently
from jobtide.sources.schemas import conform_to_schema
from jobtide.sources.scratch import materialize
from jobtide.sources.store import Draft, Store
from jobtide.sources.tables import StoredLayer


def build_company_inserts(resolved: DataFrame, created_at: Column) -> Change:
    """Build inserts for the new companies in the output of ``resolve_companies``."""
    new_companies = resolved.filter("is_new").withColumn("created_at", created_at)
    return Change(fresh=conform_to_schema(new_companies, "company"))


def resolve_merge_time(store: Store, load_time: datetime | None) -> Column:
    """Return ``load_time``, falling back to an unfinished merge's start time, then to now.

    The start time is persisted in the store's notes so that retries use the same timestamp. A
    merge clears it on commit with ``merge_started_at=None``.
    """
    if not load_time and not store.notes.get("merge_started_at"):
        store.publish({}, merge_started_at=datetime.now(timezone.utc).isoformat())
    return load_timestamp(
        load_time or datetime.fromisoformat(store.notes["merge_started_at"])
    )


def _classify_posting_changes(
    valid_feed: DataFrame, stored: StoredLayer, created_at: Column
) -> DataFrame:
    """Return the latest version of each posting with its target ``id`` and merge ``action``."""
    latest = materialize(
        latest_postings(valid_feed).withColumns(
            {"company_key": fold("company"), "skills": skill_names("skills")}
        )
    )
    existing_keys = stored.job_posting.select(
        url_key("url").alias("url_key"), "id", "url", "created_at"
    )
    updated = materialize(
        lookup_join(existing_keys, latest.drop("url"), "url_key", "id")
    )

    first_id = next_id(
        stored.job_posting.select("id"), stored.job_skill.select("posting_id")
    )
    unmatched = latest.join(updated.select("row_id").distinct(), "row_id", "left_anti")
    inserted = number_rows(unmatched, "id", ["row_id"], start=first_id)
    return materialize(
        updated.withColumn("action", F.lit("updated")).unionByName(
            inserted.withColumns(
                {"action": F.lit("inserted"), "created_at": created_at}
            )
        )
    )


def _build_posting_upserts(changes: DataFrame, companies: DataFrame) -> Change:
    company_ids = companies.select("company_key", F.col("id").alias("company_id"))
    joined = lookup_join(changes, company_ids, "company_key", "id")
    upserts = conform_to_schema(
        joined.withColumnRenamed("run_id", "crawl_log_id"), "job_posting"
    )
    return Change(changes.select("id"), upserts)


def _build_skill_changes(changes: DataFrame, job_skill: DataFrame) -> Change:
    """Replace changed postings' skills. Retained skills keep their lowest id for idempotency."""
    keys = ["posting_id", "skill_name"]
    incoming = changes.select("id", F.explode("skills")).toDF(*keys)
    posting_ids = changes.select(F.col("id").alias("posting_id"))
    existing = lookup_join(job_skill, posting_ids, "posting_id", "id", how="left_semi")
    min_ids = existing.groupBy(*keys).agg(F.min("id").alias("id"))
    joined = materialize(incoming.join(min_ids, keys, "left"))
    unmatched = joined.filter("id IS NULL").drop("id")
    inserted = number_rows(unmatched, "id", keys, start=next_id(job_skill.select("id")))
    upserts = joined.filter("id IS NOT NULL").unionByName(inserted)
    return Change(posting_ids, conform_to_schema(upserts, "job_skill"))


def merge_feed(
    draft: Draft,
    stored: StoredLayer,
    feed: DataFrame,
    created_at: Column,
    crawl_log: DataFrame | None = None,
    may_repeat: bool = True,
) -> None:
    """Upsert a feed, writing the table changes, the quarantine and ``merge_actions`` to ``draft``.

    A stored posting that matches on URL key keeps its id, URL and creation time; its other columns
    and skills are overwritten from the feed. Existing companies and runs are never updated. New
    posting ids start above every stored or referenced id, so orphaned skill rows cannot attach to
    them. New runs are derived from the feed unless ``crawl_log`` is provided.
    """
    valid_feed = stage_feed(draft, feed, may_repeat)
    companies, changes = run_concurrently(
        feed.sparkSession,
        [
            lambda: resolve_companies(extract_companies(valid_feed), stored.company),
            lambda: _classify_posting_changes(valid_feed, stored, created_at),
        ],
    )
    runs = (
        feed_runs(feed, changes)
        if crawl_log is None
        else conform_to_schema(crawl_log, "crawl_log")
    )
    skill_changes, _ = run_concurrently(
        feed.sparkSession,
        [
            lambda: _build_skill_changes(changes, stored.job_skill),
            lambda: draft.write(
                "merge_actions", changes["id", "action", "row_id", "url_key"]
            ),
        ],
    )
    changes_by_table = {
        "crawl_log": Change(fresh=runs.join(stored.crawl_log, "id", "left_anti")),
        "company": build_company_inserts(companies, created_at),
        "job_posting": _build_posting_upserts(changes, companies),
        "job_skill": skill_changes,
    }
    write_changes(draft, stored._asdict(), changes_by_table)


def read_merge_outcomes(store: Store) -> DataFrame:
    """Return the latest merge's outcome and target posting ``id`` for each valid ``row_id``."""
    actions = store.read("merge_actions").withColumnRenamed("row_id", "winner")
    grouped_actions = actions.groupBy("url_key", "action", "winner")
    feed_keys = store.read("valid_feed").select(
        "row_id", url_key("url").alias("url_key")
    )
    outcome = F.when(F.col("row_id") == F.col("winner"), F.col("action")).otherwise(
        "superseded"
    )
    joined = lookup_join(
        feed_keys, grouped_actions.agg(F.min("id").alias("id")), "url_key", "row_id"
    )
    return joined.select("row_id", outcome.alias("outcome"), "id")
