"""Jobs that build and maintain the stored tables.

Jobs that update existing tables never modify their input. They read the tables published in
``output_dir``, falling back to those in ``data_dir``, and publish a new version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.load import flatten, layout, purge, repair, upsert
from jobtide.load.backfill import backfill_labels
from jobtide.load.companies import extract_companies, resolve_companies
from jobtide.load.first_load import load_feed
from jobtide.load.postings import (
    get_earliest_postings,
    load_timestamp,
    explode_posting_skills,
)
from jobtide.load.validation import stage_feed, get_valid_rows
from jobtide.sources.schemas import STORED_TABLES, conform_to_schema
from jobtide.sources.store import Store
from jobtide.sources.tables import StoredLayer, read_current, read_rules, read_table

_POSTING_VALUES = (
    "position_name",
    "position_category",
    "employment_type",
    "city",
    "location_detail",
    "duration",
    "salary",
    "skill_count",
)


def _read_valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_rows(read_table(spark, data_dir, "posting_feed"))


def feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into ``valid_feed`` and ``quarantine``, and return one row per violation."""
    draft = Store(spark, output_dir).draft()
    stage_feed(draft, read_table(spark, data_dir, "posting_feed"))
    return draft.commit().read("quarantine").select("row_id", F.inline("violations"))


def company_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per company in the feed, deduplicating names ignoring case and accents."""
    return extract_companies(_read_valid_feed(spark, data_dir)).drop(
        "company_key", "first_row_id"
    )


def company_id_assign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Resolve the feed's companies to stored ids and insert the new ones into ``company``."""
    store = Store(spark, output_dir)
    current_tables = read_current(store, data_dir, "company")
    resolved = resolve_companies(
        extract_companies(_read_valid_feed(spark, data_dir)), current_tables["company"]
    )
    draft = store.draft()
    inserts = upsert.build_company_inserts(resolved, load_timestamp(load_time))
    layout.write_changes(draft, current_tables, {"company": inserts})
    draft.commit()
    return resolved.drop("company_key")


def posting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's earliest valid feed row, with blanks cleaned and defaults applied."""
    postings = get_earliest_postings(_read_valid_feed(spark, data_dir))
    return postings.select(
        "row_id", "run_id", "url", "company", *_POSTING_VALUES, "sightings"
    )


def skill_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table from the feed, with one row per posting and required skill."""
    skills = explode_posting_skills(
        get_earliest_postings(_read_valid_feed(spark, data_dir)), "row_id", "url"
    )
    return skills.select("row_id", "skill_name", "url", "skill_no")


def raw_layer_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Run the initial load: validate the feed and normalise it into the four stored tables.

    Returns the loaded postings, read back by joining all four tables.
    """
    draft = Store(spark, output_dir).draft()
    stored_layer = load_feed(
        draft, read_table(spark, data_dir, "posting_feed"), load_timestamp(load_time)
    )
    draft.commit()

    postings = flatten.with_parents(
        stored_layer.job_posting, stored_layer.company, stored_layer.crawl_log
    )
    postings = flatten.with_skill_set(postings, stored_layer.job_skill)
    parent_cols = ("crawl_log_id", "crawled_at", "company_name", "company_size")
    return postings.select("url", *parent_cols, *_POSTING_VALUES, "skills")


def raw_layer_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Upsert the feed into the stored tables, preserving ids, unique keys and foreign keys.

    Returns every posting after the upsert, with its action (inserted, updated or kept).
    """
    store = Store(spark, output_dir)
    stored_layer = StoredLayer(**read_current(store, data_dir, *STORED_TABLES))
    created_at = upsert.resolve_merge_time(store, load_time)
    draft = store.draft()
    upsert.merge_feed(
        draft, stored_layer, read_table(spark, data_dir, "posting_feed"), created_at
    )
    draft.commit(merge_started_at=None)

    postings = flatten.with_company(store.read("job_posting"), store.read("company"))
    return (
        flatten.with_skill_set(postings, store.read("job_skill"))
        .join(store.read("merge_actions"), "id", "left")
        .fillna({"action": "kept"})
        .select(
            "url",
            "id",
            "action",
            "company_name",
            "crawl_log_id",
            *_POSTING_VALUES,
            "skills",
        )
    )


def cascade_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested companies, runs and postings, cascading to all dependent rows.

    Publishes the four updated tables together with ``deleted_rows``, which it returns.
    """
    store = Store(spark, output_dir)
    stored_layer = StoredLayer(**read_current(store, data_dir, *STORED_TABLES))
    delete_requests = read_table(spark, data_dir, "delete_request")
    draft = store.draft()
    deletions = draft.write(
        "deleted_rows", purge.plan_deletions(delete_requests, stored_layer)
    )
    layout.write_changes(
        draft, stored_layer._asdict(), purge.deletions_to_changes(deletions)
    )
    draft.commit()
    return deletions


def label_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing employment types and cities in ``job_posting``; return the updated rows."""
    store = Store(spark, output_dir)
    current_tables = read_current(store, data_dir, "job_posting")
    backfilled = backfill_labels(
        current_tables["job_posting"], read_rules(spark, data_dir)
    )
    draft = store.draft()
    updated = draft.write(
        "filled_labels", backfilled.filter("employment_filled OR city_filled")
    )
    change = layout.Change(
        updated.select("id"), conform_to_schema(updated, "job_posting")
    )
    layout.write_changes(draft, current_tables, {"job_posting": change})
    draft.commit()
    return updated.select(
        "id", "employment_type", "city", "employment_filled", "city_filled"
    )


def stored_layer_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine orphaned and duplicate rows and recompute skill counts to keep marts consistent.

    Returns the repair action for each affected row. The original rows are appended unchanged to
    ``quarantined_postings`` and ``quarantined_skills``.
    """
    store = Store(spark, output_dir)
    draft = store.draft()
    repair.repair(draft, StoredLayer(**read_current(store, data_dir, *STORED_TABLES)))
    return repair.read_repair_actions(draft.commit())


def stored_layer_reorganise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the stored tables by crawl month, so months can be read and replaced independently.

    Also compacts the small files left by repeated upserts. Returns statistics for each partition.
    """
    store = Store(spark, output_dir)
    draft = store.draft()
    layout.partition_by_month(
        draft, StoredLayer(**read_current(store, data_dir, *STORED_TABLES))
    )
    return layout.get_month_partition_sizes(draft.commit())
