"""End-to-end pipelines from landed pages or CSV exports to the stored tables and marts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.analytics.marts import (
    get_mart_sizes,
    publish_marts,
    create_database_session,
)
from jobtide.crawl.extraction import INPUTS, extract_changed_runs, extract_pages
from jobtide.load import feeds, flatten, upsert
from jobtide.load.deliveries import merge_delivery
from jobtide.load.first_load import load_feed
from jobtide.load.postings import load_timestamp
from jobtide.operators.joins import lookup_join
from jobtide.sources.csv_exports import write_run_exports
from jobtide.sources.schemas import SCHEMAS, STORED_TABLES
from jobtide.sources.scratch import materialize
from jobtide.sources.store import Store
from jobtide.sources.tables import StoredLayer, compute_fingerprints, read_current

log = logging.getLogger(__name__)


def _is_done(store: Store, note: str, fingerprints: list[str]) -> bool:
    if is_done := store.notes.get(note) == fingerprints:
        log.info("already %s this input", note.replace("_", " "))
    return is_done


def _read_crawl_log(store: Store) -> DataFrame:
    return store.read("crawl_runs").withColumnRenamed("run_id", "id")


def pages_to_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Extract postings from pages, load the stored tables and publish the marts over them.

    Each stage is committed with an input fingerprint and is skipped if the fingerprint is
    unchanged, so a restart repeats only unfinished work. When new pages land, only the affected
    runs are reparsed. Returns the job summary mart.
    """
    store = Store(spark, output_dir)
    fingerprints = compute_fingerprints(spark, data_dir, *INPUTS)
    if not _is_done(store, "extracted_from", fingerprints):
        draft = store.draft()
        extract_changed_runs(draft, data_dir)
        draft.commit(extracted_from=fingerprints)
    if not _is_done(store, "loaded_from", fingerprints):
        draft = store.draft()
        feed = feeds.build_crawl_feed(
            store.read("postings"), store.read("crawl_runs"), order="url"
        )
        load_feed(
            draft,
            feed,
            load_timestamp(load_time),
            _read_crawl_log(store),
            may_repeat=False,
        )
        draft.commit(loaded_from=fingerprints)

    publish_marts(spark, store.root, database)
    return spark.table("mart_job_summary")


def pages_to_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Upsert postings from newly landed pages into the stored tables and report each outcome.

    Reads the tables from ``output_dir`` or, on the first run, from ``stored_dir`` or ``data_dir``.
    Also publishes ``posting_feed``, ``csv`` and ``quarantine``. Returns every listed posting with
    its outcome (inserted, updated, superseded or quarantined) and its current stored values.
    """
    store = Store(spark, output_dir)
    fingerprints = compute_fingerprints(spark, data_dir, *INPUTS)
    if not _is_done(store, "fed_from", fingerprints):
        draft = store.draft()
        feed = draft.write(
            "posting_feed", feeds.build_crawl_feed(*extract_pages(draft, data_dir))
        )
        write_run_exports(
            feeds.with_row_number_in_run(feed, "list_no"), draft.folder("csv")
        )
        draft.commit(fed_from=fingerprints, extracted_from=fingerprints)

    feed = store.read("posting_feed")
    stored_layer = StoredLayer(
        **read_current(store, stored_dir or data_dir, *STORED_TABLES)
    )
    created_at = upsert.resolve_merge_time(store, load_time)
    draft = store.draft()
    upsert.merge_feed(
        draft, stored_layer, feed, created_at, _read_crawl_log(store), may_repeat=False
    )
    draft.commit(merge_started_at=None, fed_from=None)

    crawl_log, company, job_posting, job_skill = map(store.read, STORED_TABLES)
    merged_ids = store.read("merge_actions").select("id")
    merged_postings = flatten.with_skill_set(
        flatten.with_parents(
            materialize(job_posting.join(merged_ids, "id")), company, crawl_log
        ),
        job_skill.join(merged_ids.toDF("posting_id"), "posting_id"),
    )
    outcomes = lookup_join(
        materialize(upsert.read_merge_outcomes(store)), merged_postings, "id", "row_id"
    ).select(
        "row_id",
        "outcome",
        F.col("crawl_log_id").alias("stored_run_id"),
        F.col("status").alias("stored_run_status"),
        "company_name",
        "skills",
    )
    listings = feeds.with_row_number_in_run(feed, "list_no")
    listings = listings.select("row_id", "run_id", F.col("list_no").cast("int"), "url")
    return (
        listings.join(outcomes, "row_id", "left")
        .fillna({"outcome": "quarantined"})
        .drop("row_id")
    )


def exports_to_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "job_marts",
    cut_offs: Sequence[datetime] = (datetime(2026, 5, 1),),
    load_time: datetime | None = None,
    unpack: bool = True,
) -> DataFrame:
    """Upsert deliveries of CSV exports into the stored tables, keeping the marts up to date.

    The tables start empty, and the marts over them are saved in ``database``. ``cut_offs`` split
    the files into deliveries by export time; a later run adds newer files to the last delivery.
    Returns the size of each mart after each delivery, as read from a separate session.
    """
    store = Store(spark, output_dir)
    for name in STORED_TABLES:
        store.declare(name, SCHEMAS[name])
    publish_marts(spark, store.root, database)

    for delivery_no, cut_off in enumerate([*sorted(cut_offs), None], start=1):
        mart_size_paths = store.paths("mart_sizes") if "mart_sizes" in store else []
        if cut_off and delivery_no <= len(mart_size_paths):
            continue
        merge_delivery(store, data_dir, cut_off, load_time, unpack)
        mart_sizes = get_mart_sizes(create_database_session(spark, database))
        draft = store.draft()
        delivery_mart_sizes = mart_sizes.select(
            F.lit(delivery_no).alias("delivery_no"), "*"
        )
        draft.write(
            "mart_sizes", delivery_mart_sizes, keep=mart_size_paths[: delivery_no - 1]
        )
        draft.commit()
    return store.read("mart_sizes")
