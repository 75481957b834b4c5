"""Ingest CSV exports as a full load or as incremental deliveries to the stored tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.load import upsert
from jobtide.load.feeds import build_export_feed
from jobtide.load.postings import load_timestamp
from jobtide.operators.numbering import next_id
from jobtide.operators.parallel import run_concurrently
from jobtide.sources import csv_exports
from jobtide.sources.csv_exports import ExportFiles
from jobtide.sources.schemas import STORED_TABLES
from jobtide.sources.store import Draft, Store
from jobtide.sources.tables import StoredLayer, has_table, read_table

log = logging.getLogger(__name__)


def open_exports(
    draft: Draft,
    data_dir: str,
    unpack: bool,
    time_filter: Callable[[Column], Column] | None = None,
) -> ExportFiles:
    """Open the CSV files in a directory, or those archived in its ``export_file`` table.

    ``time_filter`` selects files by export timestamp. With ``unpack``, archived files are first
    restored to the ``export_files`` directory of ``draft``.
    """
    spark = draft.store.spark
    if not has_table(spark, data_dir, "export_file"):
        return csv_exports.read_files(spark, str(data_dir), time_filter)
    archive = read_table(spark, data_dir, "export_file")
    if time_filter:
        archive = archive.filter(time_filter(F.col("exported_at")))
    if unpack:
        return csv_exports.restore_files(archive, draft.folder("export_files"))
    return csv_exports.archived_files(archive)


def ingest(draft: Draft, files: ExportFiles, append: bool = False) -> DataFrame:
    """Write valid records to ``posting_feed`` and return them; the rest go to ``csv_quarantine``.

    With ``append``, both tables keep their existing rows and the ``row_id`` sequence continues.
    """
    store = draft.store
    write = draft.append if append else draft.write
    first_row_id = 1
    if append and "posting_feed" in store:
        first_row_id = next_id(store.read("posting_feed").select("row_id"))
    records = csv_exports.parse_files(files)
    valid = records.filter("reason IS NULL")
    invalid = records.filter("reason IS NOT NULL").select(
        *csv_exports.QUARANTINE_COLUMNS
    )
    feed, quarantined_count = run_concurrently(
        store.spark,
        [
            lambda: write("posting_feed", build_export_feed(valid, first_row_id)),
            lambda: write("csv_quarantine", invalid).count(),
        ],
    )
    if quarantined_count:
        log.warning("%d files or records were quarantined", quarantined_count)
    return feed


def merge_delivery(
    store: Store,
    data_dir: str,
    cutoff: datetime | None,
    load_time: datetime | None,
    unpack: bool,
) -> None:
    """Merge exports newer than the high watermark and, if given, older than ``cutoff``.

    The latest export timestamp is committed with the tables as the new watermark, so replaying a
    delivery is a no-op. Invalid postings are appended to ``invalid_postings``.
    """
    watermark = store.notes.get("exports_merged_until")

    def is_pending(exported_at: Column) -> Column:
        condition = (
            exported_at < load_timestamp(cutoff) if cutoff else exported_at.isNotNull()
        )
        if watermark:
            condition &= exported_at > F.lit(watermark).cast("timestamp_ntz")
        return condition

    listing = open_exports(store.draft(), data_dir, False, is_pending).listing
    new_watermark = listing.agg(F.max("exported_at").cast("string")).first()[0]
    if new_watermark is None:
        return

    def is_in_batch(exported_at: Column) -> Column:
        return is_pending(exported_at) & (
            exported_at <= F.lit(new_watermark).cast("timestamp_ntz")
        )

    created_at = upsert.resolve_merge_time(store, load_time)
    draft = store.draft()
    feed = ingest(
        draft, open_exports(draft, data_dir, unpack, is_in_batch), append=True
    )
    stored = StoredLayer(*map(store.read, STORED_TABLES))
    upsert.merge_feed(draft, stored, feed, created_at, may_repeat=False)
    draft.append("invalid_postings", draft.read("quarantine"))
    draft.commit(exports_merged_until=new_watermark, merge_started_at=None)
