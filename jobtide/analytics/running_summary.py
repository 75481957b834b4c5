"""Incremental batch updates to the job summary, without reprocessing historical data."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.analytics.marts import COMPANY_TOTALS, SEGMENT_COLUMNS, SUMMARY_MEASURES
from jobtide.load import purge
from jobtide.load.flatten import with_company
from jobtide.operators.sql import run_sql
from jobtide.sources.files import Location
from jobtide.sources.scratch import materialize
from jobtide.sources.store import ResumeError, Store
from jobtide.sources.tables import read_files, read_tables, table_paths

_TABLE = "job_summary"
_UNMATCHED_TOTALS_TABLE = "totals_without_company"
_APPLIED_DELETIONS_TABLE = "applied_deletions"
_TOTAL_COLUMNS = ("posting_count", "skill_total")


def _sum_totals(totals: DataFrame) -> DataFrame:
    grouped = totals.groupBy(*totals.drop(*_TOTAL_COLUMNS).columns)
    return grouped.agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)).filter(
        "posting_count != 0"
    )


class RunningSummary:
    """A persisted job summary that stores additive totals to support incremental updates.

    Updates are idempotent because each batch name is committed together with its changes. Totals
    for postings with no matching company are stored separately and merged once the company arrives.
    """

    def __init__(self, store: Store, company: DataFrame):
        self._store = store
        self._company = company

    def add(self, batch_name: str, postings: DataFrame) -> None:
        """Add a batch of new postings to the summary."""
        self._apply(batch_name, postings, 1, {})

    def remove(
        self,
        batch_name: str,
        postings: DataFrame,
        tables: Mapping[str, DataFrame] | None = None,
        **notes: Any,
    ) -> None:
        """Subtract previously added postings and publish ``tables`` in the same commit."""
        self._apply(batch_name, postings, -1, tables or {}, **notes)

    def read(self) -> DataFrame:
        """Return the summary with the same columns as the job summary mart."""
        return self._store.read(_TABLE).drop("skill_total")

    def _with_stored(self, totals: DataFrame, table_name: str) -> DataFrame:
        if table_name not in self._store:
            return totals
        return totals.union(self._store.read(table_name).select(totals.columns))

    def _apply(
        self,
        batch_name: str,
        postings: DataFrame,
        sign: int,
        tables: Mapping,
        **notes: Any,
    ) -> None:
        applied_batches = self._store.notes.get("summary_batches", [])
        if batch_name in applied_batches:
            return
        deltas = run_sql(COMPANY_TOTALS, job_posting=postings)
        deltas = deltas.withColumns(
            {column: F.col(column) * sign for column in _TOTAL_COLUMNS}
        )
        totals = self._with_stored(deltas, _UNMATCHED_TOTALS_TABLE)
        # With many companies, the join scans its input twice and partitions the rows by id.
        totals = materialize(totals).withColumn("id", F.xxhash64(*totals.columns))
        joined = materialize(with_company(totals, self._company).drop("id"))
        matched = joined.filter("company_name IS NOT NULL").select(
            *SEGMENT_COLUMNS, *_TOTAL_COLUMNS
        )
        query = f"SELECT {', '.join(SEGMENT_COLUMNS)}, {SUMMARY_MEASURES}, skill_total FROM totals"
        updated = {
            _TABLE: run_sql(
                query, totals=_sum_totals(self._with_stored(matched, _TABLE))
            ),
            _UNMATCHED_TOTALS_TABLE: _sum_totals(
                joined.filter("company_name IS NULL").select(deltas.columns)
            ),
        }
        self._store.publish(
            {**updated, **tables},
            **{"summary_batches": [*applied_batches, batch_name], **notes},
        )


def _get_pending_files(store: Store, data_dir: str) -> dict[str, str]:
    """Return ``job_posting`` file fingerprints by path, as of the start of the pending refresh."""
    if store.notes.get("summary_pending") is None:
        paths = table_paths(store.spark, data_dir, "job_posting")["job_posting"]
        files = (file for path in paths for file in Location(store.spark, path).files())
        fingerprints = {str(file): file.fingerprint() for file in files}
        for path, fingerprint in store.notes.get("summary_files", {}).items():
            file = Location(store.spark, path)
            if not file.exists() or file.fingerprint() != fingerprint:
                raise ResumeError(
                    f"{path} has changed since it was counted; use a new folder"
                )
        store.publish({}, summary_pending=fingerprints)
    return store.notes["summary_pending"]


def _add_by_year(summary: RunningSummary, postings: DataFrame) -> None:
    for (year,) in sorted(postings.select(F.year("created_at")).distinct().collect()):
        # Unlike a filter on year(), a range predicate is pushed down and skips other years' files.
        start = f"{year:04d}-01-01"
        end = f"{year:04d}-12-31 23:59:59.999999"
        year_filter = (
            f"created_at BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        )
        summary.add(f"postings of {year}", postings.filter(year_filter))


def refresh_summary(store: Store, data_dir: str) -> RunningSummary:
    """Apply unprocessed posting files and delete requests from ``data_dir`` to ``store``.

    Adds postings from new files and subtracts those from files dropped by a newer table version.
    Other processed files are rescanned only to match new delete requests. Raises ``ResumeError``
    if a processed file was overwritten or deleted, since its original rows are then unknown.
    """
    table_names = ("delete_request", "company", "crawl_log")
    requests, company, crawl_log = read_tables(store.spark, data_dir, *table_names)
    processed = store.notes.get("summary_files", {}).keys()
    files = _get_pending_files(store, data_dir)
    added, dropped, current = (
        read_files(store.spark, "job_posting", sorted(paths))
        for paths in (files.keys() - processed, processed - files.keys(), files)
    )

    # Invariant: the summary covers all postings in processed files, excluding applied deletions.
    pending = deletions = purge.find_deletion_targets(requests, company, crawl_log)
    if _APPLIED_DELETIONS_TABLE in store:
        applied = store.read(_APPLIED_DELETIONS_TABLE)
        added, dropped, current = (
            purge.get_retained_postings(df, applied) for df in (added, dropped, current)
        )
        pending = materialize(deletions.subtract(applied))
        deletions = applied.union(pending)

    summary = RunningSummary(store, company)
    _add_by_year(summary, added)
    to_remove = (
        dropped
        if pending.isEmpty()
        else dropped.unionByName(purge.get_deleted_postings(current, pending))
    )
    final_state = {
        "summary_files": files,
        "summary_pending": None,
        "summary_batches": [],
    }
    summary.remove(
        "deletions", to_remove, {_APPLIED_DELETIONS_TABLE: deletions}, **final_state
    )
    return summary
