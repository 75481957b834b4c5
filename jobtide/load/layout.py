"""Partition the stored tables and apply changes without a full rewrite.

Tables are partitioned by id range, and a change rewrites every partition that contains an
affected row. They can also be partitioned by crawl month, as a substitute for database indexes:
a run is assigned the month of its ``crawled_at``, a posting inherits its run's month and a skill
row inherits its posting's. Changes preserve that layout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.frames import union_all
from jobtide.operators.joins import lookup_join
from jobtide.operators.parallel import run_concurrently
from jobtide.quality.constraints import ConstraintError
from jobtide.sources.ranges import write_by_range
from jobtide.sources.schemas import STORED_TABLES
from jobtide.sources.store import Draft, Store
from jobtide.sources.tables import StoredLayer

_MONTH = "month_start"
_NO_MONTH = "none"
# Month-partitioned tables, parents first, and the sort columns within their files.
_CLUSTERING = {
    "crawl_log": ["id"],
    "job_posting": ["crawl_log_id", "id"],
    "job_skill": ["posting_id", "id"],
}
_PARENTS = {
    "job_posting": ("crawl_log", "crawl_log_id"),
    "job_skill": ("job_posting", "posting_id"),
}


class Change(NamedTuple):
    """A table change: delete rows matching the one key column of ``stale``, insert ``fresh``."""

    stale: DataFrame | None = None
    fresh: DataFrame | None = None


def write_by_id(
    draft: Draft, name: str, rows: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Write a table by id range. A posting's skill rows are colocated, as they change together."""
    return write_by_range(
        draft, name, rows, "posting_id" if name == "job_skill" else "id", keep
    )


def _folder_month() -> Column:
    return F.regexp_extract("_metadata.file_path", f".*/{_MONTH}=([^/]+)/", 1).alias(
        _MONTH
    )


def _with_month(draft: Draft, name: str, rows: DataFrame) -> DataFrame:
    """Add the month partition column. Child rows derive it from their parent's partition path."""
    if name == "crawl_log":
        month = F.trunc(F.col("crawled_at").cast("date"), "month").cast("string")
        return rows.withColumn(_MONTH, F.coalesce(month, F.lit(_NO_MONTH)))
    parent, foreign_key = _PARENTS[name]
    parent_months = draft.read(parent).select(
        F.col("id").alias(foreign_key), _folder_month()
    )
    joined = lookup_join(rows, parent_months, foreign_key, "id", how="left")
    return joined.select(
        *rows.columns, F.coalesce(_MONTH, F.lit(_NO_MONTH)).alias(_MONTH)
    )


def _write_by_month(
    draft: Draft, name: str, rows: DataFrame, keep: Sequence[str] = ()
) -> None:
    """Write month partitions. A range sort splits large ones into files with narrow key ranges."""
    sorted_rows = _with_month(draft, name, rows).orderBy(_MONTH, *_CLUSTERING[name])
    draft.write(name, sorted_rows, keep, folder_per=_MONTH)


def _is_partitioned_by_month(store: Store) -> bool:
    paths = (
        path for name in _CLUSTERING if name in store for path in store.paths(name)
    )
    return any(f"/{_MONTH}=" in path.removeprefix(store.root) for path in paths)


def _get_month_paths(store: Store, name: str, month: date | None) -> list[str]:
    partition_dir = f"/{_MONTH}={month.replace(day=1) if month else _NO_MONTH}/"
    return [path for path in store.paths(name) if partition_dir in f"{path}/"]


def _find_resolved_orphan_partitions(draft: Draft, name: str) -> set[str]:
    """Return the partitions with rows whose missing month can now be derived from their parent."""
    orphans = draft.store.read(name, _get_month_paths(draft.store, name, None))
    resolved = _with_month(draft, name, orphans).filter(F.col(_MONTH) != _NO_MONTH)
    return (
        set()
        if resolved.isEmpty()
        else draft.store.folders_holding(name, resolved.select("id"))
    )


def write_changes(
    draft: Draft, current: Mapping[str, DataFrame], changes: Mapping[str, Change]
) -> None:
    """Apply ``changes`` to the ``current`` tables. Unpublished tables are copied in full."""
    store = draft.store
    is_month_partitioned = _is_partitioned_by_month(store)

    def apply_change(
        name: str, delete_keys: DataFrame | None, inserts: DataFrame | None
    ) -> None:
        has_month_partitions = is_month_partitioned and name in _CLUSTERING
        rows, unchanged_paths = current[name], []
        if name in store:
            affected_paths = (
                set()
                if delete_keys is None
                else store.folders_holding(name, delete_keys)
            )
            if has_month_partitions:
                affected_paths |= _find_resolved_orphan_partitions(draft, name)
            rows = store.read(name, sorted(affected_paths))
            unchanged_paths = [
                path for path in store.paths(name) if path not in affected_paths
            ]
        if delete_keys is not None:
            rows = lookup_join(
                rows, delete_keys, delete_keys.columns, "id", how="left_anti"
            ).select(*rows.columns)
        if inserts is not None:
            rows = rows.unionByName(inserts)
        (_write_by_month if has_month_partitions else write_by_id)(
            draft, name, rows, unchanged_paths
        )

    tasks = [
        partial(apply_change, name, *changes[name])
        for name in STORED_TABLES
        if name in changes
    ]
    if is_month_partitioned:
        for task in tasks:
            task()
    else:
        run_concurrently(store.spark, tasks)


def _require_same_rows(before: StoredLayer, after: StoredLayer) -> None:
    """Verify that row counts and sums of row hashes match, which avoids shuffling the rows."""

    def compute_signed_hashes(name: str, table: DataFrame, sign: int) -> DataFrame:
        digest = F.xxhash64(*table.columns, *map(F.isnull, table.columns)).cast(
            "decimal(20)"
        )
        return table.select(F.lit(name), F.lit(sign), digest * sign).toDF(
            "name", "rows", "digest"
        )

    signed_hashes = union_all(
        compute_signed_hashes(name, table, sign)
        for sign, layer in ((1, before), (-1, after))
        for name, table in layer._asdict().items()
    )
    diffs = signed_hashes.groupBy("name").sum("rows", "digest").collect()
    if mismatched := sorted(
        name for name, count_diff, hash_diff in diffs if count_diff or hash_diff
    ):
        raise ConstraintError(f"rewriting changed the rows of {', '.join(mismatched)}")


def partition_by_month(draft: Draft, stored: StoredLayer) -> None:
    """Rewrite the tables in the monthly layout, raising ``ConstraintError`` if any row differs."""
    write_by_id(draft, "company", stored.company)
    for name in _CLUSTERING:
        _write_by_month(draft, name, getattr(stored, name))
    _require_same_rows(stored, StoredLayer(*map(draft.read, STORED_TABLES)))


def get_month_partition_sizes(store: Store) -> DataFrame:
    """Return statistics per month partition. Rows without a run or posting have a null month."""
    postings = store.read("job_posting").select(_folder_month(), "id", "company_id")
    other_tables = (
        store.read(name).select(_folder_month(), F.lit(name).alias("kind"))
        for name in ("crawl_log", "job_skill")
    )
    return (
        postings.unionByName(union_all(other_tables), allowMissingColumns=True)
        .groupBy(F.col(_MONTH).try_cast("date").alias(_MONTH))
        .agg(
            F.count_if(F.col("kind") == "crawl_log").alias("run_rows"),
            F.count_if(F.isnull("kind")).alias("posting_rows"),
            F.count_if(F.col("kind") == "job_skill").alias("skill_rows"),
            F.count_distinct("company_id").alias("company_count"),
            F.min("id").alias("first_posting_id"),
            F.max("id").alias("last_posting_id"),
        )
    )


def _require_month_partitioning(store: Store) -> None:
    if any(map(store.paths, _CLUSTERING)) and not _is_partitioned_by_month(store):
        raise ValueError(f"{store.root} isn't arranged by month")


def read_month(store: Store, month: date | None) -> StoredLayer:
    """Read all companies and one month's runs, postings and skills, pruning other partitions."""
    _require_month_partitioning(store)
    tables = {
        name: store.read(name, _get_month_paths(store, name, month))
        for name in _CLUSTERING
    }
    return StoredLayer(company=store.read("company"), **tables)


def read_run(store: Store, run_id: int) -> StoredLayer:
    """Read all companies and one run with its postings and their skill rows."""
    run = store.read("crawl_log").filter(F.col("id") == run_id)
    date_row = run.select(F.col("crawled_at").cast("date")).first()
    month_layer = read_month(store, date_row[0] if date_row else None)
    postings = month_layer.job_posting.filter(F.col("crawl_log_id") == run_id)
    posting_ids = postings.select(F.col("id").alias("posting_id"))
    skills = month_layer.job_skill.join(posting_ids, "posting_id", "left_semi")
    return StoredLayer(
        run,
        month_layer.company,
        postings,
        skills.select(*month_layer.job_skill.columns),
    )


def replace_month(
    store: Store,
    month: date,
    crawl_log: DataFrame,
    job_posting: DataFrame,
    job_skill: DataFrame,
) -> None:
    """Overwrite the partitions for ``month`` and commit, leaving other months untouched.

    Raises ``ConstraintError`` if any input row belongs to another month.
    """
    _require_month_partitioning(store)
    draft = store.draft()
    for name, rows in zip(_CLUSTERING, (crawl_log, job_posting, job_skill)):
        out_of_range = _with_month(draft, name, rows).filter(
            F.col(_MONTH) != str(month.replace(day=1))
        )
        if not out_of_range.isEmpty():
            raise ConstraintError(f"some rows of {name} don't belong to {month:%Y-%m}")
        month_paths = set(_get_month_paths(store, name, month))
        _write_by_month(
            draft, name, rows, [p for p in store.paths(name) if p not in month_paths]
        )
    draft.commit()
