"""Constraint checks for the stored tables, run as queries because Parquet does not enforce them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import fold
from jobtide.functions.urls import url_key
from jobtide.load import validation
from jobtide.operators.frames import union_all
from jobtide.operators.joins import count_by_key, lookup_join, salt_bucket_count
from jobtide.operators.parallel import run_concurrently
from jobtide.sources.schemas import SCHEMAS
from jobtide.sources.tables import StoredLayer

# Foreign key name -> (child table, child column, parent table).
FOREIGN_KEYS = {
    "posting_company": ("job_posting", "company_id", "company"),
    "posting_run": ("job_posting", "crawl_log_id", "crawl_log"),
    "skill_posting": ("job_skill", "posting_id", "job_posting"),
}
OPTIONAL_COLUMNS = (
    "note",
    "employment_type",
    "city",
    "location_detail",
    "duration",
    "salary",
)
# Approximate limit on keys per task, since each task holds the keys it compares in memory.
KEYS_PER_TASK = 1_000_000

_DECLARED_VALUES = {
    **validation.ALLOWED_VALUES,
    "status": ("success", "partial", "failed"),
}
_MAX_LENGTHS = {
    **validation.MAX_LENGTHS,
    "company_name": validation.MAX_LENGTHS["company"],
    "skill_name": validation.MAX_SKILL_LENGTH,
}
_MAX_NOTE_BYTES = 65_535
# IDs are unsigned 32-bit integers. The page count is signed 8-bit and the row count signed 16-bit.
_RANGES = {
    **dict.fromkeys(("id", "company_id", "crawl_log_id", "posting_id"), (0, 2**32 - 1)),
    "total_pages": (-128, 127),
    "total_rows": (-32_768, 32_767),
    "skill_count": validation.SKILL_COUNT_RANGE,
}
_COMPARED_AS = {"company_name": fold, "url": url_key, "skill_name": fold}
# Sample fraction for detecting hot keys. It only affects partitioning, never the resulting counts.
_PROBED_SHARE = 0.001


class ConstraintError(ValueError):
    """Raised when tables about to be published violate a unique or foreign key constraint."""


def broken_references(stored: StoredLayer) -> DataFrame:
    """Return one row per foreign key reference that has no matching parent row."""

    def find_orphans(name: str, child: str, column: str, parent: str) -> DataFrame:
        parent_ids = getattr(stored, parent).select(F.col("id").alias(column))
        return lookup_join(
            getattr(stored, child), parent_ids, column, "id", how="left_anti"
        ).select(
            F.lit(name).alias("reference_name"),
            F.col("id").alias("child_id"),
            F.col(column).alias("missing_id"),
        )

    return union_all(find_orphans(name, *key) for name, key in FOREIGN_KEYS.items())


def reference_counts(stored: StoredLayer, orphans: DataFrame) -> DataFrame:
    """Count the checked rows and the broken references for each foreign key."""
    return union_all(
        orphans.filter(F.col("reference_name") == name)
        .agg(F.count("*").alias("broken"))
        .select(
            F.lit(name).alias("reference_name"),
            getattr(stored, child).agg(F.count("*")).scalar().alias("checked"),
            "broken",
        )
        for name, (child, _, _) in FOREIGN_KEYS.items()
    )


def _unique_keys(table_name: str) -> dict[str, list[str]]:
    """Map each unique key of a table to its columns."""
    natural_keys = {
        "company": {"company_name": ["company_name"]},
        "job_posting": {"url": ["url"]},
        "job_skill": {"skill_name": ["posting_id", "skill_name"]},
    }
    return {"id": ["id"], **natural_keys.get(table_name, {})}


def _select_key_values(df: DataFrame, columns: Sequence[str], owns: bool) -> DataFrame:
    """Select the keys that contain no nulls, normalised the same way as during the load."""
    key_exprs = (_COMPARED_AS.get(name, F.col)(name) for name in columns)
    aliased = (expr.alias(f"part_{index}") for index, expr in enumerate(key_exprs))
    return df.dropna(subset=columns).select(*aliased, F.lit(owns).alias("owns"))


def _count_key_occurrences(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Count ``owners`` and ``rows`` per key value. A ``hot_value`` gets one row per salt bucket.

    Nearly all values are distinct, so map-side aggregation would only load a task's entire split
    into memory. Large inputs are therefore repartitioned into fixed-size partitions first.
    """
    keys = keys_df.drop("owns").columns
    if row_count > KEYS_PER_TASK:
        sample_counts = count_by_key(keys_df.sample(_PROBED_SHARE, seed=0), keys)
        num_buckets = salt_bucket_count(
            sample_counts.withColumn("count", F.col("count") / _PROBED_SHARE), keys
        )
        salt = F.when(
            F.col("slices") > 1, F.monotonically_increasing_id() % F.col("slices")
        )
        salted = keys_df.withColumn("slices", num_buckets).select(
            *keys_df.columns, salt.alias("slice")
        )
        repartitioned = salted.repartition(
            math.ceil(row_count / KEYS_PER_TASK), *keys, "slice"
        )
        grouped = repartitioned.groupBy(*keys, "slice")
        is_hot = F.isnotnull("slice")
    else:
        grouped = keys_df.groupBy(*keys)
        is_hot = F.lit(False)
    counts = grouped.agg(F.count_if("owns").alias("owners"), F.count("*").alias("rows"))
    hot_value = F.when(is_hot, F.array(*(F.col(key).cast("string") for key in keys)))
    return counts.select(hot_value.alias("hot_value"), "owners", "rows")


def count_key_violations(
    stored: StoredLayer, foreign_keys: Mapping = FOREIGN_KEYS
) -> DataFrame:
    """Count duplicate rows (``surplus``) and orphaned references (``dangling``) per ``key_name``.

    Unique keys and the foreign keys referencing them are unioned and aggregated to avoid joins.
    As in a database, a key containing a null never violates a unique or foreign key constraint.
    """
    tables = stored._asdict()
    row_counts = dict(
        zip(
            tables,
            run_concurrently(stored.company.sparkSession, [t.count for t in stored]),
        )
    )
    count_dfs = []
    for name, table in tables.items():
        for key, columns in _unique_keys(name).items():
            keys_df = _select_key_values(table, columns, owns=True)
            row_count = row_counts[name]
            for child, column, parent in foreign_keys.values():
                if (parent, "id") == (name, key):
                    keys_df = keys_df.union(
                        _select_key_values(tables[child], [column], owns=False)
                    )
                    row_count += row_counts[child]
            count_dfs.append(
                _count_key_occurrences(keys_df, row_count).withColumn(
                    "key_name", F.lit(f"{name}.{key}")
                )
            )

    # Merge each hot key's salt buckets. Group unsalted keys only by whether they have an owner row.
    owners = F.col("owners")
    is_unsalted = F.isnull("hot_value")
    distinct_count = F.when(is_unsalted, F.count("*")).otherwise(1)
    return (
        union_all(count_dfs)
        .groupBy("key_name", "hot_value", is_unsalted & (owners > 0))
        .agg(
            F.sum("owners").alias("owners"),
            F.sum("rows").alias("rows"),
            distinct_count.alias("values"),
        )
        .groupBy("key_name")
        .agg(
            F.sum(F.greatest(owners - F.col("values"), F.lit(0))).alias("surplus"),
            F.sum(F.when(owners == 0, F.col("rows")).otherwise(0)).alias("dangling"),
        )
    )


def require_valid_keys(stored: StoredLayer) -> None:
    """Raise ``ConstraintError`` if any unique or foreign key constraint is violated."""
    violations = (
        count_key_violations(stored).filter("surplus > 0 OR dangling > 0").collect()
    )
    if violations:
        raise ConstraintError(f"broken keys: {[row.asDict() for row in violations]}")


def _column_checks(table_name: str) -> dict[str, Column]:
    """Map each ``column:rule`` of a table to a predicate that is true for violating rows."""
    checks = {}
    for name in SCHEMAS[table_name].names:
        if name not in OPTIONAL_COLUMNS:
            checks[f"{name}:required"] = F.isnull(name)
        if name in _DECLARED_VALUES:
            checks[f"{name}:domain"] = ~F.col(name).isin(*_DECLARED_VALUES[name])
        if name in _MAX_LENGTHS:
            checks[f"{name}:length"] = F.length(name) > _MAX_LENGTHS[name]
        if name == "note":
            checks[f"{name}:length"] = F.octet_length(name) > _MAX_NOTE_BYTES
        if name in _RANGES:
            checks[f"{name}:range"] = ~F.col(name).between(*_RANGES[name])
    # Always-false placeholders keep the unique keys in the report when the table is empty.
    return checks | {
        f"{name}:unique": F.lit(False) for name in _unique_keys(table_name)
    }


def constraint_report(stored: StoredLayer) -> DataFrame:
    """Count the rows violating each not-null, domain, length, range and unique constraint."""
    duplicate_counts = count_key_violations(stored, foreign_keys={})
    count_dfs = [
        duplicate_counts.selectExpr("key_name || ':unique' AS check", "surplus AS rows")
    ]
    for name, table in stored._asdict().items():
        map_args = (
            expr
            for check, is_violation in _column_checks(name).items()
            for expr in (F.lit(f"{name}.{check}"), F.count_if(is_violation))
        )
        totals = table.agg(F.create_map(*map_args).alias("counts"))
        count_dfs.append(totals.select(F.explode("counts").alias("check", "rows")))

    names = ("table_name", "column_name", "rule")
    group_cols = (
        F.split("check", "[.:]")[index].alias(name) for index, name in enumerate(names)
    )
    return (
        union_all(count_dfs)
        .groupBy(*group_cols)
        .agg(F.sum("rows").alias("violating_rows"))
    )
