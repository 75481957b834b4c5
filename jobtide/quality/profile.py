"""Completeness and cardinality profiling for the feed's columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.numbers import percent
from jobtide.functions.text import clean
from jobtide.operators.frames import literal_table
from jobtide.sources.schemas import POSTING_COLUMNS


def profile_columns(
    feed: DataFrame, columns: Sequence[str] = POSTING_COLUMNS
) -> DataFrame:
    """Return the missing count, exact distinct count and maximum length of each column.

    Values are trimmed, blanks count as missing, and duplicate feed rows are counted once.
    """
    value_counts = (
        feed.select("row_id", *columns)
        .distinct()
        .select(*(clean(F.col(name).cast("string")).alias(name) for name in columns))
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts = literal_table(
        feed.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value string, count bigint",
    )
    missing_count = F.sum(F.when(F.isnull("value"), F.col("count")))
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            missing_count.alias("missing_rows"),
            percent(missing_count, F.sum("count")).alias("missing_pct"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
