"""Distributed generation of consecutive row numbers and IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.frames import union_all
from jobtide.sources.scratch import materialize


def number_rows(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    start: Column | int = 1,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column`` with consecutive numbers from ``start``, ordered by ``order_by``.

    ``row_number`` would send all rows through one task. Instead, rows are range-partitioned,
    sorted and materialized once, then each partition is offset by the number of preceding rows.
    Numbering restarts for each ``within`` group. Those columns must be non-null and have low
    cardinality, as the broadcast offsets table has one row per partition plus one per group.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_tick": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_window = Window.partitionBy(*within).orderBy("_partition")
    offset = F.sum("rows").over(cumulative_window) - F.col("rows") - F.col("first_tick")
    partition_offsets = (
        sorted_df.groupBy(*within, "_partition")
        .agg(F.count("*").alias("rows"), F.min("_tick").alias("first_tick"))
        .select(*within, "_partition", offset.alias("_shift"))
    )
    return sorted_df.join(
        F.broadcast(partition_offsets), [*within, "_partition"]
    ).select(
        *df.columns, (F.col("_tick") + F.col("_shift") + start).alias(output_column)
    )


def next_id(*existing_ids: DataFrame) -> Column:
    """Return a scalar subquery for max ID + 1 across single-column DataFrames, or 1 if empty."""
    ids = union_all(df.toDF("id") for df in existing_ids)
    return ids.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
