"""Stateful duplicate detection across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def track_arrivals(
    stream: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Aggregate a stream by ``keys``, setting ``is_new`` in the first batch containing each key.

    Use in update mode. ``dropDuplicates`` would shuffle every duplicate to one task, whereas
    partial aggregation combines duplicates before the shuffle. In a streaming query,
    ``current_timestamp`` is the batch timestamp, which is unchanged on replay after a restart.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
    )
