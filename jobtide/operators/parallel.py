"""Helpers for tuning partition counts and running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

BYTES_PER_TASK = 16 << 20
_TASKS_PER_CORE = 3


def ensure_parallelism(df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Ensure at least one partition per core, or ``min_partitions``, before expensive per-row work.

    An input that already has enough partitions is returned unchanged, so large ones never shuffle.
    """
    if df.isStreaming:
        return df
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, min_partitions
    )
    return (
        df.repartition(num_partitions)
        if df.rdd.getNumPartitions() < num_partitions
        else df
    )


def coalesce_by_input_size(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to a partition count based on the estimated size of its input, ``source_df``.

    Spark adds an open cost of several megabytes per file, so each task gets only a few small files.
    """
    size_bytes = int(
        str(source_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    cores = source_df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(_TASKS_PER_CORE * cores, size_bytes // BYTES_PER_TASK))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run a few independent Spark actions concurrently, under the caller's job group."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
