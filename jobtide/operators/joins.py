"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this are salted into buckets of about this size.
ROWS_PER_SLICE = 250_000
# Any key outside the top 1,000 holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row ``count`` for each distinct value of ``keys``."""
    return df.groupBy(*keys).count()


def salt_bucket_count(counts: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for a key based on its ``count``, or 1 if it isn't hot."""
    key_hash = F.xxhash64(*keys)
    hot_key_buckets = (
        counts.filter(F.col("count") > ROWS_PER_SLICE)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .groupBy(key_hash.alias("key_hash"))
        .agg(F.ceil(F.sum("count") / ROWS_PER_SLICE).alias("slices"))
        .agg(F.map_from_entries(F.collect_list(F.struct("key_hash", "slices"))))
    )
    return F.coalesce(F.try_element_at(hot_key_buckets.scalar(), key_hash), F.lit(1))


def lookup_join(
    df: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    row_id: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``parents``, a lookup table with one or a few rows per join key.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted by hashing
    ``row_id``, a column that varies within a key, and only their lookup rows are replicated, once
    per salt bucket. Unlike AQE skew join handling, this also works when ``parents`` comes directly
    from an aggregation. ``how`` must be an inner join or any type of left join.

    Detecting hot keys evaluates ``df`` a second time. If that is expensive, pass the
    ``count_by_key`` result for its source table as ``counts``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(parents):
        return df.join(F.broadcast(parents), join_keys, how)

    # Cast the lookup keys to the left side's types so equal keys hash identically on both sides.
    parents = parents.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in join_keys}
    )
    num_buckets = salt_bucket_count(
        count_by_key(df, join_keys) if counts is None else counts, join_keys
    )
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(row_id), num_buckets))
    replicated_parents = parents.withColumn("_slice", num_buckets).withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.col("_slice") - 1))
    )
    return salted.join(replicated_parents, [*join_keys, "_slice"], how).drop("_slice")
