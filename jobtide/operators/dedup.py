"""Deduplicate rows by key.

These operators use aggregations rather than window functions: each task partially aggregates its
rows before the shuffle, so hot keys don't cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deduplicate_by_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(values, F.struct(*order_by)).alias("_chosen"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated.select(*keys, "_chosen.*", *aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, plus ``aggregates`` over all of its rows."""
    return _deduplicate_by_key(F.min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order_by``."""
    return _deduplicate_by_key(F.max_by, df, keys, order_by, {})
