"""Table writes partitioned by ID range, so updates only need to rewrite the affected partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.sources.store import Draft

ROWS_PER_RANGE = 1_000_000

_RANGE_COLUMN = "id_range"


def write_by_range(
    draft: Draft,
    table_name: str,
    df: DataFrame,
    key_col: str,
    keep: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Call ``Draft.write``, range-partitioning by ``key_col``. Small tables stay unpartitioned.

    Range boundaries are quantiles, so gaps between IDs don't matter. Finding them recomputes the
    keys of ``df``. If that is expensive, pass a DataFrame with roughly the same keys as ``like``.
    """
    keys_df = (df if like is None else like).select(key_col)
    num_ranges = math.ceil(keys_df.dropna().count() / ROWS_PER_RANGE)
    if num_ranges < 2:
        return draft.write(table_name, df, keep)
    quantiles = keys_df.approxQuantile(
        key_col, [n / num_ranges for n in range(1, num_ranges)], 0.1 / num_ranges
    )
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=key_col, outputCol=_RANGE_COLUMN
    ).transform(df)
    bucketed = bucketed.withColumn(
        _RANGE_COLUMN, F.zeroifnull(_RANGE_COLUMN).cast("int")
    )
    return draft.write(
        table_name,
        bucketed.hint("rebalance", _RANGE_COLUMN),
        keep,
        folder_per=_RANGE_COLUMN,
    )
