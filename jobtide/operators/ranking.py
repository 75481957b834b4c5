"""Rank items by count without sorting them all in a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.sql import run_sql


def rank_sql(table_name: str, rank_col: str, *partition_cols: str) -> str:
    """Build SQL that adds ``rank_col`` to ``table_name``, ranking by descending ``posting_count``.

    Ties share a rank and leave gaps. The window runs over the distinct counts only. If counts sum
    to n, at most sqrt(2n) are distinct regardless of the number of items, so they are broadcast.
    That bound is per group, so with ``partition_cols`` Spark picks the join from their actual size.
    """
    join_keys = (*partition_cols, "posting_count")
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    hint = "" if partition_cols else "/*+ BROADCAST(tier) */"
    return f"""
        SELECT {hint} item.*, tier.{rank_col}
        FROM {table_name} item
        JOIN (
            SELECT {", ".join(join_keys)},
                   1 + sum(count(*)) OVER ({partition_clause} ORDER BY posting_count DESC) - count(*)
                       AS {rank_col}
            FROM {table_name}
            GROUP BY {", ".join(join_keys)}
        ) tier ON {" AND ".join(f"item.{key} <=> tier.{key}" for key in join_keys)}"""


def with_rank(counts: DataFrame, rank_col: str, *partition_cols: str) -> DataFrame:
    """Add ``rank_col`` to a DataFrame using ``rank_sql``."""
    return run_sql(rank_sql("counts", rank_col, *partition_cols), counts=counts)


def top_items(counts: DataFrame, item_col: str, limit: int) -> DataFrame:
    """Return the top ``limit`` items by ``posting_count``, with a 1-based ``place`` column.

    Ties are broken by name. Each task keeps its local top N, so the window sees ``limit`` rows.
    """
    order = [F.desc("posting_count"), F.asc(item_col)]
    top_rows = counts.orderBy(*order).limit(limit)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))
