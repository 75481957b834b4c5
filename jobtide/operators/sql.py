"""Helpers for building SQL and running it against DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def run_sql(query: str, **tables: DataFrame) -> DataFrame:
    """Run a query against DataFrames named by keyword, without changing the session's views."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    body = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(f"WITH {ctes} (\n{body}\n)", **tables)


def quote_literals(values: Iterable[str]) -> str:
    """Format values as a comma-separated list of escaped SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def ordinal_sql(column: str, values: tuple[str, ...]) -> str:
    """Build SQL for the 1-based position of ``column`` in ``values``; unlisted values sort last."""
    position_expr = f"array_position(array({quote_literals(values)}), {column})"
    return f"coalesce(nullif({position_expr}, 0), {len(values) + 1})"
