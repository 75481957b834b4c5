"""Formatting helpers for displaying results in reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType


def format_percent(percentage: Column) -> Column:
    """Format a percentage to one decimal place, e.g. "12.5%". Nulls are preserved."""
    return F.concat(F.format_number(F.round(percentage, 1), 1), F.lit("%"))


def format_count(count: Column) -> Column:
    """Format a count with the Korean counter suffix, e.g. "317건". Nulls are preserved."""
    return F.concat(count.cast("string"), F.lit("건"))


def format_with_units(df: DataFrame) -> DataFrame:
    """Format percentage and count columns, identified by name suffix. Others are unchanged."""
    formatted_columns = {}
    for field in df.schema:
        name = field.name
        column = F.col("`{}`".format(field.name.replace("`", "``")))
        if name.endswith("pct") and isinstance(field.dataType, NumericType):
            formatted_columns[name] = format_percent(column)
        elif name.endswith(("count", "postings")) and isinstance(
            field.dataType, IntegralType
        ):
            formatted_columns[name] = format_count(column)
    return df.withColumns(formatted_columns)


def outline(df: DataFrame) -> str:
    """Return a text summary of the DataFrame's row count and schema."""
    columns = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    return f"rows: {df.count()}\ncolumns: {columns}"
