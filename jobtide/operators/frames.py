"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so Spark plans it as a local relation of known size."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def stack_columns(
    columns: Mapping[str | int, Column], key_column: str, value_column: str
) -> Column:
    """Return a generator that unpivots ``columns`` into ``key_column`` and ``value_column``."""
    structs = (
        F.struct(F.lit(key).alias(key_column), value.alias(value_column))
        for key, value in columns.items()
    )
    return F.inline(F.array(*structs))
