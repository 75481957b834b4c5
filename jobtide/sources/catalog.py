"""Catalog views over the current version of a folder's stored tables.

Each folder with published marts has a database, named from a hash of its path, with one view per
stored table. Marts read those views, and every commit to the folder updates them. All sessions
that share the catalog therefore see the new version, regardless of which session wrote it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from jobtide.operators.parallel import run_concurrently
from jobtide.sources.files import Location
from jobtide.sources.schemas import SCHEMAS, declared_columns


def database_of(spark: SparkSession, folder: str) -> str:
    """Derive a database name from the fully qualified path, so equivalent paths share a name."""
    digest = hashlib.sha256(Location(spark, folder).qualified().encode()).hexdigest()
    return f"jobtide_{digest[:16]}"


def create_views(
    spark: SparkSession, view_type: str, queries: Mapping[str, str]
) -> None:
    """Create or replace a ``VIEW`` or ``TEMP VIEW`` for each named query."""
    statements = (
        f"CREATE OR REPLACE {view_type} {name} AS {query}"
        for name, query in queries.items()
    )
    run_concurrently(spark, [partial(spark.sql, statement) for statement in statements])


def _table_query(name: str, folder: Location, paths: Sequence[str]) -> str:
    """Build a query that casts a table to its declared schema and relists its files on each run."""
    relative_paths = ",".join(path.removeprefix(f"{folder}/") for path in paths)
    pattern = f"{folder.qualified()}/" + (
        f"{{{relative_paths}}}" if len(paths) > 1 else relative_paths
    )
    source = f"parquet.`{pattern.replace('`', '``')}`"
    if not paths:
        source = f"(SELECT {', '.join(f'NULL AS {c}' for c in SCHEMAS[name].names)}) WHERE false"
    return f"SELECT {', '.join(declared_columns(name))} FROM {source}"


def point_views(
    spark: SparkSession, folder: str, table_paths: Mapping[str, Sequence[str]]
) -> None:
    """Update the views of ``folder`` to read from ``table_paths``, if its database exists."""
    database = database_of(spark, folder)
    if spark.catalog.databaseExists(database):
        queries = {
            f"{database}.{name}": _table_query(name, Location(spark, folder), paths)
            for name, paths in table_paths.items()
        }
        create_views(spark, "VIEW", queries)
