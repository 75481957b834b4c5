"""Read input tables by name.

An input directory contains ``<table>.parquet`` files or directories, or is the output of an
earlier job. If both apply, the published table takes precedence, which allows in-place updates.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jobtide.functions.keywords import (
    Rule,
    KeywordClassifier,
    SkillDictionary,
    SkillKeyword,
)
from jobtide.sources.files import Location
from jobtide.sources.schemas import SCHEMAS, STORED_TABLES
from jobtide.sources.store import Store


class StoredLayer(NamedTuple):
    """The four normalised tables."""

    crawl_log: DataFrame
    company: DataFrame
    job_posting: DataFrame
    job_skill: DataFrame


def _paths(store: Store, name: str) -> list[str] | None:
    if name in store:
        return store.paths(name)
    parquet_path = Location(store.spark, f"{store.root}/{name}.parquet")
    return [str(parquet_path)] if parquet_path.exists() else None


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return _paths(Store(spark, data_dir), name) is not None


def table_paths(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, list[str]]:
    """Resolve the paths of the named tables from a single snapshot of ``data_dir``."""
    store = Store(spark, data_dir)
    paths = {name: _paths(store, name) for name in names}
    if missing := [name for name in names if paths[name] is None]:
        raise FileNotFoundError(f"{data_dir} has no table {', '.join(missing)}")
    return paths


def compute_fingerprints(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Fingerprint each path of the named tables for change detection."""
    path_lists = table_paths(spark, data_dir, *names).values()
    return [
        Location(spark, path).fingerprint() for paths in path_lists for path in paths
    ]


def read_files(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """Read the given files or directories using the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables with their declared schemas. File listings are fixed at call time."""
    return [
        read_files(spark, *table)
        for table in table_paths(spark, data_dir, *names).items()
    ]


def read_current(store: Store, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read the tables a job will update from ``store``, falling back to ``data_dir``."""
    unpublished = [name for name in names if name not in store]
    input_tables = dict(
        zip(unpublished, read_tables(store.spark, data_dir, *unpublished))
    )
    return {
        name: store.read(name) if name in store else input_tables[name]
        for name in names
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table with its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def read_stored_layer(spark: SparkSession, data_dir: str) -> StoredLayer:
    """Read the four stored tables from a consistent snapshot."""
    return StoredLayer(*read_tables(spark, data_dir, *STORED_TABLES))


def read_rules(spark: SparkSession, data_dir: str) -> KeywordClassifier:
    """Load ``label_rule``, the manually maintained classification rules that every task needs."""
    return KeywordClassifier(
        Rule(*row) for row in read_table(spark, data_dir, "label_rule").collect()
    )


def read_skill_dictionary(spark: SparkSession, data_dir: str) -> SkillDictionary:
    """Load the skill dictionary from ``skill_keyword``."""
    rows = read_table(spark, data_dir, "skill_keyword").collect()
    return SkillDictionary(SkillKeyword(*row) for row in rows)
