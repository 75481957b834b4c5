"""Atomic multi-table commits using versioned manifests.

A job writes to a new version directory, then creates a small manifest listing the directories
of all current tables. Readers use the latest manifest, so they see a consistent snapshot even
if a job fails partway through. Nothing is overwritten or deleted.

    <root>/_versions/00000002.json
    <root>/v00000002-1f3a9c2e/job_posting/part-*.parquet
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.operators.joins import lookup_join
from jobtide.operators.parallel import run_concurrently
from jobtide.sources import catalog
from jobtide.sources.files import Location
from jobtide.sources.schemas import STORED_TABLES
from jobtide.sources.scratch import scratch_path

_FOLDER_WITHIN_STORE = r".*/(v\d{8}-[0-9a-f]{8}/.*)/"


class ResumeError(RuntimeError):
    """Raised when resuming from an output directory would lose or double-count rows."""


class Store:
    """A snapshot of a versioned output directory, taken when opened and updated on commit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or scratch_path(spark)).rstrip("/")
        self.version = self._newest_version()
        self._state: dict[str, Any] = {"tables": {}, "notes": {}}
        if self.version:
            self._state = json.loads(self._manifest(self.version).read_text())

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:08d}.json")

    def _newest_version(self) -> int:
        """Binary search the contiguous versions for the latest, to avoid listing all manifests."""

        def is_unused(version: int) -> bool:
            return not self._manifest(version).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def names(self) -> list[str]:
        """The sorted names of all published tables and artifacts."""
        return sorted(self._state["tables"])

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata committed with the tables, such as the last applied batch ID."""
        return self._state["notes"]

    def paths(self, name: str) -> list[str]:
        """Return the data paths of table ``name``, oldest first."""
        if name not in self:
            raise FileNotFoundError(f"{self.root} has no published {name!r}")
        return [f"{self.root}/{part}" for part in self._state["tables"][name]["parts"]]

    def read(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a published table, optionally restricted to a subset of its ``paths``."""
        schema = self._state["tables"][name]["schema"] if name in self else None
        return self._read(self.paths(name) if paths is None else paths, schema)

    def written_together(self, *names: str) -> bool:
        """Return whether all named tables exist and were last written in the same version."""
        if not all(name in self and self.paths(name) for name in names):
            return False
        latest_parts = (self._state["tables"][name]["parts"][-1] for name in names)
        return len({part.partition("/")[0] for part in latest_parts}) == 1

    def folders_holding(
        self, name: str, keys_df: DataFrame, row_id: str = "id"
    ) -> set[str]:
        """Return the table paths containing rows that match ``keys_df``; see ``lookup_join``."""
        folder = F.regexp_extract("_metadata.file_path", _FOLDER_WITHIN_STORE, 1)
        df = self.read(name).withColumn("folder", folder)
        parts = lookup_join(
            df, keys_df, keys_df.columns, row_id, how="left_semi"
        ).select("folder")
        matched = {f"{self.root}/{part}" for (part,) in parts.distinct().collect()}
        # Older manifests may list only some files in a directory; the rest hold superseded rows.
        return {
            path
            for path in self.paths(name)
            if matched & {path, path.rpartition("/")[0]}
        }

    def _read(self, paths: Sequence[str], schema: dict) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(*paths)

    def draft(self) -> Draft:
        """Start a draft of the next version."""
        return Draft(self)

    def publish(self, tables: Mapping[str, DataFrame], **notes: Any) -> Store:
        """Write ``tables`` and commit them atomically."""
        draft = self.draft()
        draft.write_all(tables)
        return draft.commit(**notes)

    def pin(self, key: str, source: Any) -> None:
        """Record a job's input source under ``key``, raising ``ResumeError`` if it has changed."""
        if key not in self.notes:
            self.publish({}, **{key: source})
        elif self.notes[key] != source:
            raise ResumeError(
                f"{self.root} was built from other input; use a new output folder"
            )

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist, so it can be read before the first write."""
        if name not in self:
            draft = self.draft()
            draft._tables[name] = {"parts": [], "schema": schema.jsonValue()}
            draft.commit()


class Draft:
    """Staged changes for the next store version, invisible to readers until ``commit``."""

    def __init__(self, store: Store):
        self.store = store
        self._version = store.version + 1
        self._folder = f"v{self._version:08d}-{uuid.uuid4().hex[:8]}"
        self._tables: dict[str, dict] = {}

    def _path(self, part: str) -> str:
        return f"{self.store.root}/{part}"

    def folder(self, name: str, schema: StructType | None = None) -> str:
        """Reserve a path for an artifact written by the caller, such as CSV files or a model.

        If ``schema`` is provided, the directory can later be read as a Parquet table.
        """
        part = f"{self._folder}/{name}"
        self._tables[name] = {"parts": [part], "schema": schema and schema.jsonValue()}
        return self._path(part)

    def write(
        self,
        name: str,
        df: DataFrame,
        keep: Sequence[str] = (),
        folder_per: str | None = None,
    ) -> DataFrame:
        """Write a table, retaining the published paths in ``keep``, and read it back.

        ``folder_per`` is an optional partition column, which is excluded from the table schema.
        """
        folder = Location(self.store.spark, self._path(f"{self._folder}/{name}"))
        partition_columns = [folder_per] if folder_per else []
        df.write.partitionBy(*partition_columns).parquet(str(folder))
        paths = [*keep, *(folder.entries() if folder_per else [folder])]
        self._tables[name] = {
            "parts": [str(path).removeprefix(f"{self.store.root}/") for path in paths],
            "schema": df.drop(*partition_columns).schema.jsonValue(),
        }
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table, creating it if needed, and read back only the appended rows."""
        self.write(name, df, keep=self.store.paths(name) if name in self.store else ())
        table = self._tables[name]
        return self.store._read([self._path(table["parts"][-1])], table["schema"])

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write independent tables concurrently and read them back."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return run_concurrently(self.store.spark, writes)

    def write_apart(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Split ``df`` by ``target_table`` in one pass, giving each table its listed columns."""
        folder = f"{self._folder}/{'-'.join(columns_by_table)}"
        df.withColumn("table", target_table).write.partitionBy("table").parquet(
            self._path(folder)
        )
        for name, columns in columns_by_table.items():
            part = f"{folder}/table={name}"
            if not Location(self.store.spark, self._path(part)).exists():
                df.limit(0).write.parquet(self._path(part))
            self._tables[name] = {
                "parts": [part],
                "schema": df.select(*columns).schema.jsonValue(),
            }

    def read(self, name: str) -> DataFrame:
        """Read a table, including this draft's uncommitted changes."""
        table = (self.store._state["tables"] | self._tables)[name]
        return self.store._read(
            [self._path(part) for part in table["parts"]], table["schema"]
        )

    def commit(self, **notes: Any) -> Store:
        """Commit this version, carrying over unchanged tables and metadata.

        Raises ``FileExistsError`` if another writer has committed since the store was opened.
        """
        store = self.store
        state = {
            "tables": store._state["tables"] | self._tables,
            "notes": {**store.notes, **notes},
        }
        store._manifest(self._version).create(
            json.dumps(state, ensure_ascii=False).encode()
        )
        store.version, store._state = self._version, state
        if not self._tables.keys().isdisjoint(STORED_TABLES):
            paths_by_table = {
                name: store.paths(name) for name in STORED_TABLES if name in store
            }
            catalog.point_views(store.spark, store.root, paths_by_table)
        return store
