"""Read input tables as streaming file sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators.parallel import ensure_parallelism
from jobtide.sources.files import Location
from jobtide.sources.schemas import SCHEMAS
from jobtide.sources.store import Store
from jobtide.sources.tables import compute_fingerprints, read_files, table_paths

# Split a backlog into at least this many batches to limit the work lost on failure.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 5_000


def read_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files of ``table`` as they arrive in ``source_dir``."""
    file_count = Location(spark, source_dir).file_count()
    files_per_batch = min(max(file_count // BACKLOG_BATCHES, 1), MAX_FILES_PER_BATCH)
    # By default Spark skips files that are a week older than the newest one it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(source_dir)
    )


def open_streams(store: Store, data_dir: str, *tables: str) -> list[DataFrame]:
    """Open the named tables in ``data_dir`` as streaming DataFrames.

    A single-directory table is streamed in place. Spark cannot stream from a single file or a
    list of paths, so those tables are staged once in the job's ``store`` and streamed from there.
    Resuming from a different directory or a modified file fails, as every row would be reprocessed.
    """
    spark = store.spark
    num_files = BACKLOG_BATCHES * math.ceil(
        spark.sparkContext.defaultParallelism / BACKLOG_BATCHES
    )
    direct_dirs, to_stage = {}, {}
    for name, paths in table_paths(spark, data_dir, *tables).items():
        if len(paths) == 1 and Location(spark, paths[0]).is_folder():
            direct_dirs[name] = paths[0]
        elif f"landed_{name}" not in store:
            to_stage[f"landed_{name}"] = ensure_parallelism(
                read_files(spark, name, paths), num_files
            )
        store.pin(
            f"{name}_source",
            direct_dirs.get(name) or compute_fingerprints(spark, data_dir, name),
        )

    if to_stage:
        store.publish(to_stage)
    sources = {
        name: direct_dirs.get(name) or store.paths(f"landed_{name}")[0]
        for name in tables
    }
    return [
        read_stream(spark, source_dir, name) for name, source_dir in sources.items()
    ]
