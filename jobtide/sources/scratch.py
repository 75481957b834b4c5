"""Intermediate results, written to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from jobtide.session import is_local
from jobtide.sources.files import Location


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="jobtide-")


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return folder or _local_folder()


def scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return f"{Location(spark, _shared_folder(spark)).create_temporary_folder()}/data"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Parquet is used instead of a checkpoint because it allows downstream column pruning and gives
    the optimizer the actual data size when it chooses a join strategy.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
