"""Make the library importable by Python workers on the executors."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from jobtide.sources.files import Location
from jobtide.sources.scratch import scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors via the shared scratch directory, once per application."""
    with _ship_lock:
        # A package that isn't a directory was imported from an archive the executors already have.
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
                )
        target = Location(spark, f"{scratch_path(spark)}/jobtide-workers.zip")
        target.create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(str(target))
        _shipped_contexts.add(spark.sparkContext)
