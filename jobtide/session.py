"""SparkSession setup and default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a call site for every Column makes compiling the rule tables several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches, folds and iterations repeat the same plans, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def sql_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default SQL settings, to be applied where the session has no explicit value."""
    defaults = dict(_SQL_DEFAULTS)
    if is_local(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        defaults["spark.sql.shuffle.partitions"] = cores
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = cores
    return defaults


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, preserving SQL settings already configured on the cluster."""
    builder = SparkSession.builder.appName("jobtide")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in sql_defaults(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
