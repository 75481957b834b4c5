"""Reconciliation of the counts recorded in the stored tables against their actual rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.urls import page_url


def _with_skill_rows(job_posting: DataFrame, job_skill: DataFrame) -> DataFrame:
    counts = job_skill.groupBy(F.col("posting_id").alias("id")).agg(
        F.count("*").alias("skill_rows")
    )
    return job_posting.join(counts, "id", "left").fillna({"skill_rows": 0})


def find_skill_count_mismatches(
    job_posting: DataFrame, job_skill: DataFrame
) -> DataFrame:
    """Return postings whose stored ``skill_count`` differs from their number of skill rows."""
    return (
        _with_skill_rows(job_posting.select("id", "skill_count"), job_skill)
        .withColumn("difference", F.col("skill_count") - F.col("skill_rows"))
        .filter("difference != 0")
    )


def reconcile_run_counts(crawl_log: DataFrame, job_posting: DataFrame) -> DataFrame:
    """Compare each run's reported and stored posting counts, and include its last load time."""
    load_stats = job_posting.groupBy(F.col("crawl_log_id").alias("id")).agg(
        F.count("*").alias("stored_rows"), F.max("created_at").alias("last_loaded_at")
    )
    difference = (F.col("total_rows") - F.col("stored_rows")).alias("difference")
    return (
        crawl_log.join(load_stats, "id", "left")
        .fillna({"stored_rows": 0})
        .select(
            "id", "status", "total_rows", "stored_rows", difference, "last_loaded_at"
        )
    )


def find_fragment_duplicates(job_posting: DataFrame, job_skill: DataFrame) -> DataFrame:
    """Return pages duplicated by URL fragment, with the ID to keep and surplus skill row count."""
    sort_key = F.struct(F.col("url").contains("#"), "id", "skill_rows")
    return (
        _with_skill_rows(job_posting, job_skill)
        .groupBy(page_url("url").alias("page_url"))
        .agg(
            F.count("*").alias("stored_rows"),
            F.min(sort_key)["id"].alias("keep_id"),
            (F.sum("skill_rows") - F.min(sort_key)["skill_rows"]).alias(
                "surplus_skill_rows"
            ),
        )
        .filter("stored_rows > 1")
    )
