"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.analytics.market import count_postings_by_company
from jobtide.functions.text import trim
from jobtide.load.flatten import collect_skill_sets
from jobtide.sources.scratch import materialize

# 2^13 HyperLogLog buckets give a standard error of about 1.2%.
HLL_BITS = 13

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Tracking this many names bounds the count error at 0.05% of all rows, so a 0.15% threshold
# includes every company with at least 0.2% of the rows and none with less than 0.1%.
MAX_TRACKED_COMPANIES = 10_000
MIN_FREQUENT_SHARE = 0.0015


def estimate_skill_reach(job_posting: DataFrame, job_skill: DataFrame) -> DataFrame:
    """Return each skill's exact posting count and approximate distinct company and title counts."""

    def approx_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_BITS))

    postings = job_posting.select(
        "id", "company_id", F.xxhash64("position_name").alias("title")
    )
    return (
        postings.join(collect_skill_sets(job_skill), "id")
        .select("company_id", "title", F.explode("skills").alias("skill_name"))
        .groupBy("skill_name")
        .agg(
            F.count("*").alias("posting_count"),
            approx_distinct("company_id").alias("approx_companies"),
            approx_distinct("title").alias("approx_titles"),
        )
    )


def estimate_volume_percentiles(
    job_posting: DataFrame, company: DataFrame
) -> DataFrame:
    """Estimate percentiles of postings per company, grouped by company size."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    volume_percentiles = F.percentile_approx(
        "posting_count", fractions, PERCENTILE_ACCURACY
    )
    return (
        count_postings_by_company(job_posting, company)
        .groupBy("company_size")
        .agg(F.count("*").alias("company_count"), volume_percentiles.alias("volumes"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "volumes")).alias(
                "percentile_no", "postings"
            ),
        )
        .select("company_size", "percentile_no", "company_count", "postings")
    )


def estimate_frequent_companies(feed: DataFrame) -> DataFrame:
    """Return the most frequent companies in the raw feed with approximate row counts.

    Each task emits one frequent-items sketch. Sketches are merged into one shard per core,
    and the shards' top-k counts are then summed by company name.
    """
    num_shards = feed.sparkSession.sparkContext.defaultParallelism
    company_names = feed.select(trim("company").alias("company")).filter(
        "company != ''"
    )
    top_k = F.expr(
        f"approx_top_k(company, {MAX_TRACKED_COMPANIES}, {MAX_TRACKED_COMPANIES})"
    )
    shard_summaries = materialize(
        company_names.withColumn("shard", F.spark_partition_id() % num_shards)
        .groupBy("shard")
        .agg(F.count("*").alias("rows"), top_k.alias("leaders"))
    )
    return (
        shard_summaries.select(F.inline("leaders"))
        .groupBy(F.col("item").alias("company"))
        .agg(F.sum("count").alias("approx_rows"))
        .withColumn("total_rows", shard_summaries.agg(F.sum("rows")).scalar())
        .filter(F.col("approx_rows") >= MIN_FREQUENT_SHARE * F.col("total_rows"))
    )
