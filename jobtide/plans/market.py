"""Queries about employers, segments and crawl runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics import charts, estimates, market, runs
from jobtide.functions.numbers import percent
from jobtide.operators.frames import row_count
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table, read_tables


def dimension_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting distributions by position category, employment type, company size and city."""
    job_posting, company = read_tables(spark, data_dir, "job_posting", "company")
    counts = market.compute_distributions(
        market.aggregate_segments(job_posting, company)
    )
    return counts.withColumn("pct", percent("posting_count", row_count(job_posting)))


def kpi_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market KPIs as a single row."""
    tables = read_tables(spark, data_dir, "job_posting", "company")
    return market.compute_kpis(market.aggregate_segments(*tables))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile entry-level share, salary disclosure and skill counts by size, category and city."""
    return market.compute_dimension_profiles(
        market.aggregate_segments(
            *read_tables(spark, data_dir, "job_posting", "company")
        )
    )


def top_companies(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the top ``limit`` companies by posting count."""
    return market.get_top_companies(
        *read_tables(spark, data_dir, "job_posting", "company"), limit
    )


def approx_company_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of postings per company by company size, to show hiring concentration."""
    return estimates.estimate_volume_percentiles(
        *read_tables(spark, data_dir, "job_posting", "company")
    )


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with at least 0.2% of feed rows, with count error within 0.1% of all rows."""
    return estimates.estimate_frequent_companies(
        read_table(spark, data_dir, "posting_feed")
    )


def crawl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's size, top labels and skills, salary disclosure and mean skill count."""
    return runs.summarize_runs(read_table(spark, data_dir, "posting_feed"))


def crawl_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new, removed and modified postings between consecutive crawls of each job board."""
    return runs.detect_run_changes(read_table(spark, data_dir, "posting_feed"))


def dashboard_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all dashboard metrics as the ``dashboard`` table and as JSON Lines for the web page."""
    panels = charts.build_dashboard(
        *read_tables(spark, data_dir, "job_posting", "company", "job_skill")
    )
    draft = Store(spark, output_dir).draft()
    dataset = draft.write("dashboard", panels.hint("rebalance"))
    dataset.write.json(draft.folder("dashboard_json"), ignoreNullFields=False)
    draft.commit()
    return dataset
