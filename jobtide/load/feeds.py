"""Convert crawled or exported postings into the feed read by the load and model jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.joins import lookup_join
from jobtide.operators.numbering import number_rows
from jobtide.sources.schemas import POSTING_COLUMNS, conform_to_schema


def build_crawl_feed(
    postings: DataFrame, runs: DataFrame, order: str = "list_order"
) -> DataFrame:
    """Assign row ids by run and ``order``, and add each run's source URL and crawl timestamp."""
    numbered = number_rows(postings, "row_id", ["run_id", order])
    run_counts = runs.select("run_id", F.col("total_rows").alias("count"))
    run_metadata = runs.select("run_id", "source_url", "crawled_at")
    return conform_to_schema(
        lookup_join(numbered, run_metadata, "run_id", "row_id", counts=run_counts),
        "posting_feed",
    )


def build_export_feed(records: DataFrame, first_row_id: Column | int = 1) -> DataFrame:
    """Assign row ids to valid CSV records in file order. Each file is a run at its export time."""
    postings = records.select(
        F.col("file_id").alias("run_id"),
        F.concat(F.lit("export:"), "file_id").alias("source_url"),
        F.col("exported_at").alias("crawled_at"),
        "record_no",
        *POSTING_COLUMNS,
    )
    numbered = number_rows(
        postings, "row_id", ["run_id", "record_no"], start=first_row_id
    )
    return conform_to_schema(numbered, "posting_feed")


def with_row_number_in_run(feed: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number within each run. Requires row ids assigned by this module."""
    runs = feed.groupBy("run_id").agg(
        F.min("row_id").alias(output_col), F.count("*").alias("count")
    )
    joined = lookup_join(feed, runs.drop("count"), "run_id", "row_id", counts=runs)
    return joined.withColumn(output_col, F.col("row_id") - F.col(output_col) + 1)
