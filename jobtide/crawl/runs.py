"""Crawl run status and pending fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.crawl.fetches import PAGE_KEY, is_successful_fetch
from jobtide.crawl.listings import extract_listing_occurrences


def _get_fetched_pages(fetches: DataFrame) -> DataFrame:
    return fetches.filter(is_successful_fetch()).select(*PAGE_KEY)


def get_listed_pages(list_page: DataFrame, detail_page: DataFrame) -> DataFrame:
    """Return each run's listed URLs, with ``has_detail`` flagging those fetched successfully."""
    listings = extract_listing_occurrences(list_page).select(
        *PAGE_KEY, F.lit(False).alias("is_detail")
    )
    fetched_pages = _get_fetched_pages(detail_page).withColumn("is_detail", F.lit(True))
    return (
        listings.unionByName(fetched_pages)
        .groupBy(*PAGE_KEY)
        .agg(
            F.bool_or("is_detail").alias("has_detail"),
            F.bool_and("is_detail").alias("unlisted"),
        )
        .filter(~F.col("unlisted"))
        .drop("unlisted")
    )


def build_run_records(list_page: DataFrame, listings: DataFrame) -> DataFrame:
    """Build one summary record per run from listings with ``run_id`` and ``has_detail``.

    The status is ``failed`` if no listed detail page was fetched, ``success`` if all list pages
    and listed detail pages were fetched, and ``partial`` otherwise.
    """
    pages = list_page.groupBy("run_id", "page_no").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.min_by("url", "fetch_id").alias("url"),
        F.bool_or(is_successful_fetch()).alias("fetched"),
    )
    runs = pages.groupBy("run_id").agg(
        F.min("fetched_at").alias("crawled_at"),
        F.min_by("url", "page_no").alias("source_url"),
        F.count("*").alias("total_pages"),
        F.count_if(~F.col("fetched")).alias("missing_pages"),
    )
    listing_counts = listings.groupBy("run_id").agg(
        F.count("*").alias("total_rows"),
        F.count_if(~F.col("has_detail")).alias("missing_details"),
    )
    status = (
        F.when(F.col("missing_details") == F.col("total_rows"), "failed")
        .when(F.col("missing_details") + F.col("missing_pages") == 0, "success")
        .otherwise("partial")
    )
    missing_pages_note = F.format_string(
        "missing %d of %d list pages and %d of %d listed postings",
        "missing_pages",
        "total_pages",
        "missing_details",
        "total_rows",
    )
    return (
        runs.join(listing_counts, "run_id", "left")
        .fillna(0, ["total_rows", "missing_details"])
        .withColumn("status", status)
        .withColumn("note", F.when(F.col("status") != "success", missing_pages_note))
        .drop("missing_pages")
    )


def _summarize_attempts(fetches: DataFrame) -> DataFrame:
    attempts = fetches.select(
        *PAGE_KEY, "fetch_id", "http_status", is_successful_fetch().alias("good")
    )
    return attempts.groupBy(*PAGE_KEY).agg(
        F.count_distinct("fetch_id").alias("attempts"),
        F.max_by("http_status", "fetch_id").alias("last_status"),
        F.bool_or("good").alias("fetched"),
    )


def find_pending_pages(list_page: DataFrame, detail_page: DataFrame) -> DataFrame:
    """Return each run's list pages and listed detail pages that have no successful fetch yet."""
    listings = extract_listing_occurrences(list_page).select(*PAGE_KEY).distinct()
    details = listings.join(_summarize_attempts(detail_page), PAGE_KEY, "left")
    return (
        _summarize_attempts(list_page)
        .withColumn("kind", F.lit("list"))
        .unionByName(details.withColumn("kind", F.lit("detail")))
        .fillna({"attempts": 0, "fetched": False})
        .filter(~F.col("fetched"))
        .select("run_id", "kind", "url", "attempts", "last_status")
    )


def find_runs_without_listings(list_page: DataFrame, postings: DataFrame) -> DataFrame:
    """Return runs with no listings, which usually indicates that the board's layout changed."""
    return (
        list_page.select("run_id")
        .distinct()
        .join(postings.select("run_id").distinct(), "run_id", "left_anti")
        .withColumn("error", F.lit("no posting found on the list pages"))
    )
