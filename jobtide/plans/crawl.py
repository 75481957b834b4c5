"""Queries and jobs over landed pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics.runs import summarize_runs
from jobtide.crawl import details, listings, postings, runs
from jobtide.crawl.extraction import extract_pages
from jobtide.crawl.fetches import PAGE_KEY
from jobtide.load import feeds
from jobtide.operators.parallel import run_concurrently
from jobtide.sources.csv_exports import write_run_exports
from jobtide.sources.schemas import POSTING_COLUMNS
from jobtide.sources.store import Store
from jobtide.sources.tables import (
    read_rules,
    read_skill_dictionary,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)


def _read_detail_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.extract_page_texts(read_table(spark, data_dir, "detail_page"))


def link_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distinct posting links from the landed list pages, with resolved URL and title."""
    return listings.extract_posting_links(
        read_table(spark, data_dir, "list_page")
    ).distinct()


def listing_extract(
    spark: SparkSession, data_dir: str, strip_fragment: bool = False
) -> DataFrame:
    """Extract each run's listings, taking company and position from each URL's first occurrence."""
    listings_df = listings.extract_listings(
        read_table(spark, data_dir, "list_page"), strip_fragment
    )
    return listings_df.select(*PAGE_KEY, "company", "position_name", "page_no")


def listing_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing's company size and position category using ordered keyword rules."""
    listings_df = listing_extract(spark, data_dir).drop("page_no")
    return listings.with_title_labels(listings_df, read_rules(spark, data_dir))


def page_content_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each detail page's text, excluding navigation and sidebars where detectable."""
    return details.get_first_fetches(
        _read_detail_texts(spark, data_dir), "has_container", "content_text"
    )


def detail_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the employment terms, address, duration and salary from each detail page."""
    fields = details.with_fields(_read_detail_texts(spark, data_dir))
    return details.get_first_fetches(fields, *details.FIELD_LABELS).drop("fetch_id")


def detail_skill_tags(
    spark: SparkSession, data_dir: str, whole_word: bool = False
) -> DataFrame:
    """Tag each detail page with the dictionary skills it mentions."""
    dictionary = read_skill_dictionary(spark, data_dir)
    tagged_pages = details.with_skills(
        _read_detail_texts(spark, data_dir), dictionary, whole_word
    )
    return details.get_first_fetches(tagged_pages, "skills", "skill_count").drop(
        "fetch_id"
    )


def detail_city_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each detail page's city from its address, falling back to the start of its text."""
    fields = details.with_fields(_read_detail_texts(spark, data_dir))
    classified_pages = details.with_city(fields, read_rules(spark, data_dir))
    return details.get_first_fetches(classified_pages, "city", "basis").drop("fetch_id")


def employment_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetched posting's employment type by page field, falling back to its title."""
    list_page, detail_page = read_tables(spark, data_dir, "list_page", "detail_page")
    fields = details.with_fields(details.extract_page_texts(detail_page))
    matched = postings.match_listings_to_details(
        listings.extract_listing_occurrences(list_page),
        fields.select(*PAGE_KEY, "fetch_id", "employment_raw"),
    )
    classified = postings.with_employment_type(
        matched.filter("has_detail"), read_rules(spark, data_dir)
    )
    return classified.select(*PAGE_KEY, "employment_type", "basis")


def crawl_log_record(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each crawl run's page counts, posting counts and status to ``crawl_runs``."""
    list_page, detail_page = read_tables(spark, data_dir, "list_page", "detail_page")
    run_records = runs.build_run_records(
        list_page, runs.get_listed_pages(list_page, detail_page)
    )
    return (
        Store(spark, output_dir).publish({"crawl_runs": run_records}).read("crawl_runs")
    )


def crawl_resume_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the pending pages of stopped or throttled runs to ``worklist``."""
    pending_pages = runs.find_pending_pages(
        *read_tables(spark, data_dir, "list_page", "detail_page")
    )
    return (
        Store(spark, output_dir).publish({"worklist": pending_pages}).read("worklist")
    )


def crawl_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract classified postings from landed pages, with a CSV export and a summary per run.

    Publishes ``postings``, ``posting_feed`` (input to the load and model jobs), ``crawl_runs``,
    ``csv`` (one directory per run, rows in listing order), ``run_summary`` and ``run_errors``
    (runs that found no postings and therefore have no export).
    """
    draft = Store(spark, output_dir).draft()
    postings_df, run_records = extract_pages(draft, data_dir)
    reports = {
        "run_summary": summarize_runs(
            postings_df.withColumnRenamed("list_order", "row_id")
        ),
        "run_errors": runs.find_runs_without_listings(
            read_table(spark, data_dir, "list_page"), postings_df
        ),
    }

    def write_feed_and_exports() -> None:
        feed = draft.write(
            "posting_feed", feeds.build_crawl_feed(postings_df, run_records)
        )
        write_run_exports(
            feeds.with_row_number_in_run(feed, "list_no"), draft.folder("csv")
        )

    run_concurrently(spark, [write_feed_and_exports, lambda: draft.write_all(reports)])
    store = draft.commit()
    if empty_run_count := store.read("run_errors").count():
        log.error(
            "%d runs listed no posting; see %s",
            empty_run_count,
            store.paths("run_errors")[0],
        )
    return postings_df.select("run_id", *POSTING_COLUMNS)
