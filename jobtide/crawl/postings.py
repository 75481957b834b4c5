"""Combine listings and detail pages into classified postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.crawl.details import extract_page_details
from jobtide.crawl.fetches import PAGE_KEY
from jobtide.crawl.listings import (
    OCCURRENCE_ORDER,
    extract_listing_occurrences,
    with_title_labels,
)
from jobtide.functions.keywords import KeywordClassifier, SkillDictionary
from jobtide.sources.schemas import POSTING_COLUMNS


def match_listings_to_details(occurrences: DataFrame, fetches: DataFrame) -> DataFrame:
    """Match the first occurrence of each listed URL to its first successful detail fetch.

    One aggregation over both inputs replaces two deduplications and an outer join. It shuffles
    once, and in streaming its state lets either side arrive first, with no limit on lateness.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*PAGE_KEY, F.struct(*df.drop(*PAGE_KEY).columns).alias(name))

    combined = pack_as_struct(occurrences, "listing").unionByName(
        pack_as_struct(fetches, "detail"), allowMissingColumns=True
    )
    listing_order = F.struct(*(f"listing.{name}" for name in OCCURRENCE_ORDER))
    matched = combined.groupBy(*PAGE_KEY).agg(
        F.min_by("listing", F.when(F.isnotnull("listing"), listing_order)).alias(
            "listing"
        ),
        F.min_by("detail", "detail.fetch_id").alias("detail"),
    )
    return matched.filter(F.isnotnull("listing")).select(
        *PAGE_KEY,
        "listing.*",
        *(f"detail.{name}" for name in fetches.drop(*PAGE_KEY, "fetch_id").columns),
        F.isnotnull("detail").alias("has_detail"),
    )


def with_employment_type(postings: DataFrame, rules: KeywordClassifier) -> DataFrame:
    """Add ``employment_type`` and its source, ``basis``: the page field if present, else the title."""
    employment_raw = F.col("employment_raw")
    return postings.withColumns(
        {
            "employment_type": rules.label(
                "employment", F.coalesce(employment_raw, "position_name")
            ),
            "basis": F.when(employment_raw.isNull(), "title").otherwise("field"),
        }
    )


def assemble_postings(
    list_page: DataFrame,
    detail_page: DataFrame,
    rules: KeywordClassifier,
    dictionary: SkillDictionary,
) -> DataFrame:
    """Build one flat posting record per run and listed URL from batch or streaming pages.

    A posting whose page could not be fetched keeps its company, position and URL and stays
    unclassified. The output has the posting columns plus ``run_id``, ``has_detail`` and
    ``list_order``, a sort key that preserves the board's listing order within a run.
    """
    matched = match_listings_to_details(
        extract_listing_occurrences(list_page),
        extract_page_details(detail_page, rules, dictionary),
    )
    has_detail = F.col("has_detail")
    labelled = with_title_labels(
        with_employment_type(matched, rules), rules
    ).withColumns(
        {
            name: F.when(has_detail, F.col(name))
            for name in ("employment_type", "company_size", "position_category")
        }
    )
    return labelled.fillna({"skill_count": 0}).select(
        "run_id",
        *POSTING_COLUMNS,
        "has_detail",
        F.struct(*OCCURRENCE_ORDER).alias("list_order"),
    )
