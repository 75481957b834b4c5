"""Deduplicate companies by normalized name and resolve their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide import domain
from jobtide.functions.text import fold
from jobtide.operators.dedup import first_per_key
from jobtide.operators.numbering import next_id, number_rows
from jobtide.sources.scratch import materialize


def extract_companies(valid_feed: DataFrame) -> DataFrame:
    """Return the first-seen values per ``company_key``, the case- and accent-folded name."""
    variants = valid_feed.groupBy("company", "company_size").agg(
        F.min(F.struct("crawled_at", "row_id")).alias("first")
    )
    first_size = F.min_by(
        "company_size", F.when(F.isnotnull("company_size"), F.col("first"))
    )
    return variants.groupBy(fold("company").alias("company_key")).agg(
        F.min("first")["row_id"].alias("first_row_id"),
        F.min_by("company", "first").alias("company_name"),
        F.coalesce(first_size, F.lit(domain.STARTUP)).alias("company_size"),
        F.min("first.crawled_at").alias("first_seen"),
        F.count_distinct("company").alias("spellings"),
        (~F.min("company_size").eqNullSafe(F.max("company_size"))).alias(
            "size_conflict"
        ),
    )


def resolve_companies(companies: DataFrame, stored: DataFrame) -> DataFrame:
    """Match the output of ``extract_companies`` to stored companies and assign ids to new ones.

    Matched companies use the id, name and size of the stored row with the lowest id. New companies
    get sequential ids after the highest stored id, in first-seen order.
    """
    existing = first_per_key(
        stored.select(
            fold("company_name").alias("company_key"),
            "id",
            "company_name",
            "company_size",
        ),
        ["company_key"],
        ["id"],
    )
    incoming = companies.select(
        "company_key",
        "first_seen",
        F.col("company_name").alias("feed_name"),
        F.col("company_size").alias("feed_size"),
    )
    joined = materialize(
        incoming.join(existing, "company_key", "left").withColumns(
            {
                "company_name": F.coalesce("company_name", "feed_name"),
                "company_size": F.coalesce("company_size", "feed_size"),
                "is_new": F.isnull("id"),
            }
        )
    )
    new_companies = number_rows(
        joined.filter("is_new").drop("id"),
        "id",
        ["first_seen", "feed_name"],
        start=next_id(stored.select("id")),
    )
    return (
        joined.filter("NOT is_new")
        .unionByName(new_companies)
        .select(
            "company_key", "feed_name", "id", "company_name", "company_size", "is_new"
        )
    )
