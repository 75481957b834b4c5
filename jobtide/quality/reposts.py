"""Entity resolution for job openings across comment links, reposts and edited titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import clean
from jobtide.functions.urls import page_url
from jobtide.operators.components import connected_components
from jobtide.operators.joins import lookup_join
from jobtide.sources.scratch import materialize


def group_pages_by_opening(feed: DataFrame) -> DataFrame:
    """Return each page with its opening's minimum URL (``opening_url``) and ``page_count``.

    Pages that share a company and title are grouped transitively, without pairwise comparison.
    The graph's nodes are titles, and only pages seen with multiple titles add edges, so the
    graph is a small fraction of the feed.
    """
    cleaned = feed.select(
        *(clean(name).alias(name) for name in ("company", "position_name", "url"))
    )
    page_titles = materialize(
        cleaned.dropna()
        .select(
            page_url("url").alias("page_url"),
            F.struct("company", "position_name").alias("title"),
        )
        .distinct()
    )
    pages = materialize(
        page_titles.groupBy("page_url").agg(
            F.min("title").alias("node"), F.count("*").alias("titles")
        )
    )
    edges = lookup_join(
        page_titles, pages.filter("titles > 1"), "page_url", row_id="title"
    )
    components = connected_components(edges.select("node", "title"))

    page_openings = lookup_join(
        pages, components, "node", "page_url", how="left"
    ).select("page_url", F.coalesce("component", "node").alias("opening"))
    opening_stats = materialize(
        page_openings.groupBy("opening").agg(
            F.min("page_url").alias("opening_url"), F.count("*").alias("page_count")
        )
    )
    return lookup_join(page_openings, opening_stats, "opening", "page_url").drop(
        "opening"
    )
