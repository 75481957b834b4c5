"""Extract listings from a job board's list pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.crawl.fetches import PAGE_KEY, is_successful_fetch
from jobtide.functions import markup
from jobtide.functions.binding import pushdown_barrier
from jobtide.functions.keywords import KeywordClassifier
from jobtide.functions.text import clean
from jobtide.functions.urls import page_url, resolve_link
from jobtide.operators.dedup import first_per_key
from jobtide.operators.parallel import ensure_parallelism

# A posting link points to /archives/<number> and has a title of the form "company｜position".
POSTING_HREF = r"/archives/[0-9]"
TITLE_SEPARATOR = "｜"
MIN_TITLE_LENGTH = 5

OCCURRENCE_ORDER = ["page_no", "fetch_id", "link_no"]


def extract_posting_links(
    list_page: DataFrame, href_pattern: str = POSTING_HREF
) -> DataFrame:
    """Return one row per posting link in each successful fetch, numbered in document order.

    A fetch ingested twice produces duplicate links: deduplicating the extracted links is cheaper
    than shuffling the HTML.
    """
    pages = ensure_parallelism(list_page.filter(is_successful_fetch()))
    links = F.transform(
        markup.anchors("html"),
        lambda anchor: F.struct(
            anchor.alias("anchor"), markup.anchor_href(anchor).alias("href")
        ),
    )
    posting_links = F.filter(links, lambda link: link.href.rlike(href_pattern))
    return pages.select(
        "*", F.posexplode(posting_links).alias("position", "link")
    ).select(
        "fetch_id",
        (F.col("position") + 1).alias("link_no"),
        "run_id",
        "page_no",
        pushdown_barrier(
            resolve_link(F.col("link.href"), F.col("url")).alias("url"),
            markup.extract_anchor_title(F.col("link.anchor")).alias("title"),
        ),
    )


def extract_listing_occurrences(list_page: DataFrame) -> DataFrame:
    """Return links with valid titles, split into company and position at the first separator."""
    title = F.col("title")
    title_parts = F.split(title, TITLE_SEPARATOR, 2)
    return (
        extract_posting_links(list_page)
        .filter(title.contains(TITLE_SEPARATOR) & (F.length(title) >= MIN_TITLE_LENGTH))
        .select(
            *PAGE_KEY,
            clean(title_parts[0]).alias("company"),
            clean(title_parts[1]).alias("position_name"),
            *OCCURRENCE_ORDER,
        )
    )


def extract_listings(list_page: DataFrame, strip_fragment: bool = False) -> DataFrame:
    """Return deduplicated listings, keeping the first occurrence of each URL per run.

    With ``strip_fragment``, links to a page's comments are treated as links to the page itself.
    """
    occurrences = extract_listing_occurrences(list_page)
    if strip_fragment:
        occurrences = occurrences.withColumn("url", page_url("url"))
    return first_per_key(occurrences, PAGE_KEY, OCCURRENCE_ORDER)


def with_title_labels(listings: DataFrame, rules: KeywordClassifier) -> DataFrame:
    """Add the ``company_size`` and ``position_category`` labels derived from the title."""
    return listings.withColumns(
        {
            "company_size": rules.label("company_size", F.col("company")),
            "position_category": rules.label(
                "position_category", F.col("position_name")
            ),
        }
    )
