"""Extract posting fields from detail pages.

Each fetch is parsed where it is read, before deduplicating to one fetch per page. This avoids
shuffling the HTML, which makes up nearly all of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.crawl.fetches import PAGE_KEY, is_successful_fetch
from jobtide.functions import markup
from jobtide.functions.fields import OPTIONAL_WHITESPACE, extract_labelled_value
from jobtide.functions.keywords import KeywordClassifier, SkillDictionary
from jobtide.functions.text import SKILL_SEPARATOR
from jobtide.operators.dedup import first_per_key
from jobtide.operators.parallel import ensure_parallelism

# CSS classes of the element containing the posting body, excluding navigation and sidebars.
CONTENT_CLASSES = ("entry-content", "post-content")

# Label patterns for each field, in priority order.
FIELD_LABELS = {
    "employment_raw": ("근무형태", "고용형태"),
    "location_detail": ("근무지역", f"근무{OPTIONAL_WHITESPACE}위치", "주소"),
    "duration": ("근무기간", "계약기간"),
    "salary": ("급여", "연봉", "월급"),
}

# With no address, search only the introduction for the city; later text mentions other offices.
INTRODUCTION_LENGTH = 500


def extract_page_texts(detail_page: DataFrame) -> DataFrame:
    """Extract ``has_container`` and ``content_text`` from each successful fetch."""
    content = markup.extract_content(F.col("html"), CONTENT_CLASSES)
    pages = ensure_parallelism(detail_page.filter(is_successful_fetch()))
    return pages.select(*PAGE_KEY, "fetch_id", F.inline(F.array(content)))


def get_first_fetches(fetches: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from the fetch with the lowest ID for each run and URL."""
    return first_per_key(
        fetches.select(*PAGE_KEY, "fetch_id", *columns), PAGE_KEY, ["fetch_id"]
    )


def with_fields(texts: DataFrame) -> DataFrame:
    """Add a column for each field in ``FIELD_LABELS``, parsed from ``content_text``."""
    return texts.withColumns(
        {
            field: extract_labelled_value("content_text", labels)
            for field, labels in FIELD_LABELS.items()
        }
    )


def with_city(fields: DataFrame, rules: KeywordClassifier) -> DataFrame:
    """Add ``city`` and its source, ``basis``: the address if present, otherwise the introduction."""
    address = F.col("location_detail")
    location_text = F.coalesce(
        address, F.substring("content_text", 1, INTRODUCTION_LENGTH)
    )
    return (
        fields.withColumn("place", location_text)
        .withColumns(
            {
                "city": rules.label("city", F.col("place")),
                "basis": F.when(address.isNull(), "body").otherwise("location"),
            }
        )
        .drop("place")
    )


def with_skills(
    texts: DataFrame, dictionary: SkillDictionary, whole_word: bool = False
) -> DataFrame:
    """Add ``skills`` (a delimited string of matched names, or null if none) and ``skill_count``."""
    count = F.size("skills")
    tagged = texts.withColumn(
        "skills", dictionary.skills_in(F.col("content_text"), whole_word)
    )
    return tagged.withColumns(
        {
            "skills": F.when(count > 0, F.array_join("skills", SKILL_SEPARATOR)),
            "skill_count": count,
        }
    )


def extract_page_details(
    detail_page: DataFrame, rules: KeywordClassifier, dictionary: SkillDictionary
) -> DataFrame:
    """Extract the labelled fields, city and skills from each successful fetch."""
    details = with_skills(
        with_city(with_fields(extract_page_texts(detail_page)), rules), dictionary
    )
    return details.select(
        *PAGE_KEY, "fetch_id", *FIELD_LABELS, "city", "skills", "skill_count"
    )
