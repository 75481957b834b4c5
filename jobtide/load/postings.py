"""Derive deduplicated postings, their skills and their crawl runs from valid feed rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide import domain
from jobtide.functions.text import deduplicate_spellings, split_skills, trim
from jobtide.functions.urls import url_key
from jobtide.load.validation import MAX_LENGTHS
from jobtide.operators.dedup import first_per_key, last_per_key
from jobtide.sources.schemas import conform_to_schema

VERSION_ORDER = ["crawled_at", "row_id"]

# Column defaults of the stored tables.
POSTING_DEFAULTS = {"position_category": domain.OTHER, "skill_count": 0}
RUN_DEFAULTS = {"total_pages": 13, "status": "success", "note": None}


def _with_defaults_and_url_key(valid: DataFrame) -> DataFrame:
    return valid.fillna(POSTING_DEFAULTS).withColumn("url_key", url_key("url"))


def get_earliest_postings(valid: DataFrame) -> DataFrame:
    """Return the earliest version of each posting, with its occurrence count in ``sightings``."""
    occurrences = F.count_distinct("row_id")
    return first_per_key(
        _with_defaults_and_url_key(valid),
        ["url_key"],
        VERSION_ORDER,
        sightings=occurrences,
    )


def latest_postings(valid: DataFrame) -> DataFrame:
    """Return the latest version of each posting."""
    return last_per_key(_with_defaults_and_url_key(valid), ["url_key"], VERSION_ORDER)


def skill_names(skills: Column | str) -> Column:
    """Split a skill list into deduplicated names, in order of first appearance."""
    return deduplicate_spellings(split_skills(skills))


def explode_posting_skills(postings: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return a row per posting and skill: ``keep_cols``, ``skill_name``, 1-based ``skill_no``."""
    exploded = postings.select(
        *keep_cols, F.posexplode(skill_names("skills")).alias("skill_no", "skill_name")
    )
    return exploded.withColumn("skill_no", F.col("skill_no") + 1)


def feed_runs(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Build a ``crawl_log`` row for each run in the feed, with its count of ``loaded`` postings."""
    runs = first_per_key(
        feed.select("run_id", "row_id", "source_url", "crawled_at"),
        ["run_id"],
        ["row_id"],
    )
    runs_with_counts = runs.join(
        loaded.groupBy("run_id").count(), "run_id", "left"
    ).withColumns(
        {
            "id": F.col("run_id"),
            "source_url": F.substring(trim("source_url"), 1, MAX_LENGTHS["source_url"]),
            "total_rows": F.coalesce("count", F.lit(0)),
            **{name: F.lit(value) for name, value in RUN_DEFAULTS.items()},
        }
    )
    return conform_to_schema(runs_with_counts, "crawl_log")


def load_timestamp(load_time: datetime | None) -> Column:
    """Return the ``created_at`` literal shared by all rows of a load, defaulting to now in UTC."""
    timestamp = load_time or datetime.now(timezone.utc)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
