"""Validate flat job postings against the constraints of the target tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide import domain
from jobtide.functions.binding import pushdown_barrier
from jobtide.functions.text import clean, split_skills
from jobtide.sources.schemas import POSTING_COLUMNS
from jobtide.sources.store import Draft

# Column constraints of the target tables. Lengths are in code points.
REQUIRED_COLUMNS = ("company", "position_name", "url")
ALLOWED_VALUES = {
    "employment_type": domain.EMPLOYMENT_TYPES,
    "company_size": domain.COMPANY_SIZES,
    "position_category": domain.POSITION_CATEGORIES,
}
MAX_LENGTHS = {
    "source_url": 255,
    "company": 120,
    "position_name": 200,
    "city": 30,
    "location_detail": 255,
    "duration": 100,
    "salary": 100,
    "url": 512,
}
MAX_SKILL_LENGTH = 60
SKILL_COUNT_RANGE = (-128, 127)

_COLUMNS_TO_CLEAN = (
    "source_url",
    *(c for c in POSTING_COLUMNS if c not in ("skills", "skill_count")),
)


def _build_violation_checks() -> list[tuple[str, str, Column]]:
    """Return (column, violation type, condition) tuples. A value fails at most one check."""
    has_long_skill = (F.length("skills") > MAX_SKILL_LENGTH) & F.exists(
        split_skills("skills"), lambda skill: F.length(skill) > MAX_SKILL_LENGTH
    )
    return [
        *((name, "required", F.isnull(name)) for name in REQUIRED_COLUMNS),
        *(
            (name, "domain", ~F.col(name).isin(*allowed))
            for name, allowed in ALLOWED_VALUES.items()
        ),
        *(
            (name, "length", F.length(name) > limit)
            for name, limit in MAX_LENGTHS.items()
        ),
        ("skills", "length", has_long_skill),
        ("skill_count", "range", ~F.col("skill_count").between(*SKILL_COUNT_RANGE)),
    ]


def validate_feed(feed: DataFrame) -> DataFrame:
    """Clean the feed's text and add ``violations``, an array that is empty for valid rows."""
    violations = (
        F.when(
            condition,
            F.expr(f"named_struct('column_name', '{name}', 'violation', '{kind}')"),
        )
        for name, kind, condition in _build_violation_checks()
    )
    cleaned = feed.select(
        *feed.drop(*_COLUMNS_TO_CLEAN).columns,
        pushdown_barrier(*(clean(name).alias(name) for name in _COLUMNS_TO_CLEAN)),
    )
    return cleaned.select(
        *feed.columns, F.array_compact(F.array(*violations)).alias("violations")
    )


def get_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the cleaned rows that have no violations. Duplicates are preserved."""
    return validate_feed(feed).filter(F.size("violations") == 0).drop("violations")


def stage_feed(draft: Draft, feed: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Write each distinct row to ``valid_feed`` or ``quarantine`` and return the valid rows.

    A feed with newly assigned row IDs has no duplicates, so ``deduplicate`` can be disabled to
    avoid a shuffle.
    """
    validated = validate_feed(feed.distinct() if deduplicate else feed)
    target_table = F.when(F.size("violations") == 0, "valid_feed").otherwise(
        "quarantine"
    )
    draft.write_apart(
        validated,
        target_table,
        {"valid_feed": feed.columns, "quarantine": validated.columns},
    )
    return draft.read("valid_feed")
