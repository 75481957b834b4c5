"""Job market metrics by company, location, position category and employment type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide import domain
from jobtide.functions.numbers import percent, ratio
from jobtide.load.flatten import with_company
from jobtide.operators.frames import stack_columns
from jobtide.operators.ranking import top_items

DIMENSIONS = ("position_category", "employment_type", "company_size", "city")


def aggregate_segments(job_posting: DataFrame, company: DataFrame) -> DataFrame:
    """Aggregate postings by all four dimensions, as the input to the rollups below.

    Postings with no matching company are kept with a null ``company_size``.
    """
    return (
        with_company(job_posting, company)
        .groupBy(*DIMENSIONS)
        .agg(
            F.count("*").alias("postings"),
            F.sum("skill_count").alias("skills"),
            F.count_if(F.col("salary") != "").alias("with_salary"),
        )
    )


def _count_postings_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("postings"))), F.lit(0))


def _count_postings_in(dimension: str, *values: str) -> Column:
    return _count_postings_where(F.col(dimension).isin(*values))


def _unpivot_dimensions(
    segment_totals: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    dimension_exprs = {
        name: F.coalesce(name, F.lit(domain.NOT_STATED)) for name in dimensions
    }
    return segment_totals.select(
        "*", stack_columns(dimension_exprs, "dimension", "item")
    )


def compute_distributions(segment_totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_segments`` output to ``posting_count`` per ``dimension`` and ``item``."""
    return (
        _unpivot_dimensions(segment_totals, DIMENSIONS)
        .groupBy("dimension", "item")
        .agg(F.sum("postings").alias("posting_count"))
    )


def compute_kpis(segment_totals: DataFrame) -> DataFrame:
    """Compute one KPI row from ``aggregate_segments`` output. Percentages are of all postings."""
    total_postings = F.coalesce(F.sum("postings"), F.lit(0))
    numerators = {
        "seoul_pct": _count_postings_in("city", domain.SEOUL),
        "capital_region_pct": _count_postings_in("city", *domain.CAPITAL_REGION),
        "startup_pct": _count_postings_in("company_size", domain.STARTUP),
        "large_company_pct": _count_postings_in("company_size", domain.LARGE),
        "entry_level_pct": _count_postings_in(
            "employment_type", *domain.ENTRY_LEVEL_TYPES
        ),
        "salary_disclosed_pct": F.sum("with_salary"),
    }
    return segment_totals.agg(
        total_postings.alias("total_postings"),
        ratio(F.sum("skills"), total_postings).alias("avg_skill_count"),
        *(
            percent(count, total_postings).alias(name)
            for name, count in numerators.items()
        ),
        ratio(
            _count_postings_in("position_category", domain.SCIENTIST),
            _count_postings_in("position_category", domain.ANALYST),
        ).alias("scientist_analyst_ratio"),
    )


def compute_dimension_profiles(segment_totals: DataFrame) -> DataFrame:
    """Compute entry-level, salary disclosure and skill metrics by category, city and company size.

    The entry-level share excludes postings with a null employment type, since many omit it.
    """
    posting_count = F.sum("postings")
    labelled_count = _count_postings_where(F.isnotnull("employment_type"))
    entry_level_count = _count_postings_in("employment_type", *domain.ENTRY_LEVEL_TYPES)
    return (
        _unpivot_dimensions(
            segment_totals, ("position_category", "city", "company_size")
        )
        .groupBy("dimension", "item")
        .agg(
            posting_count.alias("posting_count"),
            labelled_count.alias("labelled_count"),
            percent(entry_level_count, labelled_count).alias("entry_level_pct"),
            percent(F.sum("with_salary"), posting_count).alias("salary_disclosed_pct"),
            ratio(F.sum("skills"), posting_count).alias("avg_skill_count"),
        )
    )


def count_postings_by_company(job_posting: DataFrame, company: DataFrame) -> DataFrame:
    """Return the companies that have postings, with their ``posting_count``."""
    posting_counts = job_posting.groupBy(F.col("company_id").alias("id")).agg(
        F.count("*").alias("posting_count")
    )
    return posting_counts.join(company, "id")


def get_top_companies(
    job_posting: DataFrame, company: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top companies by posting count, with their rank in ``place``."""
    ranked = top_items(
        count_postings_by_company(job_posting, company), "company_name", limit
    )
    return ranked.select("company_name", "place", "posting_count")
