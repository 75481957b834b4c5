"""The four standard analysis queries, in Spark SQL over the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide import domain
from jobtide.operators.frames import union_all
from jobtide.operators.sql import ordinal_sql, quote_literals

_PCT = "round(try_divide(100 * posting_count, (SELECT count(*) FROM job_posting)), 1) AS pct"

TOP_TEN_SKILLS = f"""
    SELECT *, {_PCT}
    FROM (SELECT skill_name, count(*) AS posting_count FROM job_skill GROUP BY ALL)
    ORDER BY posting_count DESC, skill_name
    LIMIT 10"""

SIZE_SKILL_DEMAND = f"""
    WITH by_posting AS (
        SELECT posting_id AS id, skill_name, count(*) AS mentions
        FROM job_skill
        WHERE skill_name IN ({quote_literals(domain.CORE_SKILLS)})
        GROUP BY ALL
    ),
    by_company AS (
        SELECT company_id AS id, skill_name, sum(mentions) AS mentions
        FROM by_posting JOIN job_posting USING (id)
        GROUP BY ALL
    )
    SELECT company_size, skill_name, sum(mentions) AS cnt
    FROM by_company JOIN company USING (id)
    GROUP BY ALL
    ORDER BY {ordinal_sql("company_size", domain.COMPANY_SIZES)}, company_size,
             cnt DESC, skill_name"""

EMPLOYMENT_DISTRIBUTION = f"""
    SELECT *, {_PCT}
    FROM (
        SELECT coalesce(employment_type, '{domain.NOT_STATED}') AS employment_type,
               count(*) AS posting_count
        FROM job_posting
        GROUP BY ALL
    )
    ORDER BY posting_count DESC, employment_type"""

CITY_POSTINGS_AVG_SKILLS = """
    SELECT city, count(*) AS posting_count, round(sum(skill_count) / count(*), 2) AS avg_skill_count
    FROM job_posting
    WHERE city IS NOT NULL
    GROUP BY ALL
    ORDER BY posting_count DESC, city"""

QUESTIONS = {
    "top_ten_skills": TOP_TEN_SKILLS,
    "size_skill_demand": SIZE_SKILL_DEMAND,
    "employment_distribution": EMPLOYMENT_DISTRIBUTION,
    "city_postings_avg_skills": CITY_POSTINGS_AVG_SKILLS,
}

# Per-query expressions for the item, posting_count and measure columns of the combined report.
_REPORT_COLUMNS = {
    "top_ten_skills": ("skill_name", "posting_count", "pct"),
    "size_skill_demand": (
        "company_size || '/' || skill_name",
        "cnt",
        "CAST(NULL AS double)",
    ),
    "employment_distribution": ("employment_type", "posting_count", "pct"),
    "city_postings_avg_skills": ("city", "posting_count", "avg_skill_count"),
}

_SIZE_COLUMNS = {
    domain.LARGE: "large_count",
    domain.MID_SIZE: "mid_count",
    domain.FOREIGN: "foreign_count",
    domain.STARTUP: "startup_count",
}


def pivot_skills_by_size(size_skill_demand: DataFrame) -> DataFrame:
    """Pivot ``SIZE_SKILL_DEMAND`` output to one column per known company size, defaulting to 0."""
    pivot_exprs = (
        F.sum(F.when(F.col("company_size") == size, F.col("cnt")).otherwise(0)).alias(
            column
        )
        for size, column in _SIZE_COLUMNS.items()
    )
    return size_skill_demand.groupBy("skill_name").agg(*pivot_exprs)


def union_answers(query_results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four query results into one long-format DataFrame."""
    return union_all(
        query_results[name]
        .selectExpr(f"'{name}'", *columns)
        .toDF("query_name", "item", "posting_count", "measure")
        for name, columns in _REPORT_COLUMNS.items()
    )
