"""Denormalize the stored tables into one row per posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.keywords import SkillDictionary
from jobtide.functions.text import SKILL_SEPARATOR, empty_to_null
from jobtide.operators.joins import count_by_key, lookup_join
from jobtide.sources.schemas import POSTING_COLUMNS


def collect_skill_sets(job_skill: DataFrame) -> DataFrame:
    """Return each posting's ``id`` with its distinct ``skills`` sorted by code point.

    The array size is bounded by the skill vocabulary, regardless of how many rows a posting has.
    """
    return job_skill.groupBy(F.col("posting_id").alias("id")).agg(
        F.sort_array(F.collect_set("skill_name")).alias("skills")
    )


def with_company(job_posting: DataFrame, company: DataFrame) -> DataFrame:
    """Add ``company_name`` and ``company_size``, null where the company is missing."""
    companies = company.select(
        F.col("id").alias("company_id"), "company_name", "company_size"
    )
    return lookup_join(job_posting, companies, "company_id", "id", how="left")


def with_crawl_time(job_posting: DataFrame, crawl_log: DataFrame) -> DataFrame:
    """Add the run's ``crawled_at``, dropping postings whose run is missing."""
    runs = crawl_log.select(F.col("id").alias("crawl_log_id"), "crawled_at")
    return lookup_join(job_posting, runs, "crawl_log_id", "id")


def with_parents(
    job_posting: DataFrame, company: DataFrame, crawl_log: DataFrame
) -> DataFrame:
    """Add the company columns and the run's ``crawled_at`` and ``status``, null if unmatched."""
    runs = crawl_log.select(F.col("id").alias("crawl_log_id"), "crawled_at", "status")
    run_counts = count_by_key(job_posting, ["crawl_log_id"])
    enriched = with_company(job_posting, company)
    return lookup_join(
        enriched, runs, "crawl_log_id", "id", how="left", counts=run_counts
    )


def with_skill_set(job_posting: DataFrame, job_skill: DataFrame) -> DataFrame:
    """Add the ``skills`` array, which is empty for postings with no skills."""
    joined = job_posting.join(collect_skill_sets(job_skill), "id", "left")
    return joined.withColumn("skills", F.coalesce("skills", F.array()))


def flatten_postings(
    job_posting: DataFrame,
    company: DataFrame,
    job_skill: DataFrame,
    dictionary: SkillDictionary,
) -> DataFrame:
    """Return the twelve posting columns, listing dictionary skills first, in dictionary order."""
    known_skills = F.lit([entry.skill_name for entry in dictionary.keywords]).cast(
        "array<string>"
    )
    ordered_skills = F.array_union(F.array_intersect(known_skills, "skills"), "skills")
    return (
        with_skill_set(with_company(job_posting, company), job_skill)
        .withColumnRenamed("company_name", "company")
        .withColumn(
            "skills", empty_to_null(F.array_join(ordered_skills, SKILL_SEPARATOR))
        )
        .select(*POSTING_COLUMNS)
    )
