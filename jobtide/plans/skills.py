"""Skill demand queries over the stored postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics import estimates, skill_stacks, skills
from jobtide.functions.numbers import percent
from jobtide.operators.frames import row_count
from jobtide.sources.tables import read_skill_dictionary, read_table, read_tables


def _read_postings_and_skills(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "job_posting", "job_skill")


def top_twenty_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty skills with their percentage of all postings and of the top count."""
    job_posting, job_skill = _read_postings_and_skills(spark, data_dir)
    pct = percent("posting_count", row_count(job_posting)).alias("pct")
    top_skills = skills.get_top_skills(skills.count_postings_by_skill(job_skill))
    return top_skills.select("skill_name", "place", "posting_count", pct, "pct_of_max")


def skill_group_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand within each skill group and the distinct posting count per group."""
    job_skill = read_table(spark, data_dir, "job_skill")
    return skills.compute_group_demand(
        job_skill, read_skill_dictionary(spark, data_dir)
    )


def selected_skill_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand for selected languages/frameworks and cloud/infrastructure tools."""
    return skills.build_skill_panels(
        skills.count_postings_by_skill(read_table(spark, data_dir, "job_skill"))
    )


def top_skills_per_category(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return each position category's top ``limit`` skills with their share of its postings."""
    return skills.get_top_skills_by_category(
        *_read_postings_and_skills(spark, data_dir), limit
    )


def monthly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly skill demand and its month-over-month change."""
    return skills.compute_monthly_trend(
        *read_tables(spark, data_dir, "crawl_log", "job_posting", "job_skill")
    )


def skill_count_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the number of required skills, per category and overall."""
    return skills.summarize_skill_counts(read_table(spark, data_dir, "job_posting"))


def study_plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative posting coverage at each step of the recommended study plan."""
    return skill_stacks.compute_plan_coverage(
        *_read_postings_and_skills(spark, data_dir)
    )


def greedy_study_order(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Build a study plan by greedily selecting the skill found in the most uncovered postings."""
    return skill_stacks.build_greedy_study_plan(
        *_read_postings_and_skills(spark, data_dir), steps
    )


def skill_pair_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each skill pair."""
    return skill_stacks.compute_skill_cooccurrence(
        *_read_postings_and_skills(spark, data_dir)
    )


def frequent_skill_sets(
    spark: SparkSession, data_dir: str, min_pct: int = 1
) -> DataFrame:
    """Find frequent skill sets of any size with support of at least ``min_pct``% of postings."""
    return skill_stacks.find_frequent_skill_sets(
        *_read_postings_and_skills(spark, data_dir), min_pct
    )


def approx_skill_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of companies and job titles per skill."""
    return estimates.estimate_skill_reach(*_read_postings_and_skills(spark, data_dir))
