"""Data marts and SQL report queries over the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from jobtide.analytics import marts, questions, running_summary
from jobtide.operators.sql import run_sql
from jobtide.sources.store import Store
from jobtide.sources.tables import read_tables


def _tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return dict(zip(names, read_tables(spark, data_dir, *names)))


def mart_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's posting count, share of all postings and rank."""
    return run_sql(
        marts.SKILL_DEMAND, **_tables(spark, data_dir, "job_posting", "job_skill")
    )


def mart_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postings by position category, employment type, city and company size."""
    return run_sql(
        marts.JOB_SUMMARY, **_tables(spark, data_dir, "job_posting", "company")
    )


def mart_skill_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by posting count within each position category."""
    return run_sql(
        marts.SKILL_BY_POSITION, **_tables(spark, data_dir, "job_posting", "job_skill")
    )


def mart_entry_level_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings for interns and new graduates, newest first."""
    tables = _tables(spark, data_dir, "job_posting", "company", "crawl_log")
    return run_sql(marts.LATEST_ENTRY_LEVEL_POSTINGS, **tables)


def mart_company_hiring_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's posting volume and distinct position categories."""
    return run_sql(
        marts.COMPANY_HIRING_VOLUME,
        **_tables(spark, data_dir, "job_posting", "company"),
    )


def mart_publish(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register the five marts as views and return the size of each.

    The views are session-scoped. If ``database`` is set, they are also created in that database.
    """
    marts.publish_marts(spark, data_dir, database)
    return marts.get_mart_sizes(spark)


def top_ten_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested skills with their share of all postings."""
    return run_sql(
        questions.TOP_TEN_SKILLS, **_tables(spark, data_dir, "job_posting", "job_skill")
    )


def size_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings for the five core skills by company size."""
    tables = _tables(spark, data_dir, "job_posting", "job_skill", "company")
    return run_sql(questions.SIZE_SKILL_DEMAND, **tables)


def size_skill_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot core skill demand into one column per company size."""
    return questions.pivot_skills_by_size(size_skill_demand(spark, data_dir))


def employment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by employment type, including those where it is missing."""
    return run_sql(
        questions.EMPLOYMENT_DISTRIBUTION, **_tables(spark, data_dir, "job_posting")
    )


def city_postings_avg_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting count and mean number of required skills per city."""
    return run_sql(
        questions.CITY_POSTINGS_AVG_SKILLS, **_tables(spark, data_dir, "job_posting")
    )


def sql_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extra_questions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the four built-in queries against one snapshot of the tables and save each result.

    ``extra_questions`` maps names to SQL queries over ``company``, ``job_posting`` and
    ``job_skill``. Each result is saved under its name; reusing a built-in name overrides that query.
    """
    tables = _tables(spark, data_dir, "company", "job_posting", "job_skill")
    queries = {**questions.QUESTIONS, **(extra_questions or {})}
    draft = Store(spark, output_dir).draft()
    draft.write_all({name: run_sql(query, **tables) for name, query in queries.items()})
    draft.write(
        "size_skill_pivot",
        questions.pivot_skills_by_size(draft.read("size_skill_demand")),
    )
    store = draft.commit()
    return questions.union_answers(
        {name: store.read(name) for name in questions.QUESTIONS}
    )


def job_summary_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the stored ``job_summary`` incrementally by year, then apply deletion requests.

    A rerun with the same ``output_dir`` processes only new files and requests.
    """
    return running_summary.refresh_summary(Store(spark, output_dir), data_dir).read()
