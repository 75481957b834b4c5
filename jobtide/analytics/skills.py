"""Skill demand metrics: overall, by skill group, by position category and by month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide import domain
from jobtide.functions.keywords import SkillDictionary
from jobtide.functions.numbers import percent
from jobtide.load.flatten import with_crawl_time, with_skill_set
from jobtide.operators.frames import literal_table
from jobtide.operators.joins import lookup_join
from jobtide.operators.ranking import top_items, with_rank
from jobtide.sources.scratch import materialize


def count_postings_by_skill(job_skill: DataFrame) -> DataFrame:
    """Count rows per skill as ``posting_count``, including rows whose posting no longer exists."""
    return job_skill.groupBy("skill_name").agg(F.count("*").alias("posting_count"))


def get_top_skills(counts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top skills by posting count, with ``place`` and ``pct_of_max`` for bar charts."""
    max_count = F.max("posting_count").over(Window.orderBy("place"))
    return top_items(counts, "skill_name", limit).withColumn(
        "pct_of_max", percent("posting_count", max_count)
    )


def _with_posting_counts(
    skills: DataFrame, names: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Add ``posting_count`` to a small skill table. The name filter is pushed down to the scan."""
    filtered_counts = counts.filter(F.col("skill_name").isin(*names))
    return skills.join(F.broadcast(filtered_counts), "skill_name", "left").fillna(
        {"posting_count": 0}
    )


def build_skill_panels(
    counts: DataFrame, panels: Mapping[str, Sequence[str]] = domain.SKILL_PANELS
) -> DataFrame:
    """Return the posting count of each skill in each panel, including zero counts."""
    rows = [
        (panel, name, position)
        for panel, names in panels.items()
        for position, name in enumerate(names, start=1)
    ]
    panel_skills = literal_table(
        counts.sparkSession, rows, "panel string, skill_name string, place int"
    )
    panel_counts = _with_posting_counts(
        panel_skills, [name for _, name, _ in rows], counts
    )
    return panel_counts.select("panel", "skill_name", "place", "posting_count")


def compute_group_demand(
    job_skill: DataFrame, dictionary: SkillDictionary
) -> DataFrame:
    """Compute each skill's count and rank within its group, and the distinct postings per group.

    All broadcast and window inputs are bounded by the size of the dictionary.
    """
    names = [name for _, name in dictionary.groups]
    group_skills = literal_table(
        job_skill.sparkSession,
        dictionary.groups,
        "skill_group string, skill_name string",
    )
    group_counts = (
        job_skill.filter(F.col("skill_name").isin(*names))
        .join(F.broadcast(group_skills), "skill_name")
        .groupBy("skill_group")
        .agg(F.count_distinct("posting_id").alias("group_postings"))
    )
    group_window = Window.partitionBy("skill_group")
    rank = F.rank().over(group_window.orderBy(F.desc("posting_count")))
    return (
        _with_posting_counts(group_skills, names, count_postings_by_skill(job_skill))
        .join(F.broadcast(group_counts), "skill_group", "left")
        .select(
            "skill_group",
            "skill_name",
            "posting_count",
            rank.cast("bigint").alias("rank_in_group"),
            F.sum("posting_count").over(group_window).alias("group_mentions"),
            F.coalesce("group_postings", F.lit(0)).alias("group_postings"),
        )
    )


def _compute_demand_by_key(
    postings: DataFrame, job_skill: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``posting_count`` per ``key`` and skill, and ``all_postings`` per ``key``.

    Each posting is also counted under a null skill, so a single join produces both results.
    """
    skills_with_null = F.array_append("skills", F.lit(None).cast("string"))
    counts = materialize(
        with_skill_set(postings.select("id", key), job_skill)
        .select(key, F.explode(skills_with_null).alias("skill_name"))
        .groupBy(key, "skill_name")
        .agg(F.count("*").alias("posting_count"))
    )
    totals = counts.filter("skill_name IS NULL").selectExpr(
        key, "posting_count AS all_postings"
    )
    return counts.filter("skill_name IS NOT NULL"), totals


def get_top_skills_by_category(
    job_posting: DataFrame, job_skill: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` skills per category, including ties, with their share of postings."""
    counts, totals = _compute_demand_by_key(job_posting, job_skill, "position_category")
    rank = F.rank().over(
        Window.partitionBy("position_category").orderBy(F.desc("posting_count"))
    )
    # Spark applies the rank filter before the shuffle, so only top-N candidates are shuffled.
    top_skills = counts.withColumn("rank", rank).filter(F.col("rank") <= limit)
    return top_skills.join(totals, "position_category").select(
        "position_category",
        "skill_name",
        "posting_count",
        F.col("rank").cast("bigint").alias("rank_within_category"),
        percent("posting_count", "all_postings").alias("category_pct"),
    )


def compute_monthly_trend(
    crawl_log: DataFrame, job_posting: DataFrame, job_skill: DataFrame
) -> DataFrame:
    """Compute demand per skill and crawl month, with the month-over-month change.

    The change is null if the previous month has no postings, since there is no baseline.
    """
    postings_with_month = with_crawl_time(job_posting, crawl_log).withColumn(
        "month_start", F.trunc("crawled_at", "month")
    )
    counts, totals = _compute_demand_by_key(
        postings_with_month, job_skill, "month_start"
    )
    next_month = F.add_months("month_start", 1).alias("month_start")
    months = totals.join(
        totals.select(next_month, F.lit(True).alias("follows_postings")),
        "month_start",
        "left",
    )
    previous_counts = counts.select(
        next_month, "skill_name", F.col("posting_count").alias("before")
    )
    count_change = F.col("posting_count") - F.coalesce("before", F.lit(0))
    return (
        lookup_join(
            with_rank(counts, "skill_rank", "month_start"),
            months,
            "month_start",
            "skill_name",
        )
        .join(previous_counts, ["month_start", "skill_name"], "left")
        .select(
            "month_start",
            "skill_name",
            "posting_count",
            percent("posting_count", "all_postings").alias("demand_rate_pct"),
            "skill_rank",
            F.when(F.col("follows_postings"), count_change).alias("count_change"),
        )
    )


def summarize_skill_counts(job_posting: DataFrame) -> DataFrame:
    """Compute ``skill_count`` statistics per category, plus an overall row with a null category.

    All statistics, including the exact median, use a histogram with one row per distinct count.
    """
    per_category = job_posting.groupBy("position_category", "skill_count").count()
    rollup_category = F.explode(F.array("position_category", F.lit(None))).alias(
        "position_category"
    )
    default_overall_row = literal_table(
        job_posting.sparkSession,
        [(None, None, 0)],
        "position_category string, skill_count int, count bigint",
    )
    histogram = (
        per_category.select(rollup_category, "skill_count", "count")
        .union(default_overall_row)
        .groupBy("position_category", "skill_count")
        .agg(F.sum("count").alias("postings"))
    )

    value = F.col("skill_count").cast("bigint")
    frequency = F.col("postings")
    window = Window.partitionBy("position_category")
    cumulative_histogram = histogram.withColumns(
        {
            "total": F.sum(frequency).over(window),
            "mean": F.try_divide(
                F.sum(frequency * value).over(window), F.sum(frequency).over(window)
            ),
            "so_far": F.sum(frequency).over(window.orderBy("skill_count")),
        }
    )
    lower_median = F.min(F.when(2 * F.col("so_far") >= F.col("total"), value)).over(
        window
    )
    upper_median = F.min(F.when(2 * F.col("so_far") > F.col("total"), value)).over(
        window
    )
    variance = F.try_divide(
        F.sum(frequency * (value - F.col("mean")) ** 2), F.sum(frequency)
    )
    return (
        cumulative_histogram.withColumn("median", (lower_median + upper_median) / 2)
        .groupBy("position_category")
        .agg(
            F.sum(frequency).alias("posting_count"),
            F.max("mean").alias("mean_skills"),
            F.sqrt(variance).alias("std_skills"),
            F.min("skill_count").alias("min_skills"),
            F.max("median").alias("median_skills"),
            F.max("skill_count").alias("max_skills"),
            F.sum(F.when(value > F.col("median"), frequency).otherwise(0)).alias(
                "above_median"
            ),
        )
    )
