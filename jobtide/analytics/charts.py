"""Aggregations for the dashboard and the market report charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide import domain
from jobtide.analytics import market, skills
from jobtide.functions.keywords import SkillDictionary
from jobtide.functions.numbers import percent
from jobtide.functions.text import clean, split_skills
from jobtide.operators.frames import literal_table, stack_columns, union_all
from jobtide.operators.numbering import number_rows
from jobtide.operators.parallel import run_concurrently
from jobtide.sources.scratch import materialize

KPI_METRICS = (
    "total_postings",
    "avg_skill_count",
    "seoul_pct",
    "startup_pct",
    "entry_level_pct",
)

REPORT_TOP_SKILLS = 20
REPORT_TOP_COMPANIES = 10
GROUP_PREFIX = "group:"
REPORT_CHARTS = ("total", *market.DIMENSIONS, "skill", "company", "group")


def build_dashboard(
    job_posting: DataFrame, company: DataFrame, job_skill: DataFrame
) -> DataFrame:
    """Return all dashboard metrics in long format: ``panel``, ``item`` and ``amount``."""
    segment_totals, skill_counts = run_concurrently(
        job_posting.sparkSession,
        [
            lambda: materialize(market.aggregate_segments(job_posting, company)),
            lambda: materialize(skills.count_postings_by_skill(job_skill)),
        ],
    )
    kpi_exprs = {name: F.col(name).cast("double") for name in KPI_METRICS}
    bar_exprs = {
        "skills": F.col("posting_count").cast("double"),
        "skill_bars": F.col("pct_of_max"),
    }
    panels = [
        market.compute_kpis(segment_totals).select(
            F.lit("kpi"), stack_columns(kpi_exprs, "item", "amount")
        ),
        market.compute_distributions(segment_totals),
        skills.get_top_skills(skill_counts)
        .select("skill_name", stack_columns(bar_exprs, "panel", "amount"))
        .select("panel", "skill_name", "amount"),
        market.get_top_companies(job_posting, company).select(
            F.lit("companies"), "company_name", "posting_count"
        ),
        skills.build_skill_panels(skill_counts).drop("place"),
    ]
    return union_all(panel.toDF("panel", "item", "amount") for panel in panels)


def _count_postings_by_item(postings: DataFrame) -> DataFrame:
    """Count postings by section and item in a single pass."""
    items_by_section = {
        "total": F.array(F.lit("postings")),
        **{
            name: F.array(F.coalesce(clean(name), F.lit(domain.NOT_STATED)))
            for name in market.DIMENSIONS
        },
        "skill": F.array_distinct(split_skills("skills")),
        "company": F.array(clean("company")),
    }
    return (
        postings.select(stack_columns(items_by_section, "section", "items"))
        .select("section", F.explode("items").alias("item"))
        .filter("item IS NOT NULL")
        .groupBy("section", "item")
        .agg(F.count("*").alias("posting_count"))
    )


def build_report_sections(
    postings: DataFrame, dictionary: SkillDictionary
) -> DataFrame:
    """Summarize flat postings by market dimension, top skills, top companies and skill group."""
    counts = materialize(_count_postings_by_item(postings))
    section = F.col("section")
    sort_order = [F.desc("posting_count"), F.asc("item")]

    total = counts.filter(section == "total").agg(
        F.coalesce(F.sum("posting_count"), F.lit(0)).alias("posting_count")
    )
    top_items = (
        counts.filter(section.isin("skill", "company"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(section).orderBy(*sort_order)),
        )
        .filter(F.col("place") <= REPORT_TOP_SKILLS)
        .filter((section == "skill") | (F.col("place") <= REPORT_TOP_COMPANIES))
    )
    group_members = literal_table(
        postings.sparkSession,
        [(GROUP_PREFIX + group, name) for group, name in dictionary.groups],
        "section string, item string",
    )
    group_counts = group_members.join(
        counts.filter(section == "skill").drop("section"), "item", "left"
    )
    report_rows = union_all(
        [
            total.withColumns({"section": F.lit("total"), "item": F.lit("postings")}),
            counts.filter(section.isin(*market.DIMENSIONS)),
            top_items.drop("place"),
            group_counts.fillna({"posting_count": 0}),
        ]
    )
    return number_rows(report_rows, "item_rank", sort_order, within=["section"]).select(
        "section",
        "item",
        "posting_count",
        percent("posting_count", total.scalar()).alias("pct"),
        F.col("item_rank").cast("int"),
    )
