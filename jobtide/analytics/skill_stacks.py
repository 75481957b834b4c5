"""Skill co-occurrence, frequent itemset mining and study plan coverage."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide import domain
from jobtide.functions.numbers import percent
from jobtide.load.flatten import collect_skill_sets
from jobtide.operators.frames import literal_table, row_count, union_all
from jobtide.operators.joins import lookup_join
from jobtide.sources.scratch import materialize


def get_posting_skill_sets(job_posting: DataFrame, job_skill: DataFrame) -> DataFrame:
    """Return the sorted ``skills`` array for each stored posting with at least one skill."""
    return (
        collect_skill_sets(job_skill)
        .join(job_posting.select("id"), "id")
        .select("skills")
    )


def count_skill_sets(job_posting: DataFrame, job_skill: DataFrame) -> DataFrame:
    """Count ``postings`` per distinct ``skills`` set, collapsing frequently repeated sets."""
    skill_sets = get_posting_skill_sets(job_posting, job_skill)
    return skill_sets.groupBy("skills").agg(F.count("*").alias("postings"))


def compute_skill_cooccurrence(
    job_posting: DataFrame, job_skill: DataFrame
) -> DataFrame:
    """Compute the posting count and ``lift`` for each pair of skills.

    Avoids a self-join on skill rows by generating pairs within each partition, once per distinct
    skill set. Pairing a skill with itself gives its individual posting count.
    """
    suffix = F.slice("skills", F.col("place") + 1, F.size("skills"))
    pair_counts = materialize(
        count_skill_sets(job_posting, job_skill)
        .select("*", F.posexplode("skills").alias("place", "skill_a"))
        .select("postings", "skill_a", F.explode(suffix).alias("skill_b"))
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("postings").alias("posting_count"))
    )
    skill_counts = pair_counts.filter("skill_a = skill_b").select(
        "skill_a", "posting_count"
    )
    pairs = pair_counts.filter("skill_a < skill_b")
    pairs = lookup_join(
        pairs, skill_counts.toDF("skill_a", "count_a"), "skill_a", row_id="skill_b"
    )
    pairs = lookup_join(
        pairs, skill_counts.toDF("skill_b", "count_b"), "skill_b", row_id="skill_a"
    )
    numerator = F.col("posting_count").cast("double") * row_count(job_posting)
    lift = numerator / (F.col("count_a").cast("double") * F.col("count_b"))
    return pairs.select("skill_a", "skill_b", "posting_count", lift.alias("lift"))


def find_frequent_skill_sets(
    job_posting: DataFrame, job_skill: DataFrame, min_pct: int = 1
) -> DataFrame:
    """Find all skill sets with a support of at least ``min_pct`` percent of all postings.

    Itemsets grow by one skill per level. Each frequent prefix is stored with its suffix from every
    distinct skill set that contains it, so candidate extensions are counted across partitions
    and no single task has to hold all sets containing a popular skill.
    """
    total_postings = job_posting.count()
    prefixes = materialize(
        count_skill_sets(job_posting, job_skill).select(
            F.array().cast("array<string>").alias("skills"),
            F.col("skills").alias("rest"),
            "postings",
        )
    )
    levels = []
    while not levels or not prefixes.isEmpty():
        candidates = prefixes.select(
            "*", F.posexplode("rest").alias("place", "added")
        ).withColumn("skills", F.concat("skills", F.array("added")))
        support = candidates.groupBy("skills").agg(F.sum("postings").alias("count"))
        levels.append(
            materialize(
                support.filter(100 * F.col("count") >= min_pct * total_postings)
            )
        )
        extendable = candidates.filter(F.col("place") + 1 < F.size("rest"))
        prefixes = materialize(
            lookup_join(
                extendable,
                levels[-1],
                "skills",
                "rest",
                how="left_semi",
                counts=levels[-1],
            )
            .groupBy(
                "skills",
                F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            )
            .agg(F.sum("postings").alias("postings"))
        )
    return union_all(levels).select(
        "skills",
        F.size("skills").alias("set_size"),
        F.col("count").alias("posting_count"),
        percent("count", F.lit(total_postings)).alias("demand_rate_pct"),
    )


def compute_plan_coverage(
    job_posting: DataFrame,
    job_skill: DataFrame,
    plan: Sequence[tuple[str, ...]] = domain.STUDY_PLAN,
) -> DataFrame:
    """Count postings matched or fully covered by the cumulative skills at each study plan step."""

    def compute_step_coverage(step_no: int, learned_skills: tuple[str, ...]) -> Column:
        match_count = F.size(F.array_intersect("skills", F.lit(list(learned_skills))))
        covered_count = F.count_if(match_count == F.size("skills"))
        return F.struct(
            F.lit(step_no).alias("step_no"),
            F.count_if(match_count > 0).alias("any_known"),
            covered_count.alias("fully_covered"),
            percent(covered_count, F.count("*")).alias("fully_covered_pct"),
            F.count_if(match_count == len(set(learned_skills))).alias("asks_all"),
        )

    steps = F.array(
        *(compute_step_coverage(*step) for step in enumerate(accumulate(plan), start=1))
    )
    skill_sets = get_posting_skill_sets(job_posting, job_skill)
    return skill_sets.agg(steps.alias("steps")).select(F.inline("steps"))


def build_greedy_study_plan(
    job_posting: DataFrame, job_skill: DataFrame, max_steps: int = 10
) -> DataFrame:
    """Build a study plan by greedily picking the skill that matches the most unmatched postings.

    Each step runs one aggregation over the distinct skill sets and collects one row to the driver.
    """
    skill_sets = materialize(count_skill_sets(job_posting, job_skill))
    gains: dict[str, int] = {}
    while len(gains) < max_steps:
        is_matched = F.arrays_overlap(
            "skills", F.lit(list(gains)).cast("array<string>")
        )
        best = (
            skill_sets.filter(~is_matched)
            .select(F.explode("skills").alias("skill_name"), "postings")
            .groupBy("skill_name")
            .agg(F.sum("postings").alias("gain"))
            .orderBy(F.desc("gain"), "skill_name")
            .first()
        )
        if best is None:
            break
        gains[best.skill_name] = best.gain

    plan = literal_table(
        skill_sets.sparkSession,
        zip(range(1, max_steps + 1), gains, gains.values(), accumulate(gains.values())),
        "step_no int, skill_name string, new_postings bigint, reached_postings bigint",
    )
    return plan.withColumn(
        "reached_pct", percent("reached_postings", row_count(job_posting))
    )
