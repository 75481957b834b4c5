"""Crawl run summaries and change detection between consecutive runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.text import clean, split_skills
from jobtide.operators.dedup import first_per_key
from jobtide.operators.frames import stack_columns
from jobtide.operators.joins import lookup_join
from jobtide.operators.numbering import number_rows
from jobtide.sources.scratch import materialize

# Number of most frequent values to include in each section of a run summary.
LABEL_SECTION_LIMITS = {
    "employment_type": 5,
    "city": 5,
    "company_size": 4,
    "position_category": 5,
}
SECTION_LIMITS = {**LABEL_SECTION_LIMITS, "skills": 10}

# A posting is considered changed if any of these columns differs between runs.
CHANGE_DETECTION_COLUMNS = ("position_name", "salary", "skills")


def _get_top_items(postings: DataFrame) -> DataFrame:
    items_by_section = {name: F.array(clean(name)) for name in LABEL_SECTION_LIMITS}
    items_by_section["skills"] = split_skills("skills")
    # Encode sections as integers until the final step to reduce sort and shuffle size.
    items_by_index = dict(enumerate(items_by_section.values()))
    counts = (
        postings.select(
            "run_id", "row_id", stack_columns(items_by_index, "section", "items")
        )
        .select(
            "run_id", "row_id", "section", F.posexplode("items").alias("place", "item")
        )
        .filter("item IS NOT NULL")
        .groupBy("run_id", "section", "item")
        .agg(
            F.count("*").alias("amount"),
            F.min(F.struct("row_id", "place")).alias("first_seen"),
        )
    )
    window = Window.partitionBy("run_id", "section").orderBy(
        F.desc("amount"), "first_seen"
    )
    limits = F.lit([SECTION_LIMITS[name] for name in items_by_section])
    rank = F.col("item_rank")
    # The constant rank limit lets Spark keep only each partition's top rows before the shuffle.
    return (
        counts.withColumn("item_rank", F.row_number().over(window))
        .filter(
            (rank <= max(SECTION_LIMITS.values())) & (rank <= limits[F.col("section")])
        )
        .withColumn("section", F.lit(list(items_by_section))[F.col("section")])
        .select(
            "run_id", "section", "item_rank", "item", F.col("amount").cast("double")
        )
    )


def _compute_run_metrics(postings: DataFrame) -> DataFrame:
    totals = postings.groupBy("run_id").agg(
        F.count("*").cast("double").alias("total"),
        F.count(clean("salary")).cast("double").alias("with_salary"),
        F.sum(F.coalesce("skill_count", F.lit(0))).alias("skills"),
    )
    metrics = {
        "total": F.col("total"),
        "with_salary": F.col("with_salary"),
        "salary_pct": 100 * F.col("with_salary") / F.col("total"),
        "avg_skills": F.col("skills") / F.col("total"),
    }
    return totals.select(
        "run_id",
        F.lit(1).alias("item_rank"),
        stack_columns(metrics, "section", "amount"),
    )


def _deduplicate_by_run(postings: DataFrame) -> DataFrame:
    """Deduplicate postings, co-locating each run's rows for efficient partial aggregation.

    ``distinct`` would spread a run across all partitions, so every task would emit partial counts
    for it. Range partitioning by run and row id still splits a large run across tasks.
    """
    columns = ["run_id", "row_id", *SECTION_LIMITS, "salary", "skill_count"]
    # After this shuffle, row_number needs one sort, whereas aggregating needs two hash tables.
    row_num = F.row_number().over(Window.partitionBy(*columns).orderBy("row_id"))
    partitioned = postings.select(*columns).repartitionByRange("run_id", "row_id")
    return (
        partitioned.withColumn("copy_no", row_num).filter("copy_no = 1").drop("copy_no")
    )


def summarize_runs(postings: DataFrame) -> DataFrame:
    """Compute posting count, top labels and skills, salary disclosure and mean skill count per run.

    ``row_id`` is any sortable value that identifies a posting within its run. Duplicate rows
    are counted once, and ties are broken by first occurrence.
    """
    deduped = _deduplicate_by_run(postings)
    return _get_top_items(deduped).unionByName(
        _compute_run_metrics(deduped), allowMissingColumns=True
    )


def _number_runs(pages: DataFrame) -> DataFrame:
    """Number each job board's runs sequentially, so that ``turn`` - 1 is the previous run.

    Global numbering avoids a skewed window partition for boards with many runs.
    """
    runs = pages.groupBy("source_url", "run_id").agg(
        F.min("seen_at").alias("started_at")
    )
    numbered = number_rows(runs, "turn", ["source_url", "started_at", "run_id"])
    previous = numbered.selectExpr(
        "source_url", "turn + 1 AS turn", "run_id AS previous_run_id"
    )
    return materialize(
        numbered.join(previous, ["source_url", "turn"], "left").drop("started_at")
    )


def detect_run_changes(feed: DataFrame) -> DataFrame:
    """Count URLs added, removed or changed since the previous run, per job board and run."""
    observations = feed.select(
        "source_url",
        "run_id",
        "row_id",
        "crawled_at",
        clean("url").alias("url"),
        F.struct(*(clean(name).alias(name) for name in CHANGE_DETECTION_COLUMNS)).alias(
            "content"
        ),
    ).filter("url IS NOT NULL")
    run_key = ["source_url", "run_id"]
    pages = materialize(
        first_per_key(
            observations, [*run_key, "url"], ["row_id"], seen_at=F.min("crawled_at")
        )
    )
    runs = _number_runs(pages)
    versions = lookup_join(pages, runs.drop("previous_run_id"), run_key, row_id="url")
    previous_versions = versions.selectExpr(
        "turn + 1 AS turn", "url", "content AS earlier"
    )

    counts = (
        versions.join(previous_versions, ["turn", "url"], "full")
        .groupBy("turn")
        .agg(
            F.count("content").alias("url_count"),
            F.count_if(F.isnull("earlier")).alias("new_urls"),
            F.count_if(F.isnull("content")).alias("gone_urls"),
            F.count_if(F.col("content") != F.col("earlier")).alias("changed_urls"),
        )
    )
    # For a board's first run, turn - 1 belongs to another board, so use defaults instead.
    defaults = {
        "new_urls": F.col("url_count"),
        "gone_urls": F.lit(0),
        "changed_urls": F.lit(0),
    }
    return runs.join(counts, "turn").select(
        "source_url",
        "run_id",
        "previous_run_id",
        "url_count",
        *(
            F.nvl2("previous_run_id", name, value).alias(name)
            for name, value in defaults.items()
        ),
    )
