"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from jobtide.analytics.marts import ENTRY_LEVEL_POSTINGS
from jobtide.analytics.runs import _deduplicate_by_run
from jobtide.load.flatten import with_parents
from jobtide.operators.sql import run_sql
from jobtide.plans import crawl, load, market, marts, quality, skills
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import read_stored_layer, read_table
from tests.support import configured, get_final_plan, count_shuffled_rows, write_tables

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Small splits make Spark read the sample like a large input, so it needs no repartitioning.
MANY_SPLITS = {"spark.sql.files.maxPartitionBytes": "8k"}
MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
FULL_PLAN_METADATA = {"spark.sql.maxMetadataStringLength": "2000"}

# Expected table scans and maximum shuffles per query when nothing is small enough to broadcast.
PLAN_BUDGETS = {
    crawl.link_harvest: (1, 1),
    crawl.listing_classify: (1, 1),
    crawl.detail_city_classify: (1, 1),
    crawl.employment_classify: (2, 1),
    load.skill_bridge: (1, 1),
    load.posting_dedup: (1, 2),
    marts.mart_skill_demand: (2, 3),
    marts.mart_job_summary: (2, 4),
    # Only two of these shuffles carry posting or skill rows; the rest carry counts and ranks.
    marts.mart_skill_by_position: (2, 7),
    marts.mart_company_hiring_volume: (2, 3),
    market.crawl_run_summary: (1, 4),
    skills.study_plan_coverage: (2, 2),
    skills.skill_count_statistics: (1, 3),
    quality.completeness_profile: (1, 3),
    quality.url_fragment_duplicates: (2, 3),
}


@pytest.mark.parametrize("query", PLAN_BUDGETS, ids=lambda query: query.__name__)
def test_scans_and_shuffles_stay_within_budget(spark, data_dir, query):
    with configured(spark, NO_BROADCAST | MANY_SPLITS):
        plan = get_final_plan(query(spark, data_dir))
    expected_scans, max_shuffles = PLAN_BUDGETS[query]
    assert plan.count("FileScan") == expected_scans
    assert plan.count("- Exchange hashpartitioning") <= max_shuffles
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan)


def test_pages_are_parsed_once(spark, data_dir):
    plan = get_final_plan(crawl.employment_classify(spark, data_dir))
    assert len(re.findall(r"regexp_\w+\(html#", plan)) == 2


def test_predicate_pushdown_and_column_pruning(spark, data_dir):
    with configured(spark, FULL_PLAN_METADATA):
        assert "In(employment_type" in get_final_plan(
            marts.mart_entry_level_postings(spark, data_dir)
        )
        assert "In(skill_name" in get_final_plan(
            skills.selected_skill_comparison(spark, data_dir)
        )
        assert "EqualTo(http_status,200)" in get_final_plan(
            crawl.link_harvest(spark, data_dir)
        )
        assert "struct<company_id:bigint>" in get_final_plan(
            market.top_companies(spark, data_dir)
        )


@pytest.mark.parametrize(
    "query", [market.crawl_run_summary, skills.top_skills_per_category]
)
def test_top_n_per_group_is_limited_before_shuffle(spark, data_dir, query):
    assert re.search(
        "WindowGroupLimit.*Partial", get_final_plan(query(spark, data_dir))
    )


def test_skill_demand_does_not_shuffle_every_skill_row(spark, tmp_path):
    rows = [
        {"id": n, "posting_id": n // 3, "skill_name": f"skill {n % 7}"}
        for n in range(30_000)
    ]
    demand_df = marts.mart_skill_demand(spark, write_tables(tmp_path, job_skill=rows))
    assert 0 < count_shuffled_rows(demand_df) < len(rows) / 100


def test_run_summary_aggregates_labels_before_shuffle(spark, tmp_path):
    rows = [
        {"row_id": n, "run_id": n % 50, "skills": "a, b, c, d, e"} for n in range(2_000)
    ]
    with configured(spark, MANY_PARTITIONS):
        summary_df = market.crawl_run_summary(
            spark, write_tables(tmp_path, posting_feed=rows)
        )
        assert len(rows) < count_shuffled_rows(summary_df) < 1.5 * len(rows)


def test_run_summary_distributes_large_run_across_partitions(spark, tmp_path):
    rows = [{"row_id": n, "run_id": n % 100 if n % 2 else 0} for n in range(2_000)]
    feed_df = read_table(
        spark, write_tables(tmp_path, posting_feed=rows), "posting_feed"
    )
    with configured(spark, MANY_PARTITIONS):
        partition_sizes = _deduplicate_by_run(feed_df).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == len(rows) and max(partition_sizes) < len(rows) / 8


def test_entry_level_query_uses_skew_join_for_hot_company_key(spark, data_dir):
    tables = read_stored_layer(spark, data_dir)._asdict()
    skewed_company_id = F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("company_id"))
    postings_df = tables["job_posting"].withColumn("company_id", skewed_company_id)
    tables["job_posting"] = materialize(postings_df.repartition(4))
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, NO_BROADCAST | skew_join_conf):
        assert "skew=true" in get_final_plan(run_sql(ENTRY_LEVEL_POSTINGS, **tables))


def test_chained_lookups_count_hot_keys_on_base_table(spark, data_dir):
    crawl_log, company, job_posting, _ = read_stored_layer(spark, data_dir)
    with configured(spark, NO_BROADCAST):
        plan = get_final_plan(with_parents(job_posting, company, crawl_log))
    # One scan per table, plus one scan of the postings' join key for each of the two joins.
    assert (plan.count("FileScan"), plan.count("SortMergeJoin")) == (5, 2)
