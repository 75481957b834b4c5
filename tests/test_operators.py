"""Tests for the reusable DataFrame operators, using synthetic data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobtide.operators import joins
from jobtide.operators.components import connected_components
from jobtide.operators.frames import literal_table
from jobtide.operators.numbering import next_id, number_rows
from jobtide.operators.parallel import run_concurrently, ensure_parallelism
from jobtide.operators.ranking import top_items, with_rank
from jobtide.operators.sql import quote_literals, run_sql
from tests.support import assert_same_rows, configured, get_final_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a DataFrame with join key 0 in half the rows, plus some null and unmatched keys."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 != 0, F.col("id") % 997
    )
    return spark.range(20_000).withColumn("key", key.cast("int"))


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS value")
    with configured(spark, NO_BROADCAST):
        assert_same_rows(
            joins.lookup_join(skewed, lookup_df, "key", "id", how),
            skewed.join(lookup_df, "key", how),
        )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS value")
    with configured(spark, NO_BROADCAST | MANY_PARTITIONS):
        assert max_partition_share(skewed.join(lookup_df, "key")) > 0.5
        assert (
            max_partition_share(joins.lookup_join(skewed, lookup_df, "key", "id"))
            < 0.15
        )


def test_lookup_join_respects_broadcast_threshold(spark, skewed):
    def get_join_plan(lookup_size):
        return get_final_plan(
            joins.lookup_join(skewed, spark.range(lookup_size).toDF("key"), "key", "id")
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "BroadcastHashJoin" in get_join_plan(100)
        assert "BroadcastHashJoin" not in get_join_plan(10_000)


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5_000).selectExpr(
        "id", "hash(id) AS value", "least(id % 7, 2) AS kind"
    )
    window = Window.orderBy(F.desc("value"), "id")
    with configured(spark, MANY_PARTITIONS):
        assert_same_rows(
            number_rows(
                df, "n", [F.desc("value"), "id"], start=next_id(df.select("id"))
            ),
            df.withColumn("n", F.row_number().over(window) + 4_999),
        )
        assert_same_rows(
            number_rows(df, "n", [F.desc("value"), "id"], within=["kind"]),
            df.withColumn("n", F.row_number().over(window.partitionBy("kind"))),
        )


def test_ranks_match_window_rank(spark):
    counts_df = spark.range(2_000).selectExpr(
        "id", "nullif(id % 3, 0) AS kind", "id % 41 AS posting_count"
    )
    window = Window.orderBy(F.desc("posting_count"))
    assert_same_rows(
        with_rank(counts_df, "r"), counts_df.withColumn("r", F.rank().over(window))
    )
    assert_same_rows(
        with_rank(counts_df, "r", "kind"),
        counts_df.withColumn("r", F.rank().over(window.partitionBy("kind"))),
    )
    assert [(row.id, row.place) for row in top_items(counts_df, "id", 2).collect()] == [
        (40, 1),
        (81, 2),
    ]


def test_connected_components_of_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *((node, node + 1) for node in range(400)),
        *((1_300, leaf) for leaf in range(1_000, 1_300)),
        *(
            (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400))
            for _ in range(220)
        ),
        *((5_000, 5_000), (6_000, 6_001), (6_001, 6_000)),
    ]
    component_by_node = {}
    for a, b in edges:
        component = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(component, component))

    components_df = connected_components(literal_table(spark, edges, "a int, b int"))
    actual = (
        components_df.groupBy("component")
        .agg(F.collect_list("node").alias("nodes"))
        .collect()
    )
    assert sorted(sorted(row.nodes) for row in actual) == sorted(
        sorted(component)
        for component in set(component_by_node.values())
        if len(component) > 1
    )


def test_ensure_parallelism_repartitions_only_when_needed(spark):
    partitioned_df = spark.range(0, 100, 1, 50)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert ensure_parallelism(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() > 1


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(5).count]) == [
        3,
        5,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])


def test_run_sql_queries_dataframes_without_leaking_temp_views(spark):
    special_chars = "it's {a} \\"
    query = f"SELECT max(id), {quote_literals([special_chars])} FROM numbers -- a comment\n;"
    assert tuple(run_sql(query, numbers=spark.range(4)).first()) == (3, special_chars)
    assert not spark.catalog.tableExists("numbers")
