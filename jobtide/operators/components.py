"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.joins import lookup_join
from jobtide.sources.scratch import materialize


def _distinct_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    return materialize(
        edges.filter(F.col(src) != F.col(dst)).select(*endpoints).distinct()
    )


def _choose_parents(edges: DataFrame, level: int) -> DataFrame:
    """Choose each node's parent as the minimum of the node and its neighbours.

    The first level uses the natural order, which immediately contracts star graphs that callers
    centred on their minimum node. Later levels use hash order so sorted chains also shrink quickly.
    """

    def build_candidate(endpoint: str) -> Column:
        priority = F.xxhash64(endpoint, F.lit(level)) if level else F.lit(0)
        return F.struct(priority.alias("priority"), F.col(endpoint).alias("node"))

    candidates = edges.select(
        F.explode(F.array("low", "high")).alias("node"),
        F.least(build_candidate("low"), build_candidate("high")).alias("offer"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("parent"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another in a two-column edge list.

    Each component is identified by one of its nodes. Every level merges nodes into their parents
    and is expected to shrink the graph by a constant factor, so chains of any length take a
    logarithmic number of levels and no component has to be collected into a single task.
    """
    edges = _distinct_edges(edges, *edges.columns)
    parents_by_level = []
    while not edges.isEmpty():
        parents = _choose_parents(edges, len(parents_by_level))
        parents_by_level.append(parents)
        relabelled = lookup_join(
            edges, parents.toDF("low", "low_parent"), "low", row_id="high"
        )
        relabelled = lookup_join(
            relabelled, parents.toDF("high", "high_parent"), "high", row_id="low"
        )
        edges = _distinct_edges(relabelled, "low_parent", "high_parent")

    labels = parents_by_level.pop() if parents_by_level else edges
    for parents in reversed(parents_by_level):
        joined = lookup_join(
            parents, labels.toDF("parent", "component"), "parent", "node", how="left"
        )
        labels = materialize(
            joined.select("node", F.coalesce("component", "parent").alias("top"))
        )
    return labels.toDF("node", "component")
