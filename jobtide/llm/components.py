"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.tasks import checkpoint
from jobtide.operators.joins import lookup_join


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = lookup_join(
        edges_df, min_neighbours_df, "low", row_id="high", how="left"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = lookup_join(
        edges_df, _get_min_neighbours(edges_df), "high", row_id="low"
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return degrees_df.filter("leaf = 1 AND degree > 1").count() == 0


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the minimum reachable node.

    The minimum node of each component is omitted. Self-loops, duplicate edges and edges with a
    null endpoint are ignored. Neighbours are aggregated and never collected into a single task.
    """
    src, dst = map(F.col, edge_list_df.columns)
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    edges_df = checkpoint(edge_list_df.filter(src != dst).select(*endpoints).distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df))))
    return edges_df.toDF("node", "component")


def find_local_roots(
    num_nodes: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest index in each node's connected component, computed within one task.

    ``is_adjacent(node, candidates)`` returns a mask of the candidates adjacent to the node. It only
    receives unvisited candidates, so a group of near-duplicates needs a single call.
    """
    roots = np.arange(num_nodes)
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            neighbour_mask = is_adjacent(frontier.pop(), unvisited)
            neighbours = unvisited[neighbour_mask]
            unvisited = unvisited[~neighbour_mask]
            roots[neighbours] = root
            frontier.extend(neighbours.tolist())
    return roots
