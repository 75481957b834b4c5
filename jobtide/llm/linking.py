"""Connectivity within groups of similar members, without materializing all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.components import find_local_roots
from jobtide.llm.tasks import checkpoint, map_groups
from jobtide.operators.joins import lookup_join

# Takes member payloads and returns the similarity predicate used by ``find_local_roots``.
Comparison = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def explode_tiles(block: Column, num_leading: Column, num_blocks: Column) -> Column:
    """Explode a block into the ids of the tiles (block pairs) it belongs to, as ``tile``.

    Each of the first ``num_leading`` blocks is paired once with every block, including itself.
    The tile id is ``first * num_blocks + second``, for blocks ``first <= second``.
    """
    paired_blocks = F.sequence(
        F.lit(0), F.when(block < num_leading, num_blocks).otherwise(num_leading) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.least(block, other) * num_blocks + F.greatest(block, other),
    )
    return F.explode(tiles).alias("tile")


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)


def _find_cell_components(
    cells: DataFrame, cell_col: str, compare: Comparison
) -> DataFrame:
    """Find each member's ``root`` within its cell and flag those not connected to the pivot."""

    def connect_cell(members: pa.RecordBatch) -> dict:
        order = np.argsort(~np.asarray(members["is_pivot"]), kind="stable")
        members = members.take(order)
        ids = members["id"].to_numpy()
        roots = find_local_roots(len(ids), compare(members["payload"]))
        is_unmatched = ~np.asarray(members["is_pivot"])[roots]
        return {
            "grp": members["grp"],
            "id": ids,
            "root": ids[roots],
            "is_stray": is_unmatched,
        }

    return map_groups(
        cells.select("grp", cell_col, "id", "payload", "is_pivot"),
        ["grp", cell_col],
        connect_cell,
        "grp bigint, id bigint, root bigint, is_stray boolean",
    )


def find_spanning_edges(
    members: DataFrame,
    compare: Comparison,
    block_rows: int = 512,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return edges that yield the same components as an all-pairs comparison within each group.

    ``members`` has ``grp``, ``id``, ``centrality`` and ``payload``, and is read several times.
    Each group is hash-partitioned into blocks of about ``block_rows`` members and ``block_bytes``
    of payload, and its most central member is replicated to every block as the pivot. Close
    duplicates all connect to the pivot, so the work is linear in their number. Only unmatched
    members (``is_stray``) are then compared with the other blocks, two blocks per task.
    """
    row_bytes = F.greatest(F.octet_length("payload"), F.lit(block_bytes // block_rows))
    num_blocks = F.ceil(
        F.sum(F.least(row_bytes, F.lit(block_bytes // 2))) / block_bytes
    )
    groups = checkpoint(
        members.groupBy("grp").agg(
            num_blocks.alias("blocks"), F.max_by("id", "centrality").alias("pivot")
        )
    )
    is_pivot = F.col("id") == F.col("pivot")
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_assign_block(F.col("blocks")))
    )
    partitioned = lookup_join(members, groups, "grp", row_id="id").select(
        "*", is_pivot.alias("is_pivot"), F.explode(block_ids).alias("block")
    )
    block_components = checkpoint(_find_cell_components(partitioned, "block", compare))

    multi_block_members = lookup_join(
        block_components, groups.filter("blocks > 1"), "grp", row_id="id"
    )
    unmatched_fraction = F.count_if("is_stray") / F.count("*")
    unresolved_groups = checkpoint(
        multi_block_members.groupBy("grp", "blocks")
        .agg(F.ceil(unmatched_fraction * F.col("blocks")).alias("stray_blocks"))
        .filter("stray_blocks > 0")
    )
    if unresolved_groups.isEmpty():
        return block_components.select("id", "root")

    num_leading = F.col("stray_blocks")
    num_trailing = F.col("blocks")
    block = F.when(F.col("is_stray"), _assign_block(num_leading)).otherwise(
        num_leading + _assign_block(num_trailing)
    )
    block_assignments = (
        lookup_join(block_components, unresolved_groups, "grp", row_id="id")
        .select("grp", "id", block.alias("block"), "stray_blocks", "blocks")
        .distinct()
    )
    tiles = members.join(block_assignments, ["grp", "id"]).select(
        "*",
        F.lit(False).alias("is_pivot"),
        explode_tiles(F.col("block"), num_leading, num_leading + num_trailing),
    )
    return block_components.unionByName(
        _find_cell_components(tiles, "tile", compare)
    ).select("id", "root")
