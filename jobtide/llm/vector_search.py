"""Exact top-k inner product search over vector-approximation files (VA-files).

Each shard stores one byte per component, identifying its quantisation cell in that dimension.
Scanning the cells gives a lower and an upper bound on every score. Exact vectors are then read in
descending order of upper bound, until no remaining candidate can enter the top k (Weber, Schek and
Blott, VLDB 1998).
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.arrays import lists_to_matrix
from jobtide.llm.tasks import checkpoint, map_groups, map_partitions

# Number of score bounds computed per pass; each takes a few doubles of working memory.
_BOUNDS_PER_PASS = 1 << 20
_NO_SCORE = np.iinfo(np.int64).min + 1
# Above this many tiles (shard and query block pairs), a task processes several.
_MAX_TASKS = 100_000


class VectorApproximationFile(NamedTuple):
    """An index shard. ``lows[c, d]`` and ``highs[c, d]`` bound values in cell c of dimension d."""

    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class Matches(NamedTuple):
    """Top-k ids and scores, one row per query, and the number of exact vectors read."""

    ids: np.ndarray
    scores: np.ndarray
    reads: int


def build_approximation_file(
    ids: np.ndarray, vectors: np.ndarray, bits: int
) -> VectorApproximationFile:
    """Quantise each dimension into ``2 ** bits`` cells of roughly equal frequency."""
    sorted_values = np.sort(vectors, axis=0)
    lows = sorted_values[np.arange(2**bits) * len(sorted_values) >> bits]
    highs = lows.copy()
    cells = np.empty(vectors.shape, np.uint8)
    for dimension, components in enumerate(vectors.T):
        cells[:, dimension] = (
            np.searchsorted(lows[:, dimension], components, side="right") - 1
        )
        np.maximum.at(highs[:, dimension], cells[:, dimension], components)
    return VectorApproximationFile(ids, vectors, cells, lows, highs)


def _compute_score_bounds(
    shard: VectorApproximationFile, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lows, highs = (
        np.take_along_axis(bounds, shard.cells, 0) * 1.0 for bounds in shard[3:]
    )
    centres = (lows + highs) / 2
    # The second term exceeds any rounding error, so the bounds always hold.
    radii = (highs - lows) / 2 * (1 + 1e-9) + np.abs(centres) * 1e-9
    estimates = queries @ centres.T
    errors = np.abs(queries) @ radii.T
    return estimates - errors, estimates + errors


def search_shard(
    shard: VectorApproximationFile, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Matches:
    """Return the top ``k`` matches in a shard for each query, excluding the query's own id."""
    num_dims = shard.vectors.shape[1]
    queries = np.pad(queries.astype(np.int64), [(0, 0), (0, num_dims)])[:, :num_dims]
    lower, upper = _compute_score_bounds(shard, queries)
    is_self_match = query_ids[:, None] == shard.ids
    lower[is_self_match] = -np.inf
    thresholds = np.partition(lower, -min(k, len(shard.ids)), axis=1)[
        :, -min(k, len(shard.ids))
    ]
    rows, candidates = np.nonzero((upper >= thresholds[:, None]) & ~is_self_match)
    candidates = candidates[np.lexsort((-upper[rows, candidates], rows))]
    cursors = np.searchsorted(rows, np.arange(len(queries)), side="left")
    stops = np.searchsorted(rows, np.arange(len(queries)), side="right")

    best_ids = np.zeros((len(queries), k), np.int64)
    best_scores = np.full((len(queries), k), _NO_SCORE)
    reads = 0
    active = np.flatnonzero(cursors < stops)
    while len(active):
        positions = cursors[active, None] + np.arange(k)
        is_valid = positions < stops[active, None]
        vector_indices = candidates[np.where(is_valid, positions, 0)]
        exact_scores = np.einsum(
            "qkd,qd->qk", shard.vectors[vector_indices], queries[active]
        )
        reads += int(is_valid.sum())

        ids = np.hstack((best_ids[active], shard.ids[vector_indices]))
        scores = np.hstack(
            (best_scores[active], np.where(is_valid, exact_scores, _NO_SCORE))
        )
        top_k = np.lexsort((ids, -scores))[:, :k]
        best_ids[active] = np.take_along_axis(ids, top_k, 1)
        best_scores[active] = np.take_along_axis(scores, top_k, 1)

        cursors[active] += k
        active = active[cursors[active] < stops[active]]
        next_bound = upper[active, candidates[cursors[active]]]
        active = active[next_bound >= best_scores[active, -1]]
    return Matches(best_ids, best_scores, reads)


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def _deserialize_arrays(content: pa.BinaryScalar) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(content.as_py())).values())


def _extract_ids_and_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = lists_to_matrix(batch["vector"])
    smallest_dtype = np.min_scalar_type(-int(np.abs(vectors).max(initial=0)) - 1)
    return batch["vec_id"].to_numpy(), vectors.astype(smallest_dtype)


def _assign_hash_partitions(
    vectors: DataFrame, column: str, rows_per_partition: int
) -> DataFrame:
    """Assign partition ids by hashing ``vec_id``, so that identical vectors can't cause skew."""
    valid_df = vectors.select(F.col("vec_id").cast("bigint"), "vector").dropna()
    partition_count = max(math.ceil(vectors.count() / rows_per_partition), 1)
    return valid_df.withColumn(
        column, F.pmod(F.xxhash64("vec_id"), F.lit(partition_count))
    )


def build_index(
    vectors: DataFrame, bits: int = 6, shard_rows: int = 8_192
) -> DataFrame:
    """Build one ``shard`` id and serialized ``file`` per roughly ``shard_rows`` integer vectors.

    ``vectors`` has ``vec_id`` and ``vector``; rows where either is null are dropped. The index can
    be stored as Parquet and searched later. ``bits`` must be at most 8.
    """

    def build_shard(batch: pa.RecordBatch) -> dict:
        file = _serialize_arrays(
            *build_approximation_file(*_extract_ids_and_vectors(batch), bits)
        )
        return {"shard": batch["shard"][:1], "file": [file]}

    keyed_df = _assign_hash_partitions(vectors, "shard", shard_rows)
    return checkpoint(
        map_groups(keyed_df, ["shard"], build_shard, "shard bigint, file binary")
    )


def _explode_partition_ids(df: DataFrame, column: str) -> tuple[Column, int]:
    """Return an expression exploding to all partition ids up to the maximum, and their count."""
    max_id = df.agg(F.max(column)).first()[0] or 0
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max_id))), max_id + 1


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 8_192
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. ``queries`` has the
    same columns as the indexed vectors. It is packed into blocks of ``block_rows``, and each
    shard-block pair is processed as one tile, so neither side has to be small.

    A query never matches its own id, ties go to the smaller id, and all candidates are returned if
    there are fewer than ``k``. Shorter vectors are zero-padded. Duplicate indexed rows can occupy
    several ranks; duplicate queries are answered once.
    """

    def pack_block(batch: pa.RecordBatch) -> dict:
        return {
            "block": batch["block"][:1],
            "queries": [_serialize_arrays(*_extract_ids_and_vectors(batch))],
        }

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for file, block in zip(batch["file"], batch["queries"]):
                shard, (ids, vectors) = VectorApproximationFile(
                    *_deserialize_arrays(file)
                ), _deserialize_arrays(block)
                chunk_size = max(_BOUNDS_PER_PASS // len(shard.ids), 1)
                for chunk in (
                    slice(i, i + chunk_size) for i in range(0, len(ids), chunk_size)
                ):
                    matches = search_shard(shard, ids[chunk], vectors[chunk], k)
                    is_valid = matches.scores != _NO_SCORE
                    yield {
                        "query_id": np.repeat(ids[chunk], is_valid.sum(axis=1)),
                        "vec_id": matches.ids[is_valid],
                        "score": matches.scores[is_valid],
                    }

    keyed_df = _assign_hash_partitions(queries, "block", block_rows).distinct()
    blocks = checkpoint(
        map_groups(keyed_df, ["block"], pack_block, "block bigint, queries binary")
    )
    shard_ids, shard_count = _explode_partition_ids(index, "shard")
    block_ids, block_count = _explode_partition_ids(blocks, "block")
    tile_id = (F.col("shard") * block_count + F.col("block")).cast("int")
    shards, blocks = (
        df.withColumn("tile", tile_id).drop("shard", "block")
        for df in (
            index.withColumn("block", block_ids),
            blocks.withColumn("shard", shard_ids),
        )
    )
    n_tasks = min(shard_count * block_count, _MAX_TASKS)
    tiles = shards.repartition(n_tasks, "tile").join(
        blocks.repartition(n_tasks, "tile"), "tile"
    )
    hits = map_partitions(
        tiles, search_tiles, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
