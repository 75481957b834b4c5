"""Find near-duplicate embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots, and the vector is added to the
posting lists of the first few. Vectors that share a posting list and enough signature pivots are
verified by exact cosine similarity (Chávez, Figueroa and Navarro, 2008; Tellez et al., 2013).

Pivots are random points, ranked by inner product. Pivots sampled from the data would concentrate
in a large cluster of near-duplicates, whose members would then select different pivots.

Such a cluster skews a few posting lists. Members within half the threshold angle of a common
centre form a ball. The triangle inequality guarantees that all pairs in a ball match, so its
members are only compared with the other vectors in their posting lists.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.arrays import lists_to_matrix, matrix_to_lists
from jobtide.llm.components import connected_components, find_local_roots
from jobtide.llm.linking import explode_tiles
from jobtide.llm.tasks import checkpoint, map_groups, map_values
from jobtide.llm.vectors import is_finite
from jobtide.operators.joins import lookup_join

_PRODUCTS_PER_PASS = 1 << 21
# Posting lists are keyed by scope (the value of the ``within`` column) and pivot.
_LIST = ["scope", "pivot"]
# Prevents rounding errors from including a vector that lies just outside a ball.
_COSINE_MARGIN = 1e-9


@dataclass(frozen=True)
class PivotIndex:
    """Index settings for computing vector signatures and retrieving candidate pairs.

    By default, ``pivots`` is four times the square root of the number of vectors, which balances
    the cost of computing signatures against scanning posting lists. The defaults give over 99%
    recall at a cosine similarity of 0.93, and higher recall for more similar pairs.
    """

    pivots: int | None = None
    described_by: int = 24
    listed_under: int = 8
    min_shared: int = 5
    # Longer posting lists are split into blocks, and each task compares a pair of blocks.
    block_rows: int = 256
    seed: int = 0

    def describe(self, vectors: np.ndarray, num_pivots: int) -> np.ndarray:
        """Return one signature row per vector: its nearest pivots, nearest first."""
        pivots = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], num_pivots)
        )
        signatures = []
        batch_size = max(_PRODUCTS_PER_PASS // num_pivots, 1)
        for batch in np.split(vectors, range(batch_size, len(vectors), batch_size)):
            distances = -(batch @ pivots)
            nearest = np.argpartition(distances, self.described_by - 1)[
                :, : self.described_by
            ]
            order = np.argsort(np.take_along_axis(distances, nearest, 1))
            signatures.append(np.take_along_axis(nearest, order, 1))
        return np.concatenate(signatures).astype(np.int32)

    def retrieve(self, signatures: np.ndarray, pivot: int) -> np.ndarray:
        """Return a boolean matrix of candidate pairs in the posting list of ``pivot``.

        A pair that shares several posting lists is assigned to the one with the smallest pivot.
        """
        num_vectors = len(signatures)
        pivots, pivot_codes = np.unique(signatures, return_inverse=True)
        rows = np.arange(num_vectors)[:, None]
        posting_codes = pivot_codes[:, : self.listed_under]
        in_signature = np.zeros((len(pivots), num_vectors), np.uint8)
        in_signature[pivot_codes, rows] = 1
        in_earlier_list = np.zeros((len(pivots), num_vectors), dtype=bool)
        in_earlier_list[posting_codes, rows] = pivots[posting_codes] < pivot
        shared_counts = sum(in_signature[column] for column in pivot_codes.T)
        return (shared_counts >= self.min_shared) & ~in_earlier_list[posting_codes].any(
            axis=1
        )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a float64 matrix, scaled by powers of two so squares don't overflow or underflow."""
    matrix = lists_to_matrix(vectors).astype(np.float64)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0))[1][:, None]
    )


def _verify_candidates(
    vectors: np.ndarray, is_candidate: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a symmetric adjacency matrix of the candidate pairs that meet the threshold."""
    norms = np.linalg.norm(vectors, axis=1)
    similarities = vectors @ vectors.T / np.outer(norms, norms)
    is_linked = np.triu(is_candidate & (similarities >= threshold), 1)
    return is_linked | is_linked.T


def _postings(signatures: DataFrame, index: PivotIndex) -> DataFrame:
    return signatures.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, index.listed_under))
    )


def _cosine_similarities(pairs: pa.ListArray) -> pa.Array:
    vectors = _to_scaled_matrix(pairs.flatten())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return pa.array(np.einsum("ij,ij->i", vectors[::2], vectors[1::2]))


def _find_balls(
    signatures: DataFrame, skewed_lists: DataFrame, index: PivotIndex, threshold: float
) -> DataFrame:
    """Return the members of every ball larger than one block.

    ``ball`` is the smallest id in the ball, and ``links`` counts the member's links within it.

    The centre of a skewed list is the vector whose skewed lists have the largest total size, which
    makes it representative of the cluster. Each vector is assigned to the most representative
    centre of its lists that is close enough.
    """
    postings = _postings(signatures, index).select(*_LIST, "digest", "vector")
    with_counts = lookup_join(
        postings.drop("vector"),
        skewed_lists,
        _LIST,
        row_id="digest",
        counts=skewed_lists,
    )
    centrality = with_counts.groupBy("digest").agg(F.sum("count").alias("centrality"))
    centres = checkpoint(
        _postings(signatures.join(centrality, "digest"), index)
        .groupBy(*_LIST)
        .agg(
            F.max(F.struct("centrality", "digest")).alias("centre"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") > index.block_rows)
        .withColumn("digest", F.col("centre.digest"))
        .join(
            signatures.select("digest", F.col("vector").alias("centre_vector")),
            "digest",
        )
        .drop("digest", "size")
    )
    pairs = lookup_join(postings, centres, _LIST, row_id="digest", counts=skewed_lists)
    similarity = map_values(
        pairs, _cosine_similarities, "double", F.array("vector", "centre_vector")
    )
    members = checkpoint(
        pairs.select("digest", "centre", similarity.alias("cosine"))
        .filter(F.col("cosine") >= math.sqrt((1 + threshold) / 2) + _COSINE_MARGIN)
        .groupBy("digest")
        .agg(F.max("centre")["digest"].alias("centre"))
        .join(signatures.select("digest", "id", "count"), "digest")
    )
    balls = members.groupBy("centre").agg(
        F.min("id").alias("ball"),
        F.sum("count").alias("rows"),
        F.count("*").alias("size"),
    )
    assignments = lookup_join(
        members, balls.filter(F.col("size") > index.block_rows), "centre", "digest"
    )
    num_links = F.col("rows") - F.col("count")
    return checkpoint(
        assignments.select("digest", "id", "ball", num_links.alias("links"))
    )


def _assign_blocks(
    postings: DataFrame, skewed_lists: DataFrame, index: PivotIndex
) -> DataFrame:
    """Assign each posting a ``block``, and add its list's ``blocks`` and ``leading`` block counts.

    The largest ball in a skewed list goes into the non-leading blocks, which don't need to be
    compared with each other.
    """
    ball_counts = postings.dropna(subset="ball").groupBy(*_LIST, "ball").count()
    largest_balls = ball_counts.groupBy(*_LIST).agg(
        F.max_by("ball", "count").alias("largest_ball"), F.max("count").alias("settled")
    )
    ball_size = F.zeroifnull("settled")
    num_leading = F.greatest(
        F.ceil((F.col("count") - ball_size) / index.block_rows), F.lit(1)
    )
    block_counts = skewed_lists.join(largest_balls, _LIST, "left").select(
        *_LIST,
        "largest_ball",
        num_leading.alias("leading"),
        (num_leading + F.ceil(ball_size / index.block_rows)).alias("blocks"),
    )
    num_leading = F.col("leading")
    num_blocks = F.col("blocks")
    id_hash = F.xxhash64("id")
    block = F.when(
        F.col("ball") == F.col("largest_ball"),
        num_leading + F.pmod(id_hash, num_blocks - num_leading),
    )
    return (
        lookup_join(
            postings,
            checkpoint(block_counts),
            _LIST,
            row_id="id",
            how="left",
            counts=skewed_lists,
        )
        .fillna({"leading": 1, "blocks": 1})
        .withColumn("block", block.otherwise(F.pmod(id_hash, num_leading)))
        .drop("largest_ball")
    )


def _find_tile_edges(
    blocked_postings: DataFrame, index: PivotIndex, threshold: float
) -> DataFrame:
    """Retrieve and verify candidate pairs in each tile, skipping pairs within the same ball."""

    def process_tile(batch: pa.RecordBatch) -> dict:
        is_candidate = index.retrieve(
            lists_to_matrix(batch["pivots"]), batch["pivot"][0].as_py()
        )
        left_block, right_block = divmod(
            batch["tile"][0].as_py(), batch["blocks"][0].as_py()
        )
        sides = (
            batch["block"].to_numpy()
            if left_block != right_block
            else np.arange(len(batch))
        )
        is_candidate &= sides[:, None] != sides
        if batch["ball"].null_count < len(batch):
            ball_codes = (
                batch["ball"].dictionary_encode().indices.fill_null(-1).to_numpy()
            )
            is_candidate &= (ball_codes[:, None] != ball_codes) | (ball_codes < 0)

        rows = np.flatnonzero(is_candidate.any(axis=1))
        vectors = _to_scaled_matrix(batch["vector"].take(rows))
        is_linked = _verify_candidates(
            vectors, is_candidate[np.ix_(rows, rows)], threshold
        )
        has_link = is_linked.any(axis=1)
        rows, is_linked = rows[has_link], is_linked[np.ix_(has_link, has_link)]
        ids = batch["id"].to_numpy()[rows]
        roots = find_local_roots(
            len(ids), lambda node, candidates: is_linked[node, candidates]
        )
        counts = batch["count"].to_numpy()[rows]
        return {"id": ids, "root": ids[roots], "links": is_linked @ counts}

    tile = explode_tiles(F.col("block"), F.col("leading"), F.col("blocks"))
    tiles = blocked_postings.select("*", tile).drop("digest", "leading")
    schema = "id bigint, root bigint, links bigint"
    return checkpoint(map_groups(tiles, [*_LIST, "tile"], process_tile, schema))


def _find_edges(
    signatures: DataFrame, index: PivotIndex, threshold: float
) -> DataFrame:
    """Return edges from each linked ``id`` to a reachable ``root``, with partial ``links`` counts."""
    postings = _postings(signatures, index)
    skewed_lists = checkpoint(
        postings.groupBy(*_LIST).count().filter(F.col("count") > index.block_rows)
    )
    if skewed_lists.isEmpty():
        single_block = {"ball": None, "block": 0, "leading": 1, "blocks": 1}
        columns = {
            name: F.lit(value).cast("bigint") for name, value in single_block.items()
        }
        return _find_tile_edges(postings.withColumns(columns), index, threshold)

    balls = _find_balls(signatures, skewed_lists, index, threshold)
    postings = _postings(
        signatures.join(balls.select("digest", "ball"), "digest", "left"), index
    )
    edges = _find_tile_edges(
        _assign_blocks(postings, skewed_lists, index), index, threshold
    )
    return edges.union(balls.select("id", "ball", "links"))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float,
    within: str | None = None,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows are linked if the index retrieves the pair and the double-precision cosine similarity
    of their ``embedding`` is at least ``threshold``. If ``within`` is set, they must also have the
    same non-null value in that column. Each connected component is labelled with its smallest id,
    and that row is kept. Exact duplicates are indexed once, and links are counted locally without
    materializing the full list of pairs.

    Null, empty, zero and non-finite vectors are never linked. Neither are rows with a null id,
    whose component is null. Shorter vectors are treated as zero-padded. Duplicate rows are linked
    to each other.
    """
    vector = F.col("embedding")
    scope = F.col(within) if within else F.lit(0)
    is_valid = (
        is_finite(vector) & F.exists(vector, lambda x: x != 0) & scope.isNotNull()
    )
    digest = F.unhex(F.sha2(F.struct(scope, vector).cast("string"), 256))
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"),
        scope.alias("scope"),
        vector.alias("vector"),
        F.when(is_valid & F.col("vec_id").isNotNull(), digest).alias("digest"),
    )
    rows = checkpoint(rows)
    num_pivots = index.pivots or max(
        math.ceil(4 * math.sqrt(rows.count())), 16 * index.described_by
    )

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        return matrix_to_lists(index.describe(_to_scaled_matrix(vectors), num_pivots))

    distinct_vectors = (
        rows.dropna(subset="digest")
        .groupBy("digest", "scope", "vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("count"))
    )
    signature = map_values(
        distinct_vectors, compute_signatures, "array<int>", F.col("vector")
    )
    signatures = checkpoint(distinct_vectors.withColumn("pivots", signature))

    edges = _find_edges(signatures, index, threshold)
    components = connected_components(edges.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    digest_lookup = (
        signatures.select("digest", "id", "count")
        .join(edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components, "id", "left")
    )
    labelled = lookup_join(
        rows.select("vec_id", "digest"), digest_lookup, "digest", "vec_id", how="left"
    )
    component = F.coalesce("component", "id", "vec_id")
    return labelled.select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("count") - 1)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
