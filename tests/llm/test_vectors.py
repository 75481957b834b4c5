"""Test vector search and embedding deduplication against brute-force pairwise comparison."""

import math
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import queries, queries_sql, similar_vectors, vector_search
from jobtide.llm.similar_vectors import PivotIndex, find_near_duplicate_vectors
from jobtide.llm.vectors import quantize
from jobtide.operators.frames import literal_table
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, configured, query_duckdb

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def generate_vectors_at_cosine(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    noise -= vectors * (noise * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalise_vectors(noise)


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_near_duplicates(ids, vectors, groups, threshold):
    unit_vectors = normalise_vectors(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (groups[:, None] == groups)
        & (ids[:, None] != ids)
    )
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        {
            "vec_id": n,
            "n_links": degree,
            "component_id": component_ids[n],
            "kept": component_ids[n] == n,
        }
        for n, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


@pytest.mark.parametrize(
    ("spread", "bits", "k"), [(2, 1, 4), (300, 6, 5), (2**29, 3, 200)]
)
def test_top_k_is_exact_across_shards_blocks_and_ties(spark, spread, bits, k):
    vectors = np.random.default_rng(k).integers(-spread, spread, (120, 7)).tolist()
    rows = [
        *enumerate(vectors, -20),
        (200, []),
        (201, [5]),
        (202, [1] * 9),
        (5, vectors[25]),
    ]
    schema = "vec_id bigint, vector array<bigint>"
    df = literal_table(spark, [*rows, (None, [9]), (300, None)], schema)
    df = with_conflicting_columns(df)
    index = vector_search.build_index(df, bits, shard_rows=25)
    expected = []
    for query_id, query in dict(rows).items():
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        expected += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -score}
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    assert_same_rows(vector_search.search_top_k(index, df, k, block_rows=40), expected)


def test_score_bounds_prune_most_full_vector_reads():
    vectors = np.random.default_rng(0).normal(0, 32, (4_000, 64)).astype(np.int16)
    shard = vector_search.build_approximation_file(np.arange(4_000), vectors, bits=6)
    result = vector_search.search_shard(shard, np.arange(50), vectors[:50], k=5)
    assert result.reads < 0.02 * 50 * 4_000


def test_quantize_returns_null_for_invalid_or_out_of_range_vectors(spark):
    rows = [(vector,) for vector in [*INVALID_EMBEDDINGS, [1e30], [-0.001, 0.5], []]]
    df = literal_table(spark, rows, "embedding array<float>")
    quantized = [
        row[0] for row in df.select(quantize(F.col("embedding"), 256)).collect()
    ]
    assert quantized == [*[None] * 6, [-1, 128], []]


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = normalise_vectors(rng.standard_normal((3_000, 64)))
    above_threshold = generate_vectors_at_cosine(originals[:2_000], 0.9301, rng)
    below_threshold = generate_vectors_at_cosine(originals[2_000:], 0.9299, rng)
    rows = [
        (n, v, 0)
        for n, v in enumerate(
            np.vstack([originals, above_threshold, below_threshold]).tolist()
        )
    ]
    duplicates_df = find_near_duplicate_vectors(
        literal_table(spark, rows, EMBEDDINGS_SCHEMA), 0.93
    ).filter("NOT kept")
    pairs = {(row.component_id, row.vec_id) for row in duplicates_df.collect()}
    assert pairs <= {(n, n + 3_000) for n in range(2_000)}
    assert len(pairs) >= 0.99 * 2_000


@pytest.mark.parametrize("block_rows", [16, 256])
def test_matches_brute_force_on_large_clusters_and_chains(spark, block_rows):
    rng = np.random.default_rng(2)
    base_vectors = normalise_vectors(rng.standard_normal((100, 32)))
    chain = [base_vectors[:1]]
    for _ in range(30):
        chain.append(generate_vectors_at_cosine(chain[-1], 0.975, rng))
    cluster = generate_vectors_at_cosine(
        np.repeat(base_vectors[1:2], 90, axis=0), 0.985, rng
    )
    vectors = np.vstack(
        [base_vectors, *chain, cluster, np.repeat(cluster[:1], 40, axis=0)]
    ).astype("f4")
    ids = rng.permutation(len(vectors))
    groups = (rng.random(len(vectors)) < 0.1).astype(int)
    df = literal_table(
        spark, zip(ids.tolist(), vectors.tolist(), groups.tolist()), EMBEDDINGS_SCHEMA
    )

    expected = brute_force_near_duplicates(ids, vectors, groups, 0.97)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        index = PivotIndex(block_rows=block_rows)
        result_df = find_near_duplicate_vectors(
            with_conflicting_columns(df), 0.97, "label", index
        )
        assert_same_rows(result_df, expected)


def test_counts_all_links_within_between_and_around_dense_clusters(spark):
    rng = np.random.default_rng(3)
    centre = normalise_vectors(rng.standard_normal((1, 32)))
    neighbour = generate_vectors_at_cosine(centre, 0.972, rng)
    cluster_specs = [
        (centre, 70, 0.999),
        (neighbour, 50, 0.999),
        (centre, 20, 0.992),
        (centre, 20, 0.971),
    ]
    vectors = [
        generate_vectors_at_cosine(np.repeat(v, size, axis=0), cosine, rng)
        for v, size, cosine in cluster_specs
    ]
    vectors = np.vstack([*vectors, np.repeat(vectors[0][:2], 5, axis=0)]).astype("f4")
    ids = rng.permutation(len(vectors))
    groups = np.zeros(len(vectors), int)
    df = literal_table(
        spark, zip(ids.tolist(), vectors.tolist(), groups.tolist()), EMBEDDINGS_SCHEMA
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_near_duplicate_vectors(
            df, 0.97, "label", PivotIndex(block_rows=16)
        )
        assert_same_rows(
            result_df, brute_force_near_duplicates(ids, vectors, groups, 0.97)
        )


def test_dense_cluster_cost_is_linear_in_cluster_size(spark):
    rng = np.random.default_rng(4)
    size = 6_000
    index = PivotIndex(block_rows=32)
    cluster = generate_vectors_at_cosine(
        np.repeat(normalise_vectors(rng.standard_normal((1, 32))), size, axis=0),
        0.995,
        rng,
    )
    df = literal_table(
        spark, [(n, v, 0) for n, v in enumerate(cluster.tolist())], EMBEDDINGS_SCHEMA
    )
    with patch.object(
        similar_vectors, "map_groups", wraps=similar_vectors.map_groups
    ) as map_groups_spy:
        result_rows = find_near_duplicate_vectors(df, 0.93, index=index).collect()
    assert {(row.n_links, row.component_id) for row in result_rows} == {(size - 1, 0)}
    assert map_groups_spy.call_args.args[0].count() < 2 * size * index.listed_under


def test_deduplication_handles_edge_case_embeddings(spark):
    singletons = [
        (n, v, 0) for n, v in enumerate([*INVALID_EMBEDDINGS, [], [0.0, -0.0]] * 2, 10)
    ]
    singletons += [(40, [1.0, 2.0], None), (41, [1.0, 2.0], None), (42, [1.0, 2.0], 1)]
    duplicates = [
        *[(1, [1.0, 2.0], 0)] * 2,
        (2, [1e-30, 2e-30, 0.0], 0),
        (3, [1e30, 2e30], 0),
    ]
    df = literal_table(
        spark, [*singletons, *duplicates, (None, [1.0, 2.0], 0)], EMBEDDINGS_SCHEMA
    )
    actual = [
        tuple(row) for row in find_near_duplicate_vectors(df, 0.93, "label").collect()
    ]
    expected = [
        *((n, 0, n, True) for n, *_ in singletons),
        *((n, 3, 1, n == 1) for n, *_ in duplicates),
    ]
    assert sorted(actual, key=str) == sorted(
        [*expected, (None, 0, None, True)], key=str
    )


@pytest.mark.parametrize(
    "query", [queries.nearest_vectors, queries.near_duplicate_embeddings]
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    literal_table(spark, [], EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert query(spark, str(tmp_path)).collect() == []


def test_nearest_vectors_query_matches_duckdb(spark, data_dir):
    expected = query_duckdb(data_dir, queries_sql.NEAREST_VECTORS)
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)


def test_near_duplicate_embeddings_query_matches_duckdb(spark, data_dir):
    expected = query_duckdb(data_dir, queries_sql.NEAR_DUPLICATE_EMBEDDINGS)
    assert_same_rows(queries.near_duplicate_embeddings(spark, data_dir), expected)
