"""Test MinHash deduplication and its helpers against brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from jobtide.llm import queries, queries_sql
from jobtide.llm.components import connected_components
from jobtide.llm.linking import find_spanning_edges
from jobtide.llm.minhash import MinHash
from jobtide.llm.near_duplicates import drop_near_duplicates, near_duplicates
from jobtide.llm.sifting import apply_bloom_filter
from jobtide.operators.frames import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured, query_duckdb

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def shingles(text, size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    } - {()}


def brute_force_near_duplicates(rows, shingle_size, threshold_percent):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingle_sets[n]),
            "component_id": component_ids[n],
            "kept": component_ids[n] == n,
        }
        for n, _ in rows
    ]


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [*pairwise(nodes[:100]), *pairwise(range(600, 660))]
    edges += [(999, node) for node in nodes[100:200]]
    edges += [tuple(rng.choices(nodes[200:], k=2)) for _ in range(120)]
    edges_df = literal_table(
        spark, [*edges, *edges[:5], (None, 3), (700, 700)], "a bigint, b bigint"
    )
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        {"node": node, "component": root}
        for node, root in component_ids.items()
        if node != root
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_spanning_edges_preserve_connectivity_across_blocks_with_isolated_pivot(spark):
    rng = random.Random(2)
    positions = {n: rng.randrange(600) for n in range(200)} | {200: 5_000}

    def build_matcher(payloads):
        values = np.array([int(value) for value in payloads.to_pylist()])
        return lambda index, candidates: np.abs(values[candidates] - values[index]) <= 6

    rows = [(n % 2, n, position, str(position)) for n, position in positions.items()]
    members_df = literal_table(
        spark, rows, "grp bigint, id bigint, centrality bigint, payload string"
    )
    spanning_edges = find_spanning_edges(
        members_df, build_matcher, block_rows=12
    ).collect()
    pairs = combinations(positions, 2)
    all_edges = [
        (a, b)
        for a, b in pairs
        if a % 2 == b % 2 and abs(positions[a] - positions[b]) <= 6
    ]
    assert find_connected_components(
        positions, spanning_edges
    ) == find_connected_components(positions, all_edges)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 10)
    filtered_df = apply_bloom_filter(spark.range(200_000), keys_df, "id")
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 20_200


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [
        text
        for n in range(40)
        for text in (
            generate_text(300, n),
            make_near_duplicate(generate_text(300, n), n, n),
        )
    ]
    signatures = MinHash().sketch(pa.array(texts)).field("signature").to_pylist()
    for i in range(0, len(texts), 2):
        left = shingles(texts[i], 5)
        right = shingles(texts[i + 1], 5)
        estimated_similarity = np.mean(
            [a == b for a, b in zip(signatures[i], signatures[i + 1])]
        )
        assert estimated_similarity == pytest.approx(
            len(left & right) / len(left | right), abs=0.12
        )


@pytest.mark.parametrize(("size", "percent", "block_rows"), [(3, 85, 8), (5, 80, 512)])
def test_matches_brute_force_on_clusters_chains_and_edge_cases(
    spark, size, percent, block_rows
):
    base_text = generate_text(200, 1)
    footer = generate_text(80, 2)
    words = generate_text(100 + size - 1, 3).split()
    chain = [generate_text(150, 4)]
    for step in range(25):
        chain.append(make_near_duplicate(chain[-1], 3, step))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Two Words", "two\twords ", "two", "É b c", "é b c", "a " * 50, "a " * 9],
        *[base_text] * 30,
        *(make_near_duplicate(base_text, 1 + n % 9, n) for n in range(60)),
        *(f"{generate_text(10, n)} {footer}" for n in range(100, 130)),
        *chain,
        " ".join(words),
        " ".join(words[: percent + size - 1]),
        " ".join(words[-(percent + size - 2) :]),
        *(make_near_duplicate(generate_text(60_000, 5), 50, n) for n in range(2)),
    ]
    rows = list(zip(random.Random(3).sample(range(-100, 900), len(texts)), texts))
    rows += rows[::20]
    df = with_conflicting_columns(create_documents_df(spark, rows))
    with configured(spark, NO_BROADCAST if block_rows == 8 else {}):
        result_df = near_duplicates(df, MinHash(size, percent / 100), block_rows)
        assert_same_rows(result_df, brute_force_near_duplicates(rows, size, percent))


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(100, 1)
    expected = [
        (1, text),
        (4, None),
        (5, None),
        (6, ""),
        (None, generate_text(9, 2)),
        (7, "a"),
        (7, "b"),
    ]
    rows = [*expected, expected[0], (2, make_near_duplicate(text, 1, 1)), (3, text)]
    df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    assert_same_rows(
        near_duplicates(create_documents_df(spark, rows)),
        brute_force_near_duplicates(rows, 5, 80),
    )


def test_near_duplicate_documents_query_matches_duckdb(spark, data_dir):
    expected = query_duckdb(data_dir, queries_sql.NEAR_DUPLICATE_DOCUMENTS)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(queries.near_duplicate_documents(spark, data_dir), expected)
