"""Test raking (iterative proportional fitting) and sampling against target token shares."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import mixing, queries
from jobtide.operators.frames import literal_table
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_rows,
    read_table_rows,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
TARGET_WEIGHTS = {
    "source": {"web": 2, "books": 1, None: 1, "absent": 5, "spam": 0},
    "lang": {"en": 0.5, "ko": 0.5},
    "topic": {"legal": 0.2, "general": 0.8},
}


def compute_token_shares(rows, dimension, count_tokens):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += count_tokens(row)
    return {value: total / totals.total() for value, total in totals.items() if total}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(12_000):
        source = rng.choices(["web", "books", "spam", None], [6, 2, 1, 2])[0]
        lang = rng.choices(["en", "ko", "xx"], [5 if source == "web" else 2, 2, 1])[0]
        text = rng.choice(["License", "a", "b"]) + " word" * rng.randrange(20)
        rows.append((doc_id, text, lang, source))
    return literal_table(spark, rows, DOCUMENTS_SCHEMA)


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    available_tokens = np.array([400.0, 100, 200, 300])
    category_codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    probabilities, converged = mixing.rake(
        available_tokens, category_codes, [np.array([60, 40]), np.array([30, 70])]
    )
    a, b, c, d = available_tokens * probabilities
    assert converged
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((60, 30, 6), rel=1e-5)


@pytest.mark.parametrize("keep_share", [0.3, 1.0])
def test_expected_and_sampled_token_shares_match_targets(corpus, keep_share):
    rows = collect_rows(
        mixing.mix(corpus, TARGET_WEIGHTS, keep_share).select("*", "draw.*")
    )
    for row in rows:
        row["topic"] = "legal" if "License" in row["text"] else "general"
        row["tokens"] = len(row["text"].split())
    target_shares = TARGET_WEIGHTS | {"source": {"web": 0.5, "books": 0.25, None: 0.25}}
    for dimension, target in target_shares.items():
        expected_shares = compute_token_shares(
            rows, dimension, lambda row: row["tokens"] * row["probability"]
        )
        sampled_shares = compute_token_shares(
            rows, dimension, lambda row: row["tokens"] * row["sampled"]
        )
        assert expected_shares == pytest.approx(target, abs=1e-4)
        assert sampled_shares == pytest.approx(target, abs=0.03)
    retained_share = sum(row["tokens"] * row["probability"] for row in rows) / sum(
        r["tokens"] for r in rows
    )
    assert (
        retained_share == pytest.approx(0.3, abs=1e-4)
        if keep_share == 0.3
        else 0.4 < retained_share < 1
    )


def test_sampling_is_deterministic_and_leaves_rows_unchanged(corpus):
    df = with_conflicting_columns(corpus)
    sampled_df = mixing.sample_mixture(df)
    assert sampled_df.columns == df.columns and sampled_df.exceptAll(df).isEmpty()
    assert_same_rows(mixing.sample_mixture(df.repartition(7)), sampled_df)


def test_edge_case_rows_get_valid_sampling_probabilities(spark):
    rows = [
        (n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "a " * 1_000_000])
    ]
    rows += [(None, "no id", "en", "web"), *[(50, "twice", "en", None)] * 2]
    result_rows = (
        mixing.mix(literal_table(spark, rows, DOCUMENTS_SCHEMA))
        .select("doc_id", "draw.*")
        .collect()
    )
    assert len(result_rows) == len(rows)
    assert all(0 < row.probability <= 1 for row in result_rows)
    assert len({row for row in result_rows if row.doc_id == 50}) == 1


def test_conflicting_targets_are_logged(spark, caplog):
    df = literal_table(
        spark, [(1, "a b", "en", "web"), (2, "a b", "ko", "books")], DOCUMENTS_SCHEMA
    )
    targets = {"lang": {"en": 3, "ko": 1}, "source": {"web": 1, "books": 3}}
    mixed_df = mixing.mix(df, targets).orderBy("doc_id")
    web_probability, books_probability = (
        row.draw.probability for row in mixed_df.collect()
    )
    assert "can't all be met" in caplog.text
    assert books_probability == pytest.approx(3 * web_probability, rel=1e-3)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_handles_input_without_tokens(spark, rows):
    assert mixing.mix(literal_table(spark, rows, DOCUMENTS_SCHEMA)).count() == len(rows)


def test_computes_tempered_target_per_category(spark):
    rows = [("web", 900), ("books", 60), ("blog", 20), (None, 20)]
    totals_df = literal_table(spark, rows, "source string, tokens bigint")
    targets = dict(mixing.compute_tempered_targets(totals_df, "source").collect())
    assert targets == pytest.approx(
        {"web": 0.85, "books": 0.09, "blog": 0.03, None: 0.03}
    )


@pytest.mark.parametrize("dimension", ["source", "lang"])
def test_balanced_high_cardinality_dimension_is_sampled_uniformly(spark, dimension):
    df = literal_table(
        spark, [(n, "a b", "en", "web") for n in range(300)], DOCUMENTS_SCHEMA
    )
    mixed_df = mixing.mix(df.withColumn(dimension, F.col("doc_id").cast("string")))
    assert [row.draw.probability for row in mixed_df.collect()] == pytest.approx(
        [0.6] * 300
    )


def test_temperature_sampling_downweights_dominant_source(spark):
    rows = [
        (0, "a " * 999, "en", "hot"),
        *((n, "a b", "en", f"site {n}") for n in range(1, 1000)),
    ]
    mixed_df = mixing.mix(literal_table(spark, rows, DOCUMENTS_SCHEMA)).orderBy(
        "doc_id"
    )
    token_counts = np.array([999, *[2] * 999])
    target_counts = (
        0.6 * token_counts.sum() * token_counts**0.5 / (token_counts**0.5).sum()
    )
    assert [row.draw.probability for row in mixed_df.collect()] == pytest.approx(
        target_counts / token_counts
    )


def test_monolingual_sources_meet_targets_despite_language_conflict(spark, caplog):
    rows = [(n, "a b", "en" if n % 10 else "ko", f"site {n}") for n in range(300)]
    mixed_df = mixing.mix(
        literal_table(spark, rows, DOCUMENTS_SCHEMA), {"lang": {"en": 1, "ko": 1}}
    )
    assert [row.draw.probability for row in mixed_df.collect()] == pytest.approx(
        [0.2] * 300
    )
    assert "can't all be met" in caplog.text


@pytest.mark.parametrize("targets", [None, {"lang": {"en": 1}}])
def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch, targets):
    cells = product(
        ["License ", "a "], ["en", "ko", None], [None, *map(str, range(300))]
    )
    rows = [
        (n, keyword * (5 + n % 3 + n % 7), *values)
        for n, (keyword, *values) in enumerate(cells)
    ]
    df = literal_table(spark, [*rows, (-1, "", "en", "empty")], DOCUMENTS_SCHEMA)
    in_memory_results = dict(mixing.mix(df, targets).select("doc_id", "draw").collect())
    monkeypatch.setattr(mixing, "_CELLS_IN_MEMORY", 0)
    monkeypatch.delattr(mixing, "rake")
    distributed_results = mixing.mix(df, targets).select("doc_id", "draw").collect()
    assert len(distributed_results) == len(in_memory_results)
    for doc_id, result in distributed_results:
        assert tuple(result) == pytest.approx(
            tuple(in_memory_results[doc_id]), rel=1e-9
        )


def test_source_mixture_query_rebalances_languages_without_shuffle(spark, data_dir):
    mixture_df = queries.source_mixture(spark, data_dir)
    rows = collect_rows(mixture_df)
    assert len(rows) == len(read_table_rows(data_dir, "documents"))
    original_shares = compute_token_shares(rows, "lang", lambda row: row["n_tokens"])
    mixed_shares = compute_token_shares(
        rows, "lang", lambda row: row["n_tokens"] * row["probability"]
    )
    assert max(mixed_shares.values()) < max(original_shares.values()) - 0.1
    assert "Exchange hashpartitioning" not in get_final_plan(mixture_df)
