"""Test the positive-unlabelled (PU) toxicity classifier on held-out data."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest

from jobtide.llm import pu_learning, queries, toxicity
from jobtide.operators.frames import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows

# Nonsense words used as placeholders for insults in the synthetic documents below.
INSULTS = ["blorgface", "snivelwit", "grumbleton", "dunderplonk"]


def generate_document_text(doc_id):
    insults = [INSULTS[(doc_id // 8 + offset) % 4] for offset in range(3)] * (
        doc_id % 8 == 0
    )
    return " ".join(["the", generate_text(40, doc_id), *insults, "and"])


def create_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(
        spark,
        [
            *((n, generate_document_text(n)) for n in range(800)),
            (None, "x"),
            (801, None),
        ]
        * 2,
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    """Train with half of the toxic documents labelled positive and all others unlabelled."""
    label_rows = [*((n, 1) for n in range(0, 400, 8)), (None, 1), (3, None)]
    return toxicity.train(
        with_conflicting_columns(corpus),
        create_labels_df(spark, label_rows),
        prior=1 / 8,
    )


def test_classifies_held_out_documents_without_negative_labels(spark, model):
    held_out_df = create_documents_df(
        spark, [(n, generate_document_text(n)) for n in range(1000, 1200)]
    )
    for row in toxicity.score(held_out_df, model).collect():
        assert (row.score >= 0.5) == (row.doc_id % 8 == 0)


def test_edge_cases_score_low_and_insults_at_end_of_long_text_raise_score(spark, model):
    long_text = generate_text(300_000, 1)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} {'! '.join(INSULTS).upper()}"]
    scored_df = toxicity.score(
        with_conflicting_columns(create_documents_df(spark, enumerate(texts))), model
    )
    *clean_scores, toxic_score = (
        row.score for row in scored_df.orderBy("doc_id").select("score").collect()
    )
    assert all(0 <= score < 0.1 for score in clean_scores)
    assert toxic_score > 2 * max(clean_scores)


def test_drop_toxic_preserves_clean_rows(spark, model):
    rows = [(1, generate_document_text(8)), (None, None), (2, "a"), (2, "a")]
    df = with_conflicting_columns(create_documents_df(spark, rows))
    clean_df = toxicity.drop_toxic(df, model)
    assert clean_df.columns == df.columns
    assert sorted(
        row.doc_id or 0 for row in clean_df.filter("score = 'extra'").collect()
    ) == [0, 2, 2]


def test_training_is_independent_of_partitioning(spark, corpus):
    labels_df = create_labels_df(spark, [(n, int(n % 8 == 0)) for n in range(500)])
    sample_limits = {"max_positives": 40, "max_unlabelled": 300}
    model_a, model_b = (
        toxicity.train(corpus.repartition(num_partitions), labels_df, **sample_limits)
        for num_partitions in (1, 5)
    )
    assert model_a.terms and model_a.terms == model_b.terms
    assert np.array_equal(model_a.weights, model_b.weights)


@pytest.mark.parametrize(("step", "expected"), [(2, 0.25), (8, 0.1)])
def test_prior_is_estimated_from_all_labels_with_matching_documents(
    spark, corpus, monkeypatch, step, expected
):
    priors, original_fit = [], pu_learning.fit

    def fit_spy(matrix, roles, prior):
        priors.append(prior)
        return original_fit(matrix, roles, prior)

    monkeypatch.setattr(pu_learning, "fit", fit_spy)
    valid_labels = [(n, int(n % 8 == 0)) for n in range(0, 80, step)]
    ignored_labels = [(0, 0), (8, 1), (3, None), (None, 1), (5000, 1), (5001, 0)]
    toxicity.train(
        corpus,
        create_labels_df(spark, valid_labels + ignored_labels),
        max_unlabelled=15,
    )
    assert priors == pytest.approx([expected])


@pytest.mark.parametrize("known", [[], [(1, 0)], [(1, 1)]])
def test_drops_no_rows_when_trained_on_too_few_labels(spark, corpus, known):
    model = toxicity.train(corpus, create_labels_df(spark, known))
    assert toxicity.drop_toxic(corpus, model).count() == corpus.count()


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        toxicity.score(
            empty_df, toxicity.train(empty_df, create_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


@pytest.mark.parametrize("positive_margin", [-1.0, 6.0])
def test_non_negative_risk_gradient_matches_finite_differences(positive_margin):
    is_positive = np.arange(6) < 2
    margins = np.where(is_positive, positive_margin, -1.5) + np.arange(6) / 10

    def compute_risk(logits):
        scores = pu_learning.sigmoid(logits)
        negative_risk = scores[~is_positive].mean() - 0.4 * scores[is_positive].mean()
        return 0.4 * (1 - scores[is_positive]).mean() + max(negative_risk, 0)

    numerical_gradient = [
        (compute_risk(margins + step) - compute_risk(margins - step)) / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert pu_learning.risk_gradient(margins, is_positive, 0.4) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_toxicity_scores_query_meets_held_out_precision_and_recall(spark):
    dataset_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    scored_rows = collect_rows(queries.toxicity_scores(spark, dataset_dir))
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(dataset_dir, "labels")
    }
    assert len(scored_rows) == len(read_table_rows(dataset_dir, "documents"))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.5)
    eval_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    true_positives = sum(
        row["predicted"] and true_labels[row["doc_id"]] for row in eval_rows
    )
    assert true_positives / sum(row["predicted"] for row in eval_rows) >= 0.97
    assert true_positives / sum(true_labels[row["doc_id"]] for row in eval_rows) >= 0.87
