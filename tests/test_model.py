"""Tests for the models against NumPy reference fits and on held-out rows."""

import random
import statistics
from collections import Counter
from functools import cache

import numpy as np
import pytest

from jobtide.ml import features, forest, holdout, logistic
from jobtide.ml.features import FEATURES
from jobtide.plans import model
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    configured,
    collect_rows,
    read_table_rows,
    write_tables,
)

TARGET_LABELS = {"신입": 0, "인턴": 0, "계약직": 1, "정규직": 1, "경력": 1}
FEATURE_SKILLS = "Python,SQL,데이터 분석,통계,딥러닝,R,ML,머신러닝,Excel,Tableau".split(
    ","
)


def get_stripped_value(row, column):
    return (row[column] or "").strip()


@cache
def examples(folder):
    """Return the labelled rows, encoded without Spark and sorted by row ID."""
    feed = {row["row_id"]: row for row in read_table_rows(folder, "posting_feed")}
    rows = [
        row
        for _, row in sorted(feed.items())
        if get_stripped_value(row, "employment_type") in TARGET_LABELS
    ]
    category_indexes = [
        np.unique(
            [get_stripped_value(row, name) or "미분류" for row in rows],
            return_inverse=True,
        )[1].tolist()
        for name in ("position_category", "city")
    ]
    size_codes = {"스타트업": 1, "중소기업": 2, "중견기업": 3, "대기업": 4}
    encoded = []
    for row, *indexes in zip(rows, *category_indexes):
        skill_flags = [
            int(skill in get_stripped_value(row, "skills")) for skill in FEATURE_SKILLS
        ]
        values = [
            row["skill_count"] or 0,
            size_codes.get(get_stripped_value(row, "company_size"), 0),
            *indexes,
            *skill_flags,
        ]
        target = TARGET_LABELS[get_stripped_value(row, "employment_type")]
        encoded.append(
            {"row_id": row["row_id"], "target": target, **dict(zip(FEATURES, values))}
        )
    return encoded


def build_features_and_labels(folder):
    x = np.array([[*(row[name] for name in FEATURES), 1.0] for row in examples(folder)])
    return x, np.array([row["target"] for row in examples(folder)])


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def regularised_log_loss(x, y, coefs):
    weights = len(y) / (2 * np.bincount(y)[y])
    return (
        weights @ np.logaddexp(0, np.where(y, -1, 1) * (x @ coefs))
        + coefs[:-1] @ coefs[:-1] / 2
    )


def fit_reference_model(x, y):
    weights = len(y) / (2 * np.bincount(y)[y])
    ridge = np.diag([1.0] * 14 + [0.0])
    coefs = np.zeros(15)
    for _ in range(25):
        p = sigmoid(x @ coefs)
        hessian = (x.T * weights * p * (1 - p)) @ x + ridge
        coefs -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + ridge @ coefs)
    return coefs


def collect_column_arrays(df, *columns):
    rows = sorted(collect_rows(df), key=lambda row: row["row_id"])
    return [np.array([row[column] for row in rows]) for column in columns]


def balanced_accuracy(target, prediction):
    return np.mean([np.mean(prediction[target == label] == label) for label in (0, 1)])


def f1(target, prediction, label):
    true_positives = np.sum((target == label) & (prediction == label))
    return float(
        2
        * true_positives
        / max(np.sum(target == label) + np.sum(prediction == label), 1)
    )


def macro_f1(target, prediction):
    return (f1(target, prediction, 0) + f1(target, prediction, 1)) / 2


@pytest.fixture(params=["data_dir", "odd_dir"])
def labelled_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def large_dir(data_dir, tmp_path_factory):
    """Write a feed with over 20,000 labelled rows and return its directory."""
    rows = read_table_rows(data_dir, "posting_feed") * 13
    feed = [row | {"row_id": row_id} for row_id, row in enumerate(rows)]
    return write_tables(tmp_path_factory.mktemp("large"), posting_feed=feed)


@pytest.fixture(scope="module")
def held_out(spark, data_dir):
    queries = {
        "logistic": model.logistic_cv_predictions,
        "forest": model.forest_cv_predictions,
    }
    return {
        name: collect_column_arrays(
            query(spark, data_dir), "target", "prediction", "fold"
        )
        for name, query in queries.items()
    }


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("model")
    model.employment_model_train(spark, data_dir, folder)
    return Store(spark, folder)


def test_features(spark, any_dir):
    assert_same_rows(model.model_features(spark, any_dir), examples(any_dir))


def test_class_weights(spark, any_dir):
    targets = [row["target"] for row in examples(any_dir)]
    expected = [
        {
            "target": target,
            "class_name": ["비경력직(신입/인턴)", "경력·계약직"][target],
            "row_count": targets.count(target),
            "weight": len(targets) / (len(set(targets)) * targets.count(target)),
        }
        for target in set(targets)
    ]
    assert_same_rows(model.class_weights(spark, any_dir), expected)


def test_unseen_categories_get_next_index(spark, tmp_path):
    rows = [
        ("신입", "부산"),
        ("경력", None),
        (None, "부산"),
        (" ", "화성"),
        ("파견직", "금성"),
    ]
    feed = [
        {"row_id": n, "employment_type": employment_type, "city": city}
        for n, (employment_type, city) in enumerate(rows)
    ]
    feed = read_table(spark, write_tables(tmp_path, posting_feed=feed), "posting_feed")
    encoded_df = features.encode(
        features.get_unlabelled_rows(feed), features.build_training_set(feed)[1]
    )
    assert sorted(map(tuple, encoded_df.select("row_id", "city_idx").collect())) == [
        (2, 1),
        (3, 2),
    ]


def test_logistic_baseline_converges_to_minimum_loss(spark, labelled_dir):
    x, y = build_features_and_labels(labelled_dir)
    fitted = dict(model.logistic_baseline_fit(spark, labelled_dir).collect())
    coefs = np.array([fitted[name] for name in [*FEATURES, "intercept"]])
    assert regularised_log_loss(x, y, coefs) <= regularised_log_loss(
        x, y, fit_reference_model(x, y)
    ) * (1 + 1e-6)


def test_cv_probabilities_match_reference_fits(spark, labelled_dir):
    x, y = build_features_and_labels(labelled_dir)
    predictions_df = model.logistic_cv_predictions(spark, labelled_dir)
    fold, probability, prediction = collect_column_arrays(
        predictions_df, "fold", "probability", "prediction"
    )
    assert np.array_equal(prediction, probability > 0.5)
    for fold_id in range(5):
        test_mask = fold == fold_id
        expected = sigmoid(
            x[test_mask] @ fit_reference_model(x[~test_mask], y[~test_mask])
        )
        assert np.abs(probability[test_mask] - expected).max() < 0.002


@pytest.mark.parametrize(
    "folder", ["odd_dir", "small_data_dir", "data_dir", "large_dir"]
)
def test_leave_one_out_probabilities_match_reference_refits(spark, request, folder):
    folder = request.getfixturevalue(folder)
    x, y = build_features_and_labels(folder)
    (probability,) = collect_column_arrays(
        model.logistic_leave_one_out(spark, folder), "probability"
    )
    sample_indexes = range(0, len(y), 1 if len(y) < 2_000 else 500)
    expected = [
        sigmoid(x[n] @ fit_reference_model(np.delete(x, n, 0), np.delete(y, n)))
        for n in sample_indexes
    ]
    assert np.abs(probability[sample_indexes] - expected).max() < 1e-3


def test_outlier_does_not_cause_premature_convergence(spark, data_dir, tmp_path):
    outlier = {"row_id": 2**40, "employment_type": "경력", "skill_count": 2_000_000_000}
    folder = write_tables(
        tmp_path, posting_feed=[*read_table_rows(data_dir, "posting_feed"), outlier]
    )
    x, y = build_features_and_labels(folder)
    # The outlier contributes no loss at the optimum, so clipping it leaves the optimum unchanged.
    x_clipped = np.minimum(x, 1_000)

    fitted = dict(model.logistic_baseline_fit(spark, folder).collect())
    coefs = np.array([fitted[name] for name in [*FEATURES, "intercept"]])
    assert regularised_log_loss(x, y, coefs) <= regularised_log_loss(
        x, y, fit_reference_model(x_clipped, y)
    ) * (1 + 1e-6)
    predictions_df = model.logistic_cv_predictions(spark, folder)
    fold, probability = collect_column_arrays(predictions_df, "fold", "probability")
    for test_mask in (fold == fold_id for fold_id in range(5)):
        expected = sigmoid(
            x[test_mask] @ fit_reference_model(x_clipped[~test_mask], y[~test_mask])
        )
        assert np.abs(probability[test_mask] - expected).max() < 0.002


def test_leave_one_out_scores_match_predictions(spark, data_dir, tmp_path):
    expected = []
    jobs = {
        "logistic": model.logistic_leave_one_out,
        "forest": model.forest_leave_one_out,
    }
    for name, job in jobs.items():
        target, prediction = collect_column_arrays(
            job(spark, data_dir, tmp_path / name), "target", "prediction"
        )
        assert np.array_equal(target, build_features_and_labels(data_dir)[1])
        assert balanced_accuracy(target, prediction) >= 0.68
        scores = {
            "labelled_rows": len(target),
            "accuracy": float(np.mean(target == prediction)),
            "accuracy_std": float(np.std(target == prediction)),
            "f1_macro": macro_f1(target, prediction),
        }
        assert_same_rows(Store(spark, tmp_path / name).read("scores"), [scores])
        expected.append({"model": name, **scores})
    assert_same_rows(model.leave_one_out_comparison(spark, data_dir), expected)


def test_models_meet_balanced_accuracy_threshold_on_same_evenly_sized_folds(held_out):
    for target, prediction, fold in held_out.values():
        assert balanced_accuracy(target, prediction) >= 0.68
        assert np.array_equal(fold, held_out["forest"][2])
        assert all(0.15 <= np.mean(fold == fold_id) <= 0.25 for fold_id in range(5))


def test_every_row_is_excluded_from_same_number_of_bags():
    split = holdout.overlapping_bags(forest.BAGS, forest.EXCLUDED_BAGS_PER_ROW)
    exclusion_counts = {
        sum(fold in folds for folds in split.left_out) for fold in range(split.folds)
    }
    assert exclusion_counts == {forest.EXCLUDED_BAGS_PER_ROW}


@pytest.mark.parametrize(
    "predict", [logistic.cross_validate, forest.cross_validate, forest.leave_one_out]
)
def test_held_out_prediction_has_no_target_leakage(spark, odd_dir, predict):
    labelled_df = model.model_features(spark, odd_dir)
    is_first_row = labelled_df.row_id == examples(odd_dir)[0]["row_id"]
    flipped_df = labelled_df.withColumn(
        "target", (labelled_df.target + is_first_row.cast("int")) % 2
    )
    before, after = (
        collect_column_arrays(predict(df), "probability")[0]
        for df in (labelled_df, flipped_df)
    )
    assert before[0] == pytest.approx(after[0], abs=1e-9)
    assert not np.allclose(before, after)


def test_forests_do_not_depend_on_row_order_or_partitions(spark, odd_dir, tmp_path):
    feed = read_table_rows(odd_dir, "posting_feed")
    random.Random(2).shuffle(feed)
    expected = collect_rows(model.forest_cv_predictions(spark, odd_dir))
    conf_overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, conf_overrides):
        assert_same_rows(
            model.forest_cv_predictions(
                spark, write_tables(tmp_path, posting_feed=feed)
            ),
            expected,
        )


def test_trees_bootstrap_individual_rows_on_large_feed(spark, large_dir):
    fitted = forest.FinalForest.fit(
        model.model_features(spark, large_dir), spark.range(0)
    )
    row_count = len(examples(large_dir))
    root = fitted.model.trees[0]._java_obj.rootNode()
    assert row_count > 20_000 and fitted.class_rows.total() == row_count
    assert root.impurityStats().rawCount() == pytest.approx(row_count, rel=0.03)


def test_out_of_bag_estimate_approximates_exact_leave_one_out(spark, small_data_dir):
    labelled_df = model.model_features(spark, small_data_dir)
    estimates = {
        row.row_id: row.probability
        for row in forest.leave_one_out(labelled_df).collect()
    }
    # Use enough folds that each row gets its own.
    fold_col = holdout.Split(2**30, []).fold()
    folds = [
        [fold] for (fold,) in labelled_df.orderBy("row_id").select(fold_col).take(20)
    ]
    refit_predictions = (
        forest.cross_validate(labelled_df, holdout.Split(2**30, folds))
        .dropna()
        .collect()
    )
    errors = [abs(row.probability - estimates[row.row_id]) for row in refit_predictions]
    assert len(errors) == 20 and np.mean(errors) < 0.05 and max(errors) < 0.15


def test_models_are_trained_directly_from_exports(spark, data_dir, tmp_path):
    scored = collect_rows(model.exports_to_model(spark, data_dir, tmp_path))
    expected, record_counts = [], Counter()
    for row in plain.build_export_feed(data_dir):
        record_counts[row["run_id"]] += 1
        record = {
            "file_id": row["run_id"],
            "record_no": record_counts[row["run_id"]],
            "url": row["url"],
        }
        if (employment_type := get_stripped_value(row, "employment_type")) in (
            *TARGET_LABELS,
            "",
        ):
            basis = "held_out" if employment_type else "final"
            expected.append(
                {**record, "basis": basis, "target": TARGET_LABELS.get(employment_type)}
            )
    assert_same_rows(plain.select_columns(scored, list(expected[0])), expected)

    held_out_pairs = [
        (row["target"], row["prediction"])
        for row in scored
        if row["basis"] == "held_out"
    ]
    assert balanced_accuracy(*np.array(held_out_pairs).T) >= 0.68
    assert {"scores", "forest", "csv_quarantine"} <= set(Store(spark, tmp_path).names)
    assert model.model_features(spark, tmp_path).count() == len(held_out_pairs)


def test_exports_without_both_classes_are_not_scored(spark, empty_dir):
    assert model.exports_to_model(spark, empty_dir).isEmpty()


def test_confusion_matrix(spark, data_dir, held_out, trained):
    expected = [
        {
            "model": name,
            "target": actual,
            "prediction": predicted,
            "row_count": int(np.sum((target == actual) & (prediction == predicted))),
            "class_rows": int(np.sum(target == actual)),
        }
        for name, (target, prediction, _) in held_out.items()
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    assert_same_rows(model.confusion_matrix(spark, data_dir), expected)
    assert_same_rows(trained.read("confusion_matrix"), expected)


def test_classification_report(spark, data_dir, held_out, trained):
    target, prediction, _ = held_out["forest"]
    counts = np.array(
        [
            np.bincount(labels)
            for labels in (target, prediction, target[target == prediction])
        ]
    )
    support, predicted, correct = counts
    scores = np.array(
        [correct / predicted, correct / support, 2 * correct / (support + predicted)]
    )
    expected = {
        **{
            f"class_{label}": [*counts[:, label], *scores[:, label]] for label in (0, 1)
        },
        "macro_avg": [*counts.sum(axis=1), *scores.mean(axis=1)],
        "weighted_avg": [
            *counts.sum(axis=1),
            *np.average(scores, axis=1, weights=support),
        ],
        "accuracy": [*counts.sum(axis=1), *[np.mean(target == prediction)] * 3],
    }
    report_df = model.classification_report(spark, data_dir)
    assert {
        name: pytest.approx(metrics) for name, *metrics in report_df.collect()
    } == expected
    assert_same_rows(trained.read("classification_report"), report_df)


def test_training_scores(held_out, trained):
    expected = []
    for name, (target, prediction, fold) in held_out.items():
        fold_scores = [
            macro_f1(target[fold == n], prediction[fold == n]) for n in range(5)
        ]
        expected.append(
            {
                "model": name,
                "labelled_rows": len(target),
                "accuracy": float(np.mean(target == prediction)),
                "f1_macro": macro_f1(target, prediction),
                "fold_f1_mean": statistics.mean(fold_scores),
                "fold_f1_std": statistics.pstdev(fold_scores),
            }
        )
    assert_same_rows(trained.read("scores"), expected)
    assert all(row["f1_macro"] >= 0.65 for row in expected)


def test_feature_importances_match_saved_forest(spark, data_dir, trained):
    ranked = sorted(
        collect_rows(model.feature_importance(spark, data_dir)),
        key=lambda row: row["place"],
    )
    importances = [row["importance"] for row in ranked]
    assert len(importances) == 12 and importances == sorted(importances, reverse=True)
    assert 0.99 < sum(importances) <= 1 + 1e-9
    assert "skill_count" in [row["feature"] for row in ranked[:3]]
    assert [row["above_median"] for row in ranked] == [True] * 6 + [False] * 6

    saved_forest = forest.FinalForest.load(spark, trained.root)
    assert (saved_forest.model.getNumTrees, saved_forest.model.getMaxDepth()) == (
        200,
        3,
    )
    assert_same_rows(saved_forest.importances(), ranked)


def test_unlabelled_postings_are_scored_by_reloaded_forest(spark, data_dir, trained):
    feed = read_table_rows(data_dir, "posting_feed")
    category_by_id = {
        r["row_id"]: r["position_category"]
        for r in feed
        if not get_stripped_value(r, "employment_type")
    }
    scored = collect_rows(model.unlabelled_employment_predict(spark, data_dir))

    def mean_probability(category):
        return statistics.mean(
            row["probability"]
            for row in scored
            if category_by_id[row["row_id"]] == category
        )

    assert sorted(row["row_id"] for row in scored) == sorted(category_by_id)
    assert mean_probability("데이터사이언티스트") > mean_probability("기타")
    assert {
        (row["probability"] > 0.5, row["prediction"], row["class_name"])
        for row in scored
    } == {
        (False, 0, "비경력직(신입/인턴)"),
        (True, 1, "경력·계약직"),
    }
    assert_same_rows(
        model.unlabelled_employment_predict(spark, data_dir, model_dir=trained.root),
        scored,
    )


def test_single_class_feed_is_predicted_as_that_class(spark, tmp_path):
    feed = [{"row_id": n, "employment_type": "경력" if n else None} for n in range(20)]
    folder = write_tables(tmp_path, posting_feed=feed)
    assert model.logistic_baseline_fit(spark, folder).isEmpty()
    assert model.logistic_leave_one_out(spark, folder).isEmpty()
    assert {
        row.importance for row in model.feature_importance(spark, folder).collect()
    } == {0}
    for job in (
        model.logistic_cv_predictions,
        model.forest_cv_predictions,
        model.unlabelled_employment_predict,
    ):
        scored = job(spark, folder).collect()
        assert {(row.probability, row.prediction) for row in scored} == {(1, 1)}


def test_reports_on_empty_feed_are_all_zeros(spark, empty_dir, tmp_path):
    scores = model.employment_model_train(spark, empty_dir, tmp_path).collect()
    store = Store(spark, tmp_path)
    assert [(row.labelled_rows, row.f1_macro) for row in scores] == [(0, 0)] * 2
    assert [row.row_count for row in store.read("confusion_matrix").collect()] == [
        0
    ] * 8
    assert [row[1:] for row in store.read("classification_report").collect()] == [
        (0,) * 6
    ] * 5
