"""Evaluation metrics for held-out predictions, all derived from one table of outcome counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.ml.holdout import FOLDS
from jobtide.operators.frames import union_all
from jobtide.sources.scratch import materialize

CLASSES = (0, 1)
_COUNT_COLUMNS = ("support", "predicted", "correct")
_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def count_outcomes(predictions: DataFrame) -> DataFrame:
    """Count ``rows`` by fold, target and prediction. All metrics below use these counts."""
    keys = [
        name for name in ("fold", "target", "prediction") if name in predictions.columns
    ]
    return materialize(predictions.groupBy(*keys).agg(F.count("*").alias("rows")))


def _count_where(condition: str) -> Column:
    return F.expr(f"coalesce(sum(rows) FILTER (WHERE {condition}), 0)")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _class_metrics(label: int) -> dict[str, Column]:
    support = _count_where(f"target = {label}")
    predicted = _count_where(f"prediction = {label}")
    true_positives = _count_where(f"target = {label} AND prediction = {label}")
    return {
        "support": support,
        "predicted": predicted,
        "correct": true_positives,
        "precision_score": _safe_divide(true_positives, predicted),
        "recall_score": _safe_divide(true_positives, support),
        "f1_score": _safe_divide(2 * true_positives, support + predicted),
    }


def _accuracy() -> Column:
    return _safe_divide(_count_where("target = prediction"), _count_where("true"))


def _macro_f1() -> Column:
    return sum(_class_metrics(label)["f1_score"] for label in CLASSES) / len(CLASSES)


def _aggregate_to_rows(
    counted: DataFrame, row_specs: list[dict[str, Column]]
) -> DataFrame:
    """Return one row per dict of aggregate expressions, even if the input is empty."""
    structs = (
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in row_specs
    )
    return counted.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))


def score_per_model(
    metric_fn: Callable[[DataFrame], DataFrame],
    outcomes_by_model: Mapping[str, DataFrame],
) -> DataFrame:
    """Apply ``metric_fn`` to each model's outcomes and union the results, tagged by ``model``."""
    return union_all(
        metric_fn(counted).select(F.lit(name).alias("model"), "*")
        for name, counted in outcomes_by_model.items()
    )


def confusion(counted: DataFrame) -> DataFrame:
    """Return the four confusion matrix cells, each with the row count of its true class."""
    cells = [
        {
            "target": F.lit(target),
            "prediction": F.lit(prediction),
            "row_count": _count_where(
                f"target = {target} AND prediction = {prediction}"
            ),
            "class_rows": _count_where(f"target = {target}"),
        }
        for target, prediction in product(CLASSES, CLASSES)
    ]
    return _aggregate_to_rows(counted, cells)


def class_report(counted: DataFrame) -> DataFrame:
    """Report per-class precision, recall and F1, their macro and weighted means, and accuracy."""
    per_class = [_class_metrics(label) for label in CLASSES]
    totals = {
        name: sum(metrics[name] for metrics in per_class) for name in _COUNT_COLUMNS
    }
    macro_avg = {
        name: sum(metrics[name] for metrics in per_class) / len(per_class)
        for name in _SCORE_COLUMNS
    }
    weighted_avg = {
        name: _safe_divide(
            sum(metrics[name] * metrics["support"] for metrics in per_class),
            totals["support"],
        )
        for name in _SCORE_COLUMNS
    }
    report = {
        **{f"class_{label}": metrics for label, metrics in zip(CLASSES, per_class)},
        "macro_avg": totals | macro_avg,
        "weighted_avg": totals | weighted_avg,
        "accuracy": totals | dict.fromkeys(_SCORE_COLUMNS, _accuracy()),
    }
    return _aggregate_to_rows(
        counted,
        [{"line_name": F.lit(name), **metrics} for name, metrics in report.items()],
    )


def cross_validation_scores(counted: DataFrame) -> DataFrame:
    """Compute pooled accuracy and macro F1, plus the mean and standard deviation of per-fold F1."""
    all_folds = counted.sparkSession.range(FOLDS).toDF("fold")
    per_fold = (
        counted.unionByName(all_folds, allowMissingColumns=True)
        .groupBy("fold")
        .agg(_macro_f1().alias("f1"))
    )
    return counted.agg(
        _count_where("true").alias("labelled_rows"),
        _accuracy().alias("accuracy"),
        _macro_f1().alias("f1_macro"),
    ).withColumns(
        {
            "fold_f1_mean": per_fold.agg(F.avg("f1")).scalar(),
            "fold_f1_std": per_fold.agg(F.stddev_pop("f1")).scalar(),
        }
    )


def leave_one_out_scores(counted: DataFrame) -> DataFrame:
    """Compute accuracy, its population standard deviation over rows, and pooled macro F1.

    A single-row fold has an F1 of 1 or 0, so the mean F1 of leave-one-out folds equals the
    accuracy. Only ``f1_macro`` shows how well the minority class is predicted.
    """
    accuracy = _accuracy()
    return counted.agg(
        _count_where("true").alias("labelled_rows"),
        accuracy.alias("accuracy"),
        F.sqrt(accuracy * (1 - accuracy)).alias("accuracy_std"),
        _macro_f1().alias("f1_macro"),
    )
