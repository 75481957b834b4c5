"""Training, evaluation and inference for the employment type models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.load import deliveries, feeds
from jobtide.ml import features, forest, leave_one_out, logistic, metrics
from jobtide.operators.parallel import run_concurrently
from jobtide.sources.store import Draft, Store
from jobtide.sources.tables import read_table

log = logging.getLogger(__name__)

Evaluation = Callable[[DataFrame], DataFrame]

_CROSS_VALIDATIONS = {
    "logistic": logistic.cross_validate,
    "forest": forest.cross_validate,
}
_LEAVE_ONE_OUT = {
    "logistic": leave_one_out.logistic_predictions,
    "forest": forest.leave_one_out,
}


def _load_training_set(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return features.build_training_set(read_table(spark, data_dir, "posting_feed"))


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_training_set(spark, data_dir)[0]


def _evaluate_models(
    examples: DataFrame, models: Mapping[str, Evaluation]
) -> dict[str, DataFrame]:
    """Evaluate the models concurrently and return their outcome counts by model name."""

    def evaluate(predict: Evaluation) -> DataFrame:
        return metrics.count_outcomes(predict(examples))

    tasks = [partial(evaluate, predict) for predict in models.values()]
    return dict(zip(models, run_concurrently(examples.sparkSession, tasks)))


def _publish_held_out(predictions: DataFrame, output_dir: str | None) -> DataFrame:
    """Publish leave-one-out predictions, scores, confusion matrix and classification report."""
    draft = Store(predictions.sparkSession, output_dir).draft()
    saved_predictions = draft.write("held_out_predictions", predictions)
    outcome_counts = metrics.count_outcomes(saved_predictions)
    draft.write_all(
        {
            "scores": metrics.leave_one_out_scores(outcome_counts),
            "confusion_matrix": metrics.confusion(outcome_counts),
            "classification_report": metrics.class_report(outcome_counts),
        }
    )
    scores = draft.commit().read("scores").first()
    log.info(
        "leave-one-out accuracy %.3f (±%.3f)", scores.accuracy, scores.accuracy_std
    )
    return saved_predictions


def model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the target and fourteen features per labelled posting, and publish ``encodings``."""
    examples, encodings = _load_training_set(spark, data_dir)
    Store(spark, output_dir).publish({"encodings": encodings})
    return examples


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and balanced class weights for labelled postings."""
    return features.compute_class_balance(read_table(spark, data_dir, "posting_feed"))


def logistic_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline on all labelled postings and return its coefficients."""
    return logistic.fit_coefficients(_load_examples(spark, data_dir))


def logistic_cv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic baseline's out-of-fold prediction for each labelled posting."""
    return logistic.cross_validate(_load_examples(spark, data_dir))


def forest_cv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's out-of-fold prediction for each labelled posting."""
    return forest.cross_validate(_load_examples(spark, data_dir))


def logistic_leave_one_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the logistic baseline's leave-one-out predictions and publish them with ``scores``."""
    predictions = leave_one_out.logistic_predictions(_load_examples(spark, data_dir))
    return _publish_held_out(predictions, output_dir)


def forest_leave_one_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each labelled posting with 100 trees trained without it, and publish ``scores``."""
    return _publish_held_out(
        forest.leave_one_out(_load_examples(spark, data_dir)), output_dir
    )


def leave_one_out_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models on leave-one-out accuracy, its standard deviation and pooled macro F1."""
    outcome_counts = _evaluate_models(_load_examples(spark, data_dir), _LEAVE_ONE_OUT)
    return metrics.score_per_model(metrics.leave_one_out_scores, outcome_counts)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated confusion matrix for both models."""
    outcome_counts = _evaluate_models(
        _load_examples(spark, data_dir), _CROSS_VALIDATIONS
    )
    return metrics.score_per_model(metrics.confusion, outcome_counts)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the forest's cross-validated per-class precision/recall/F1, averages and accuracy."""
    return metrics.class_report(
        metrics.count_outcomes(forest_cv_predictions(spark, data_dir))
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final forest and return its most important features."""
    return forest.FinalForest.fit(*_load_training_set(spark, data_dir)).importances()


def _train_and_publish(draft: Draft, feed: DataFrame) -> Store:
    examples, encodings = features.build_training_set(feed)

    def write_forest_predictions(df: DataFrame) -> DataFrame:
        return draft.write("held_out_predictions", forest.cross_validate(df))

    outcome_counts, final_forest = run_concurrently(
        feed.sparkSession,
        [
            lambda: _evaluate_models(
                examples, _CROSS_VALIDATIONS | {"forest": write_forest_predictions}
            ),
            lambda: forest.FinalForest.fit(examples, encodings),
        ],
    )
    draft.write_all(
        {
            "class_counts": features.build_class_table(
                feed.sparkSession, final_forest.class_rows
            ),
            "scores": metrics.score_per_model(
                metrics.cross_validation_scores, outcome_counts
            ),
            "confusion_matrix": metrics.score_per_model(
                metrics.confusion, outcome_counts
            ),
            "classification_report": metrics.class_report(outcome_counts["forest"]),
            "feature_importance": final_forest.importances(),
        }
    )
    return final_forest.publish(draft)


def employment_model_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare baseline and forest on the same five folds, then fit and save the final forest.

    Publishes ``forest`` with its ``encodings``, and the tables ``class_counts``, ``scores``,
    ``held_out_predictions``, ``confusion_matrix``, ``classification_report`` and
    ``feature_importance``.
    """
    feed = read_table(spark, data_dir, "posting_feed")
    return _train_and_publish(Store(spark, output_dir).draft(), feed).read("scores")


def exports_to_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unpack: bool = True,
) -> DataFrame:
    """Train and evaluate the models directly from CSV exports, and score every record.

    Publishes all outputs of ``export_csv_ingest`` and ``employment_model_train``, then
    ``scored_records``: out-of-fold forest predictions for labelled records, and predictions from
    the saved final forest for unlabelled ones. It is empty unless the exports contain both classes.
    """
    draft = Store(spark, output_dir).draft()
    feed = deliveries.ingest(draft, deliveries.open_exports(draft, data_dir, unpack))
    store = _train_and_publish(draft, feed)

    final_forest = forest.FinalForest.load(spark, store.root)
    held_out_predictions = store.read("held_out_predictions").withColumn(
        "basis", F.lit("held_out")
    )
    final_predictions = final_forest.predict(
        features.get_unlabelled_rows(feed)
    ).withColumn("basis", F.lit("final"))
    scored_records = (
        feeds.with_row_number_in_run(feed, "record_no")
        .withColumnRenamed("run_id", "file_id")
        .join(
            held_out_predictions.unionByName(
                final_predictions, allowMissingColumns=True
            ),
            "row_id",
        )
        .filter(F.lit(final_forest.model is not None))
        .select(
            "file_id",
            "record_no",
            "url",
            "basis",
            "target",
            "probability",
            "prediction",
        )
    )
    return store.publish({"scored_records": scored_records}).read("scored_records")


def unlabelled_employment_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict which postings without an employment type are entry-level.

    Scores with the forest saved in ``model_dir``, or trains and saves one first. The predictions
    are published as ``predicted_employment`` and never merged into the source employment types.
    """
    feed = read_table(spark, data_dir, "posting_feed")
    store = Store(spark, output_dir)
    if model_dir is None:
        model_dir = (
            forest.FinalForest.fit(*features.build_training_set(feed))
            .publish(store.draft())
            .root
        )
    predictions = forest.FinalForest.load(spark, model_dir).predict(
        features.get_unlabelled_rows(feed)
    )
    return store.publish({"predicted_employment": predictions}).read(
        "predicted_employment"
    )
