"""The baseline: class-balanced logistic regression with a ridge penalty, on unscaled features.

The loss is a sum over rows, and most rows share their features and target with others. Fitting on
the distinct patterns, weighted by row count, gives the same model from far less data.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.ml import holdout, newton
from jobtide.ml.features import (
    FEATURES,
    balanced_weights,
    count_classes,
    count_patterns,
)
from jobtide.operators.frames import literal_table


def class_weights(class_counts: Counter) -> np.ndarray:
    """Return the balanced weights for classes 0 and 1."""
    weights = balanced_weights(class_counts)
    return np.array([weights[0], weights[1]])


def _fit_all(pattern_counts: DataFrame, weights: np.ndarray) -> np.ndarray:
    initial_guess = np.zeros((len(weights), len(newton.TERMS)))
    return newton.minimise(
        partial(newton.expand, pattern_counts, weights), initial_guess
    )


def fit(pattern_counts: DataFrame, class_counts: Counter) -> np.ndarray:
    """Fit on the output of ``count_patterns`` and return the coefficients, with the intercept last.

    Both classes must be present. The objective is the weighted sum of log losses plus half the
    sum of squared coefficients.
    """
    return _fit_all(pattern_counts, class_weights(class_counts).reshape(1, 1, 2))[0]


def fit_coefficients(examples: DataFrame) -> DataFrame:
    """Fit on all examples and return one row per coefficient, or no rows if a class is missing."""
    pattern_counts = count_patterns(examples)
    class_counts = count_classes(pattern_counts)
    coefficients = (
        fit(pattern_counts, class_counts).tolist() if len(class_counts) == 2 else []
    )
    rows = zip(newton.TERMS, coefficients)
    return literal_table(
        examples.sparkSession, rows, "feature string, coefficient double"
    )


def _build_scorer(coefficients: np.ndarray) -> holdout.Scorer:
    terms = zip([*FEATURES, "1"], coefficients.tolist())
    margin_sql = " + ".join(
        f"{feature} * {coefficient!r}D" for feature, coefficient in terms
    )
    return lambda df, column: df.withColumn(
        column, F.expr(f"1 / (1 + exp(-({margin_sql})))")
    )


def cross_validate(examples: DataFrame) -> DataFrame:
    """Return the baseline's out-of-fold prediction for each example, using five folds."""
    split = holdout.k_fold()
    pattern_counts = count_patterns(examples.withColumn("fold", split.fold()))
    counts_per_model = holdout.count_training_classes(pattern_counts, split)
    scorers = [
        holdout.constant_scorer(class_counts) for class_counts in counts_per_model
    ]
    weights = {
        fold: np.outer(np.arange(split.folds) != fold, class_weights(class_counts))
        for fold, class_counts in enumerate(counts_per_model)
        if len(class_counts) == 2
    }
    if weights:
        for fold, coefficients in zip(
            weights, _fit_all(pattern_counts, np.array(list(weights.values())))
        ):
            scorers[fold] = _build_scorer(coefficients)
    return holdout.predict_held_out(examples, split, scorers)
