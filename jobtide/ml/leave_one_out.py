"""Leave-one-out predictions for the logistic baseline, warm-started from the full fit.

Removing one row barely changes the optimum, and the first Newton step has a closed form (Pregibon
1981; Rad and Maleki 2020). Patterns with a small first step are treated as converged; the rest
need further iterations. Step size grows with a row's leverage, and leverages sum to at most
fifteen, so at most a few hundred patterns need refitting regardless of the row count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.ml import logistic, newton
from jobtide.ml.features import FEATURES, count_classes, count_patterns
from jobtide.ml.holdout import with_prediction
from jobtide.operators.frames import literal_table, union_all
from jobtide.operators.joins import lookup_join
from jobtide.sources.scratch import materialize

# The error is roughly the step size squared, so this keeps probability errors well below 0.001.
_CONVERGED_STEP = 0.05
_FITS_PER_PASS = 500

_PATTERN_COLUMNS = ["target", *FEATURES]
_SCORED_SCHEMA = ", ".join(
    [*(f"{name} int" for name in _PATTERN_COLUMNS), "probability double"]
)


def _predict_one_step(
    pattern_counts: DataFrame, optimum: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Score each pattern after one Newton step, removing its row by a rank-one Hessian update."""
    _, gradients, hessians = newton.expand(
        pattern_counts, weights, np.array([optimum, optimum])
    )
    inverse_hessians = np.linalg.inv(hessians)

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for target, group in batch.groupby("target"):
                x = newton.build_design_matrix(group)
                margin = x @ optimum
                x_inv_hessian = x @ inverse_hessians[target]
                _, slope, curvature = newton.log_loss(margin, target)
                quadratic_form = weights[target, 0, target] * (x_inv_hessian * x).sum(
                    axis=1
                )
                one_minus_leverage = np.maximum(1 - quadratic_form * curvature, 1e-12)
                step = (
                    quadratic_form * slope - x_inv_hessian @ gradients[target]
                ) / one_minus_leverage
                yield group[_PATTERN_COLUMNS].assign(
                    probability=newton.sigmoid(margin + step),
                    converged=abs(step) <= _CONVERGED_STEP,
                )

    return materialize(
        pattern_counts.mapInPandas(
            score_batches, f"{_SCORED_SCHEMA}, converged boolean"
        )
    )


def _predict_exact(
    held_out: pd.DataFrame,
    pattern_counts: DataFrame,
    optimum: np.ndarray,
    weights: np.ndarray,
) -> DataFrame:
    """Score each ``held_out`` pattern by refitting to convergence with one of its rows removed."""
    objective = partial(
        newton.expand, pattern_counts, weights[held_out["target"]], without=held_out
    )
    coefficients = newton.minimise(objective, np.tile(optimum, (len(held_out), 1)))
    margins = (newton.build_design_matrix(held_out) * coefficients).sum(axis=1)
    scored = held_out.assign(probability=newton.sigmoid(margins))
    return literal_table(
        pattern_counts.sparkSession, scored.itertuples(index=False), _SCORED_SCHEMA
    )


def logistic_predictions(examples: DataFrame) -> DataFrame:
    """Return the logistic baseline's leave-one-out prediction for each example.

    The result is empty if a class has fewer than two rows, as holding one out would remove it.
    """
    pattern_counts = count_patterns(examples)
    class_counts = count_classes(pattern_counts)
    if min(class_counts[0], class_counts[1]) < 2:
        scored = examples.limit(0).withColumn("probability", F.lit(0.0))
        return with_prediction(scored.select("row_id", "target", "probability"))

    optimum = logistic.fit(pattern_counts, class_counts)
    # Class weights after holding out one row of class 0 or class 1, respectively.
    weights = np.array(
        [
            [logistic.class_weights(class_counts - Counter([target]))]
            for target in (0, 1)
        ]
    )
    one_step_scores = _predict_one_step(pattern_counts, optimum, weights)
    results = [one_step_scores.where("converged").drop("converged")]
    unconverged = (
        one_step_scores.where("NOT converged")
        .select(*_PATTERN_COLUMNS)
        .toLocalIterator()
    )
    while batch := list(islice(unconverged, _FITS_PER_PASS)):
        held_out = pd.DataFrame(batch, columns=_PATTERN_COLUMNS)
        results.append(_predict_exact(held_out, pattern_counts, optimum, weights))
    scored = lookup_join(examples, union_all(results), _PATTERN_COLUMNS, "row_id")
    return with_prediction(scored.select("row_id", "target", "probability"))
