"""Batched Newton solver for fitting many ridge logistic regressions on the same data.

With fifteen coefficients the Hessians are tiny, so one pass over the data computes a step for every
model, and about eight steps reach the minimum regardless of feature scale. First-order methods need
one pass per step per model, and an outlier makes them stop far from the minimum.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.ml.features import FEATURES
from jobtide.operators.workers import ship_library

log = logging.getLogger(__name__)

TERMS = [*FEATURES, "intercept"]
PENALTY = np.diag([1.0] * len(FEATURES) + [0.0])
MAX_ITERATIONS = 500

# The ridge penalty alone bounds the optimality gap by half the squared gradient norm.
_TOLERANCE = 1e-9
_ROUNDING = 1e-13
_ROWS_PER_PASS = 2_000


class TaylorExpansion(NamedTuple):
    """Each model's objective value, gradient and Hessian at the given coefficients."""

    value: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that is numerically stable in both tails."""
    return np.exp(-np.logaddexp(0, -margins))


def build_design_matrix(patterns: pd.DataFrame) -> np.ndarray:
    """Return the feature matrix with a column of ones appended for the intercept."""
    return np.column_stack([patterns[FEATURES].to_numpy(float), np.ones(len(patterns))])


def log_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the log loss and its first and second derivatives at each margin."""
    sign = 1 - 2 * targets
    error_prob = sigmoid(sign * margins)
    return (
        np.logaddexp(0, sign * margins),
        sign * error_prob,
        error_prob * (1 - error_prob),
    )


def expand(
    weighted: DataFrame,
    weights: np.ndarray,
    terms: np.ndarray,
    without: pd.DataFrame | None = None,
) -> TaylorExpansion:
    """Evaluate each model's objective and derivatives at its row of ``terms`` in a single pass.

    ``weighted`` is the output of ``features.count_patterns``. Each pattern counts ``rows`` times
    and has weight ``weights[n, fold, target]`` in model ``n``. A missing ``fold`` column defaults
    to 0. ``without`` gives one pattern per model from which a single row is held out.
    """
    num_terms = len(TERMS)

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(terms), 1 + num_terms + num_terms**2))
        for batch in batches:
            for _, chunk in batch.groupby(np.arange(len(batch)) // _ROWS_PER_PASS):
                x, targets = build_design_matrix(chunk), chunk["target"].to_numpy()
                row_counts = chunk["rows"].to_numpy()
                if without is not None:
                    matches = (
                        without.to_numpy()[:, None] == chunk[without.columns].to_numpy()
                    )
                    row_counts = row_counts - matches.all(axis=2)
                sample_weights = weights[:, chunk.get("fold", 0), targets] * row_counts
                loss, slope, curvature = (
                    sample_weights * part for part in log_loss(terms @ x.T, targets)
                )
                outer_products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
                sums += np.column_stack(
                    [loss.sum(axis=1), slope @ x, curvature @ outer_products]
                )
        yield pd.DataFrame({"cell": np.arange(sums.size), "value": sums.ravel()})

    ship_library(weighted.sparkSession)
    partial_sums = weighted.mapInPandas(compute_partial_sums, "cell long, value double")
    cell_totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    sums = cell_totals["value"].to_numpy().reshape(len(terms), -1)
    return TaylorExpansion(
        sums[:, 0] + (terms @ PENALTY * terms).sum(axis=1) / 2,
        sums[:, 1 : 1 + num_terms] + terms @ PENALTY,
        sums[:, 1 + num_terms :].reshape(-1, num_terms, num_terms) + PENALTY,
    )


def minimise(
    objective: Callable[[np.ndarray], TaylorExpansion], initial_guess: np.ndarray
) -> np.ndarray:
    """Run Newton's method with step halving from each row of ``initial_guess`` to convergence."""
    coefficients = initial_guess.copy()
    steps = np.zeros_like(initial_guess)
    best_loss = np.full(len(initial_guess), np.inf)
    is_active = np.ones(len(initial_guess), dtype=bool)
    for _ in range(MAX_ITERATIONS):
        loss, gradient, hessian = objective(coefficients - steps)
        accepted = is_active & (loss <= best_loss * (1 + _ROUNDING))
        coefficients[accepted] -= steps[accepted]
        best_loss[accepted] = loss[accepted]
        is_active &= ~accepted | ((gradient**2).sum(axis=1) > _TOLERANCE * loss)
        if not is_active.any():
            return coefficients
        steps /= 2
        steps[accepted] = np.linalg.solve(
            hessian[accepted], gradient[accepted, :, None]
        )[:, :, 0]
    log.warning(
        "%d logistic fits didn't converge in %d steps", is_active.sum(), MAX_ITERATIONS
    )
    return coefficients
