"""A linear classifier trained with non-negative positive-unlabelled (PU) learning.

The risk on negatives is estimated as the risk on unlabelled examples minus the contribution of the
positives among them. The estimate is clamped at zero, since a negative value means the model is
overfitting the positives (Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        """Return the transpose of the matrix."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def risk_gradient(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk (sigmoid loss) with respect to the margins."""
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    scores = sigmoid(margins)
    sigmoid_grad = scores * (1 - scores)
    if negative_weights @ scores < 0:
        return -positive_weights * sigmoid_grad
    return (negative_weights - positive_weights) * sigmoid_grad


def fit(
    examples: SparseMatrix,
    is_positive: np.ndarray,
    prior: float,
    penalty: float = 0.02,
    steps: int = 200,
    step_size: float = 0.15,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk with full-batch Adam and return the weights and bias.

    ``prior`` is the fraction of positives among the unlabelled examples. Both positive and
    unlabelled examples must be present. Weights are constrained to be non-negative, so no feature
    can cancel the evidence for a positive. ``penalty`` is their L2 regularization strength per
    positive example.
    """
    examples_t = examples.transposed()
    l2_strength = penalty * prior / is_positive.sum()
    parameters, first_moment, second_moment = np.zeros((3, examples.shape[1] + 1))
    weights = parameters[1:]
    for step in range(1, steps + 1):
        margin_grad = risk_gradient(
            examples.times(weights) + parameters[0], is_positive, prior
        )
        gradient = np.append(
            margin_grad.sum(), examples_t.times(margin_grad) + l2_strength * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        parameters -= step_size * first_moment / (1 - 0.9**step) / denominator
        weights.clip(min=0, out=weights)
    return weights, float(parameters[0])
