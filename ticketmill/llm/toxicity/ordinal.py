"""Cumulative-link regression (McCullagh, 1980): P(grade > k) = logistic(x . weights - threshold k).

All grades share one weight per feature and differ only in their thresholds, which are increasing.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``size`` rows, in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.size)


class OrdinalModel(NamedTuple):
    """A fitted ordinal regression model with ``len(thresholds) + 1`` levels."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedances(self, matrix: SparseMatrix) -> np.ndarray:
        """Return P(level > k) for each row and each level k except the last."""
        return 0.5 + 0.5 * np.tanh(
            (matrix.times(self.weights)[:, None] - self.thresholds) / 2
        )


def fit_ordinal(
    matrix: SparseMatrix,
    levels: np.ndarray,
    features: int,
    l2_penalty: float = 1.0,
    num_steps: int = 400,
) -> OrdinalModel:
    """Fit an ordinal model by maximizing the log likelihood with Adam and L2-regularized weights.

    Levels are zero-based, and each must occur at least once. The thresholds are parameterized as
    the first threshold and the log gaps, which keeps them ordered.
    """
    cumulative_counts = np.cumsum(np.bincount(levels))[:-1]
    if not len(cumulative_counts):
        return OrdinalModel(np.zeros(features), np.zeros(0))
    thresholds = np.log(cumulative_counts / (len(levels) - cumulative_counts))
    parameters = np.concatenate(
        [np.zeros(features), thresholds[:1], np.log(np.diff(thresholds))]
    )

    def unpack_parameters() -> OrdinalModel:
        weights, first_threshold, log_gaps = np.split(
            parameters, [features, features + 1]
        )
        return OrdinalModel(
            weights, np.cumsum(np.append(first_threshold, np.exp(log_gaps)))
        )

    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, num_steps + 1):
        gradient = _compute_gradient(unpack_parameters(), matrix, levels, l2_penalty)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters += 0.1 * (1 - step / num_steps) * direction
    return unpack_parameters()


def _compute_gradient(
    model: OrdinalModel, matrix: SparseMatrix, levels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the penalized log-likelihood gradient w.r.t. weights, first threshold and log gaps."""
    num_thresholds = len(model.thresholds)
    p_at_least = np.pad(
        model.exceedances(matrix), ((0, 0), (1, 1)), constant_values=(1, 0)
    )
    p_ge, p_gt = (
        p_at_least[np.arange(matrix.size), levels + shift] for shift in (0, 1)
    )
    score_grad = 1 - p_ge - p_gt
    entry_grad = matrix.values * score_grad[matrix.rows]
    weight_grad = (
        np.bincount(matrix.columns, entry_grad, len(model.weights))
        - l2_penalty * model.weights
    )

    # A level's probability is p_ge * (1 - p_gt) * (1 - exp(-gap between its two thresholds)).
    threshold_grad = (
        np.bincount(levels, p_gt)[:num_thresholds] - np.bincount(levels, 1 - p_ge)[1:]
    )
    grad_suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
    gaps = np.diff(model.thresholds)
    gap_grad = grad_suffix_sums[1:] + np.bincount(levels)[1:num_thresholds] / np.expm1(
        gaps
    )
    return np.concatenate([weight_grad, grad_suffix_sums[:1], gap_grad * gaps])
