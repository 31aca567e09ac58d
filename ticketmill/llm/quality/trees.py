"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from ticketmill.llm.common.parameters import load_parameters, save_parameters

_MAX_BINS = 256
_L2_PENALTY = 1.0
# A split on an unconstrained feature needs a clearly higher gain than one on a constrained
# feature; otherwise it is likely to be overfitting the sample.
_UNCONSTRAINED_FEATURE_DISCOUNT = 0.8


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored in flat node arrays for vectorized traversal across rows and trees.

    A row moves to ``children[node]``, or to ``children[node] + 1`` if its value for
    ``features[node]`` exceeds ``thresholds[node]``. A leaf points to itself and has an infinite
    threshold.
    """

    prior: float
    depth: int
    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a model written by :meth:`save`."""
        return cls(**load_parameters(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later batches are scored consistently."""
        save_parameters(spark, path, vars(self))

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        nodes = np.broadcast_to(self.roots, (len(feature_matrix), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(
                feature_matrix, self.features[nodes], axis=1
            )
            nodes = self.children[nodes] + (feature_values > self.thresholds[nodes])
        return _sigmoid(self.prior + self.values[nodes].sum(axis=1))


def fit_forest(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    n_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit boosted trees with logistic loss, taking one Newton step per tree.

    ``directions`` sets each feature's monotonic constraint on the predicted probability: 1 for
    non-decreasing and -1 for non-increasing. With no training rows, the model always predicts 0.5.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        feature_matrix, np.array(directions), max_depth, learning_rate
    )
    margins, roots = np.full(len(labels), prior), []
    for _ in range(n_trees):
        predictions = _sigmoid(margins)
        roots.append(len(builder.nodes))
        margins += builder.grow(labels - predictions, predictions * (1 - predictions))
    return Forest(
        prior, max_depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class _TreeBuilder:
    """Builds trees on binned features, storing ``nodes`` as (feature, threshold, child, value)."""

    def __init__(
        self,
        feature_matrix: np.ndarray,
        directions: np.ndarray,
        max_depth: int,
        learning_rate: float,
    ):
        self._directions = directions[:, None]
        self._depth = max_depth
        self._rate = learning_rate
        self._cuts = [_compute_bin_thresholds(column) for column in feature_matrix.T]
        self._bins = [
            np.searchsorted(thresholds, column)
            for thresholds, column in zip(self._cuts, feature_matrix.T)
        ]
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def grow(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Append one tree and return its leaf value for each row."""
        outputs = np.zeros(len(residuals))
        self.nodes.append(None)
        stack = [(len(self.nodes) - 1, np.arange(len(residuals)), 0, (-np.inf, np.inf))]
        while stack:
            node, row_indices, depth, bounds = stack.pop()
            node_stats = residuals[row_indices], hessians[row_indices]
            split = (
                self._best_split(row_indices, *node_stats, bounds)
                if depth < self._depth
                else None
            )
            if split is None:
                outputs[row_indices] = leaf_value = (
                    self._rate
                    * _compute_newton_step(*map(np.sum, node_stats), bounds)[0]
                )
                self.nodes[node] = (0, np.inf, node, leaf_value)
                continue

            # Bound both subtrees of a constrained split at the midpoint to preserve monotonicity.
            feature, split_bin, midpoint = split
            lower_range = (bounds[0], midpoint)
            upper_range = (midpoint, bounds[1])
            child_bounds = {
                0: (bounds, bounds),
                1: (lower_range, upper_range),
                -1: (upper_range, lower_range),
            }
            left_bounds, right_bounds = child_bounds[self._directions[feature, 0]]
            left_child = len(self.nodes)
            right_mask = self._bins[feature][row_indices] > split_bin
            self.nodes[node] = (
                feature,
                self._cuts[feature][split_bin],
                left_child,
                0.0,
            )
            self.nodes += [None, None]
            stack.append((left_child, row_indices[~right_mask], depth + 1, left_bounds))
            stack.append(
                (left_child + 1, row_indices[right_mask], depth + 1, right_bounds)
            )
        return outputs

    def _best_split(
        self,
        row_indices: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple,
    ) -> tuple[int, int, float] | None:
        """Return the feature, bin and mean child value of the highest-gain valid split, if any."""
        bins = [column[row_indices] for column in self._bins]
        histograms = [
            [np.bincount(b, v, _MAX_BINS) for b in bins] for v in (residuals, hessians)
        ]
        left_sums = np.cumsum(histograms, axis=2)
        totals = left_sums[:, :, -1:]
        left_values, left_gain = _compute_newton_step(*left_sums, bounds)
        right_values, right_gain = _compute_newton_step(*(totals - left_sums), bounds)
        gains = left_gain + right_gain - _compute_newton_step(*totals, bounds)[1]
        gains[self._directions * (right_values - left_values) < 0] = 0
        gains *= np.where(self._directions, 1, _UNCONSTRAINED_FEATURE_DISCOUNT)
        feature, split_bin = np.unravel_index(np.argmax(gains), gains.shape)
        if gains[feature, split_bin] < 1e-6:
            return None
        return (
            feature,
            split_bin,
            (left_values[feature, split_bin] + right_values[feature, split_bin]) / 2,
        )


def _compute_newton_step(
    residual_sum: np.ndarray, hessian_sum: np.ndarray, bounds: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
    leaf_value = np.clip(residual_sum / (hessian_sum + _L2_PENALTY), *bounds)
    return (
        leaf_value,
        residual_sum * leaf_value - (hessian_sum + _L2_PENALTY) * leaf_value**2 / 2,
    )


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return fewer than ``_MAX_BINS`` thresholds, midway between the distinct quantiles."""
    if not len(column):
        return column
    quantiles = np.unique(
        np.quantile(column, np.linspace(0, 1, _MAX_BINS), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2
