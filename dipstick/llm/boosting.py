"""Gradient-boosted trees and isotonic calibration for samples of bounded size.

Each model is a few small arrays, so a task can extract features and score text in a single pass.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees of equal depth, stored one tree per array row.

    Node ``n`` has children ``2n + 1`` and ``2n + 2``.
    """

    bias: float
    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, using histogram-based splits. Labels must be 0 or 1."""
        bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), bias)
        rows = np.arange(len(labels))
        fitted_trees = []
        for _ in range(trees):
            probabilities = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes, splits = np.zeros(len(labels), np.int64), []
            for level in range(depth):
                column, split_bin = _find_best_splits(
                    bins, nodes, 1 << level, residuals, hessians
                )
                nodes = 2 * nodes + (bins[column[nodes], rows] > split_bin[nodes])
                splits.append((column, bin_edges[column, split_bin]))
            residual_sum, hessian_sum = (
                np.bincount(nodes, values, 1 << depth)
                for values in (residuals, hessians)
            )
            leaves = rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
            margins += leaves[nodes]
            fitted_trees.append((*map(np.concatenate, zip(*splits)), leaves))
        return cls(bias, *map(np.array, zip(*fitted_trees)))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each row."""
        margins = np.full(len(features), self.bias)
        rows = np.arange(len(features))
        for columns, thresholds, leaves in zip(
            self.columns, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(features), np.int64)
            for _ in range(len(columns).bit_length()):
                nodes = (
                    2 * nodes + 1 + (features[rows, columns[nodes]] > thresholds[nodes])
                )
            margins += leaves[nodes - len(columns)]
        return margins


@dataclass(frozen=True)
class Isotonic:
    """Non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit with the pool adjacent violators algorithm (PAVA). A model fitted on empty input always predicts 0."""
        values, inverse_indices, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        blocks = []
        for value, total, count in zip(
            values, np.bincount(inverse_indices, labels), counts
        ):
            lower_bound = value
            while blocks and blocks[-1][2] * count >= total * blocks[-1][3]:
                lower_bound, _, prev_total, prev_count = blocks.pop()
                total, count = total + prev_total, count + prev_count
            blocks.append((lower_bound, value, total, count))
        knots = {
            bound: total / count for *bounds, total, count in blocks for bound in bounds
        } or {0.0: 0.0}
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the midpoints between adjacent unique values, downsampled or padded to ``_BINS - 1`` edges."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.pad(midpoints, (0, _BINS - 1 - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and split bin with the highest gain for each of a level's ``width`` nodes."""
    hist_bins = bins + nodes * _BINS
    residual_sum, hessian_sum = (
        np.array([np.bincount(row, values, width * _BINS) for row in hist_bins])
        .reshape(-1, width, _BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION) + (
        residual_sum[..., -1:] - residual_sum
    ) ** 2 / (hessian_sum[..., -1:] - hessian_sum + _L2_REGULARIZATION)
    return np.divmod(
        gains[..., :-1].swapaxes(0, 1).reshape(width, -1).argmax(axis=1), _BINS - 1
    )
