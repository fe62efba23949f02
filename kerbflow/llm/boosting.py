"""Gradient-boosted trees for binary classification on small integer features, with calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

NUM_BINS = 32
_SHRINKAGE = 0.3
_RIDGE = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. A row goes right if its feature exceeds the node's threshold in ``cuts``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, trees: int = 50, depth: int = 5
    ) -> BoostedTrees:
        """Fit the model by Newton boosting on the logistic loss. Features must be integers in ``[0, NUM_BINS)``."""
        features, thresholds = np.zeros((2, trees, 2**depth - 1), np.intp)
        leaves = np.zeros((trees, 2**depth))
        margins = np.zeros(len(rows))
        feature_bins = rows + np.arange(rows.shape[1]) * NUM_BINS
        row_indices = np.arange(len(rows))
        for tree in range(trees):
            probs = _logistic(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            bin_weights = [
                np.repeat(values, rows.shape[1]) for values in (residuals, hessians)
            ]
            nodes = np.zeros(len(rows), np.intp)
            for width in 2 ** np.arange(depth):
                bins = (
                    feature_bins + nodes[:, None] * (rows.shape[1] * NUM_BINS)
                ).ravel()
                histograms = (
                    np.bincount(bins, values, width * rows.shape[1] * NUM_BINS)
                    for values in bin_weights
                )
                feature, threshold = _find_best_splits(
                    *(
                        hist.reshape(width, -1, NUM_BINS).cumsum(axis=2)
                        for hist in histograms
                    )
                )
                (
                    features[tree, width - 1 : 2 * width - 1],
                    thresholds[tree, width - 1 : 2 * width - 1],
                ) = (feature, threshold)
                nodes = 2 * nodes + (
                    rows[row_indices, feature[nodes]] > threshold[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
            )
            leaves[tree] = _SHRINKAGE * residual_sums / (hessian_sums + _RIDGE)
            margins += leaves[tree, nodes]
        return cls(features, thresholds, leaves)

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy of the model calibrated by Platt scaling on held-out rows."""
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        design = np.column_stack([self._margins(rows), np.ones(len(rows))])
        weights = np.zeros(2)
        for _ in range(25):
            probs = _logistic(design @ weights)
            hessian = design.T @ (design * (probs * (1 - probs))[:, None])
            weights += np.linalg.solve(
                hessian + 1e-6 * np.eye(2), design.T @ (targets - probs)
            )
        return replace(
            self,
            leaves=self.leaves * weights[0],
            intercept=self.intercept * weights[0] + weights[1],
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return _logistic(self._margins(rows))

    def _margins(self, rows: np.ndarray) -> np.ndarray:
        n_trees, n_internal_nodes = self.features.shape
        tree_ids = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            goes_right = (
                np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
                > self.cuts[tree_ids, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return self.intercept + self.leaves[tree_ids, nodes - n_internal_nodes].sum(
            axis=1
        )


def find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``min_precision``, or 1.0 if none does."""
    for threshold in np.linspace(0.5, 1, 100, endpoint=False):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= min_precision * len(selected_labels):
            return float(threshold)
    return 1.0


def _find_best_splits(
    residual_left: np.ndarray, hessian_left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain feature and threshold, given cumulative sums indexed by (node, feature, bin)."""
    residual_right, hessian_right = (
        left[..., -1:] - left for left in (residual_left, hessian_left)
    )
    gains = residual_left**2 / (hessian_left + _RIDGE) + residual_right**2 / (
        hessian_right + _RIDGE
    )
    return np.divmod(gains.reshape(len(gains), -1).argmax(axis=1), NUM_BINS)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
