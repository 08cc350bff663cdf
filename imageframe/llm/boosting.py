"""Gradient-boosted trees with isotonic calibration, trained on an in-memory sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_N_TREES = 40
_DEPTH = 3
_N_BINS = 64
_LEARNING_RATE = 0.25
# L2 regularisation shrinks the values of leaves with few samples towards zero.
_L2 = 1.0


class Tree(NamedTuple):
    """A complete binary tree in heap order: rows above a node's threshold go to its right child."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = np.zeros(len(rows), np.intp)
        row_idx = np.arange(len(rows))
        for _ in range(_DEPTH):
            nodes = (
                2 * nodes
                + 1
                + (rows[row_idx, self.features[nodes]] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between quantiles of the distinct values, padded with infinity."""
    quantiles = np.unique(
        np.quantile(np.unique(values), np.linspace(0, 1, _N_BINS), method="nearest")
    )
    return np.append(
        (quantiles[:-1] + quantiles[1:]) / 2,
        np.full(_N_BINS + 1 - len(quantiles), np.inf),
    )


def _fit_tree(
    bins: np.ndarray, bin_edges: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> Tree:
    """Fit a tree as one Newton step on the loss, growing level-wise from histograms of ``bins``."""
    nodes, row_idx = np.zeros(len(gradients), np.intp), np.arange(len(gradients))
    features, thresholds = [], []
    for n_nodes in 2 ** np.arange(_DEPTH):
        histogram_idx = bins + nodes * _N_BINS
        left_grad, left_hess = (
            np.stack(
                [np.bincount(idx, weights, n_nodes * _N_BINS) for idx in histogram_idx]
            )
            .reshape(len(bins), n_nodes, _N_BINS)
            .cumsum(axis=2)
            for weights in (gradients, hessians)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gains = left_grad**2 / (left_hess + _L2) + right_grad**2 / (right_hess + _L2)
        best_splits = gains.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1)
        feature, last_left_bin = np.divmod(best_splits, _N_BINS)
        features.append(feature)
        thresholds.append(bin_edges[feature, last_left_bin])
        nodes = 2 * nodes + (bins[feature[nodes], row_idx] > last_left_bin[nodes])
    leaf_grad, leaf_hess = (
        np.bincount(nodes, weights, 2**_DEPTH) for weights in (gradients, hessians)
    )
    leaves = -_LEARNING_RATE * leaf_grad / (leaf_hess + _L2)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray) -> list[Tree]:
    """Fit trees whose predictions sum to the log-odds of label 1. Empty input gives no trees."""
    if not len(rows):
        return []
    bin_edges = np.stack([_compute_bin_edges(column) for column in rows.T])
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T, strict=True)]
    )
    trees, log_odds = [], np.zeros(len(rows))
    for _ in range(_N_TREES):
        probs = 1 / (1 + np.exp(-log_odds))
        trees.append(_fit_tree(bins, bin_edges, probs - labels, probs * (1 - probs)))
        log_odds += trees[-1].predict(rows)
    return trees


def _predict_log_odds(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    return sum((tree.predict(rows) for tree in trees), np.zeros(len(rows)))


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression (pool adjacent violators); return breakpoints and fitted values."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for score, total, count in zip(
        unique_scores, np.bincount(inverse, labels), counts, strict=True
    ):
        min_score = score
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            min_score, _, prev_total, prev_count = pools.pop()
            total = total + prev_total
            count = count + prev_count
        pools.append((min_score, score, total, count))
    pool_stats = np.array(pools)
    return pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)


class CalibratedTrees(NamedTuple):
    """One ensemble per fold, with a calibration curve from their mean log-odds to a probability."""

    ensembles: list[list[Tree]]
    log_odds: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> CalibratedTrees:
        """Fit an ensemble with each fold held out, then calibrate on the out-of-fold scores.

        Empty input gives a model that always predicts 0.
        """
        if not len(rows):
            return cls([[]], np.zeros(1), np.zeros(1))
        ensembles, oof_scores = [], np.zeros(len(rows))
        for fold in np.unique(folds):
            is_held_out = folds == fold
            ensembles.append(
                fit_boosted_trees(rows[~is_held_out], labels[~is_held_out])
            )
            oof_scores[is_held_out] = _predict_log_odds(
                ensembles[-1], rows[is_held_out]
            )
        return cls(ensembles, *fit_isotonic(oof_scores, labels))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        mean_log_odds = np.mean(
            [_predict_log_odds(trees, rows) for trees in self.ensembles], axis=0
        )
        return np.interp(mean_log_odds, self.log_odds, self.probabilities)
