"""Gradient-boosted trees for small dense feature matrices, with isotonic calibration."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_TREE_DEPTH = 3
_LEARNING_RATE = 0.25
_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order. A row goes right if its feature exceeds the threshold."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, samples: np.ndarray, labels: np.ndarray, n_trees: int) -> "Forest":
        """Fit by Newton boosting on the logistic loss, with histogram-based split finding."""
        edges = np.stack([_compute_bin_edges(column) for column in samples.T])
        bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)], axis=1
        )
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins, trees = np.full(len(labels), bias), []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-margins))
            features, split_bins, leaf_values, leaf_indices = _grow_tree(
                bins, labels - probs, probs * (1 - probs)
            )
            margins += leaf_values[leaf_indices]
            trees.append((features, edges[features, split_bins], leaf_values))
        return cls(bias, *map(np.stack, zip(*trees)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        trees = np.arange(len(self.leaves))
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(_TREE_DEPTH):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.bias + self.leaves[trees, nodes - (2**_TREE_DEPTH - 1)].sum(axis=1)


@dataclass(frozen=True)
class CalibratedForests:
    """One forest per fold, with an isotonic curve mapping their mean log-odds to a probability."""

    forests: list[Forest]
    knots: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        n_trees: int = 40,
    ) -> "CalibratedForests":
        """Fit one forest per fold, then fit the calibration curve on the out-of-fold log-odds."""
        if len(np.unique(labels)) < 2 or len(np.unique(folds)) < 2:
            return cls(
                [], np.zeros(1), np.array([labels.mean() if len(labels) else 0.0])
            )
        forests, oof_margins = [], np.empty(len(labels))
        for fold in np.unique(folds):
            forests.append(
                Forest.fit(samples[folds != fold], labels[folds != fold], n_trees)
            )
            oof_margins[folds == fold] = forests[-1].margins(samples[folds == fold])
        return cls(forests, *fit_isotonic_regression(oof_margins, labels))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(samples))
        for forest in self.forests:
            margins += forest.margins(samples) / len(self.forests)
        return np.interp(margins, self.knots, self.chances)


def fit_isotonic_regression(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their non-decreasing fit, using pool adjacent violators."""
    knots, knot_indices, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for total, count in zip(np.bincount(knot_indices, labels), counts):
        width = 1
        while pools and pools[-1][0] * count >= total * pools[-1][1]:
            total, count, width = np.add(pools.pop(), (total, count, width))
        pools.append((total, count, width))
    totals, counts, widths = np.array(pools).T
    return knots, np.repeat(totals / counts, widths.astype(np.intp))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at value midpoints. The last is infinite, making that split a no-op."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[
        np.linspace(0, len(midpoints) - 1, _NUM_BINS).round().astype(np.intp)
    ]


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> list[np.ndarray]:
    """Fit one tree and return its split features, split bins, leaf values and per-row leaf index."""
    (n_rows, n_features), features, split_bins = bins.shape, [], []
    nodes = np.zeros(n_rows, np.intp)
    for n_nodes in 2 ** np.arange(_TREE_DEPTH):
        hist_indices = (
            (nodes[:, None] * n_features + np.arange(n_features)) * _NUM_BINS + bins
        ).ravel()
        grad_sum, hess_sum = (
            np.bincount(
                hist_indices,
                np.repeat(weights, n_features),
                n_nodes * n_features * _NUM_BINS,
            )
            .reshape(n_nodes, n_features, _NUM_BINS)
            .cumsum(axis=2)
            for weights in (gradients, hessians)
        )
        left_score = grad_sum**2 / (hess_sum + _REGULARIZATION)
        right_score = (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + _REGULARIZATION
        )
        # Cast to float32 so gains that differ only by rounding error tie and argmax picks the first.
        gains = (left_score + right_score).astype(np.float32).reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
        nodes = 2 * nodes + (bins[np.arange(n_rows), feature[nodes]] > split_bin[nodes])
        features.append(feature)
        split_bins.append(split_bin)
    grad_sum, hess_sum = (
        np.bincount(nodes, weights, 2**_TREE_DEPTH) for weights in (gradients, hessians)
    )
    leaf_values = _LEARNING_RATE * grad_sum / (hess_sum + _REGULARIZATION)
    return [np.concatenate(features), np.concatenate(split_bins), leaf_values, nodes]
