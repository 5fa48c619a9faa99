"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from wireloom.llm.arrays import sigmoid

_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True, eq=False)
class Forest:
    """Complete binary trees, one per array row. The children of node n are 2n + 1 and 2n + 2.

    A sample goes right if its value of ``features[tree, node]`` exceeds ``thresholds[tree, node]``.
    A node that does not split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, params: BoostingParams
    ) -> "Forest":
        """Fit the trees by minimizing logistic loss. With no samples, every prediction is 0.5."""
        edges = np.array([_bin_edges(column) for column in samples.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, trees = np.full(len(labels), prior), []
        for _ in range(params.trees):
            probabilities = sigmoid(margins)
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            features, split_bins, leaf_indices = _grow_tree(
                bins, residuals, hessians, params
            )
            residual_sums = np.bincount(leaf_indices, residuals, len(split_bins) + 1)
            hessian_sums = np.bincount(leaf_indices, hessians, len(split_bins) + 1)
            leaf_values = (
                params.learning_rate * residual_sums / (hessian_sums + params.ridge)
            )
            margins += leaf_values[leaf_indices]
            trees.append((features, edges[features, split_bins], leaf_values))
        return cls(prior, *map(np.array, zip(*trees, strict=True)))

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, traversing all trees for all rows level by level."""
        n_trees, n_nodes = self.features.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_nodes.bit_length()):
            goes_right = (
                samples[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return sigmoid(self.prior + self.leaves[trees, nodes - n_nodes].sum(axis=1))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of roughly equal-frequency bins, midway between quantiles."""
    sorted_values = np.sort(column)
    edges = np.full(_BINS, np.inf)
    quantiles = np.unique(
        sorted_values[
            np.linspace(0, len(column) - 1, min(_BINS, len(column)), dtype=int)
        ]
    )
    midpoints = (quantiles[:-1] + quantiles[1:]) / 2
    edges[: len(midpoints)] = midpoints
    return edges


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split feature and last left-side bin, and each row's leaf index."""
    rows = np.arange(len(residuals))
    nodes = np.zeros(len(residuals), np.int64)
    levels = []
    for level in range(params.depth):
        n_nodes = 2**level
        flat_idx = (np.arange(len(bins))[:, None] + nodes * len(bins)) * _BINS + bins
        histograms = [
            np.bincount(
                flat_idx.ravel(),
                np.tile(weights, len(bins)),
                n_nodes * len(bins) * _BINS,
            )
            for weights in (residuals, hessians, np.ones(len(rows)))
        ]
        left = np.reshape(histograms, (3, n_nodes, len(bins), _BINS)).cumsum(axis=-1)
        parent = left[..., -1:]
        gains = sum(
            sign * residual_sum**2 / (hessian_sum + params.ridge)
            for sign, (residual_sum, hessian_sum, _) in (
                (1, left),
                (1, parent - left),
                (-1, parent),
            )
        )
        is_valid_split = (
            np.minimum(left[2], parent[2] - left[2]) >= params.min_leaf_rows
        )
        gains = np.where(is_valid_split, gains, 0).reshape(n_nodes, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), _BINS)
        split_bins[gains.max(axis=1) < 1e-9] = _BINS - 1
        nodes = 2 * nodes + (bins[features[nodes], rows] > split_bins[nodes])
        levels.append((features, split_bins))
    return *np.concatenate(levels, axis=1), nodes
