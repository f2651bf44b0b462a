"""Gradient-boosted binary trees for two classes, over at most 16 bins a feature."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 16


@dataclass
class BoostedTrees:
    """Complete trees: split feature and limit of each inner node, and a value for each leaf."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows = np.arange(len(x))
        total = np.full(len(x), self.start)
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves):
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                at = 2 * at + 1 + (x[rows, feature[at]] > limit[at])
            total += leaf[at - len(feature)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 4, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Fit trees to labels 0 and 1 by Newton steps on the logistic loss."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    flat = binned + np.arange(x.shape[1]) * BINS
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    score = np.full(len(y), np.log(share / (1 - share)))
    out = BoostedTrees(float(score[0]), *(np.zeros((trees, n), t) for n, t in
                                          ((2 ** depth - 1, np.int64), (2 ** depth - 1, float), (2 ** depth, float))))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        at = np.zeros(len(y), dtype=np.int64)
        for node in range(2 ** depth - 1):
            own = np.flatnonzero(at == node)
            out.limits[t, node] = np.inf  # without a useful split all rows go left
            if len(own):
                sums = [np.bincount(flat[own].ravel(), np.repeat(w[own], x.shape[1]), x.shape[1] * BINS)
                        .reshape(-1, BINS).cumsum(axis=1) for w in (slope, bend)]
                g, h = sums[0][0, -1], sums[1][0, -1]
                gain = sums[0] ** 2 / (sums[1] + ridge) + (g - sums[0]) ** 2 / (h - sums[1] + ridge) - g * g / (h + ridge)
                feature, cut = divmod(int(gain.argmax()), BINS)
                if gain[feature, cut] > 1e-6 and cut < len(edges[feature]):
                    out.features[t, node], out.limits[t, node] = feature, edges[feature][cut]
            at[own] = 2 * node + 1 + (x[own, out.features[t, node]] > out.limits[t, node])
        leaf = at - (2 ** depth - 1)
        g, h = (np.bincount(leaf, w, 2 ** depth) for w in (slope, bend))
        out.leaves[t] = rate * g / (h + ridge)
        score += out.leaves[t][leaf]
    return out
