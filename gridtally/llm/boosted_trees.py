"""Gradient-boosted decision trees for two classes, on binned features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS, DEPTH, TREES, RATE, LEAST = 32, 4, 60, 0.2, 10.0


@dataclass
class BoostedTrees:
    """Trees are complete: node i has the children 2i+1 and 2i+2, and its leaves follow the inner nodes."""

    edges: np.ndarray
    bias: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f) for e, f in zip(self.edges, features.T)], axis=1)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        bins, total = self.binned(features), np.full(len(features), self.bias)
        for tree in self.trees:
            total += _leaf_values(tree, bins)
        return total


def _leaf_values(tree: tuple[np.ndarray, np.ndarray, np.ndarray], bins: np.ndarray) -> np.ndarray:
    feature, limit, values = tree
    node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
    for _ in range(DEPTH):
        node = 2 * node + 1 + (bins[rows, feature[node]] > limit[node])
    return values[node - len(feature)]


def fit_trees(features: np.ndarray, truth: np.ndarray) -> BoostedTrees:
    """Fits on the logistic loss; each split is the best one over all features' histograms."""
    shares = np.linspace(0, 1, BINS + 1)[1:-1]
    share = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(np.quantile(features, shares, axis=0).T, float(np.log(share / (1 - share))))
    bins, total = model.binned(features), np.full(len(features), model.bias)
    inner = 2 ** DEPTH - 1
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = truth - chance, chance * (1 - chance)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, BINS)
        node = np.zeros(len(features), np.int64)
        for top in range(inner):
            rows = np.flatnonzero(node == top)
            best = 1e-6
            for f in range(features.shape[1] if len(rows) else 0):
                s = np.bincount(bins[rows, f], slope[rows], BINS).cumsum()
                c = np.bincount(bins[rows, f], curve[rows], BINS).cumsum()
                gain = s ** 2 / (c + 1) + (s[-1] - s) ** 2 / (c[-1] - c + 1) - s[-1] ** 2 / (c[-1] + 1)
                gain[np.minimum(c, c[-1] - c) * 4 < LEAST / len(features)] = 0
                if gain.max() > best:
                    best, feature[top], limit[top] = gain.max(), f, gain.argmax()
            node[rows] = 2 * top + 1 + (bins[rows, feature[top]] > limit[top])
        leaf = node - inner
        size = 2 ** DEPTH
        values = RATE * np.bincount(leaf, slope, size) / (np.bincount(leaf, curve, size) + 1)
        model.trees.append((feature, limit, values))
        total += values[leaf]
    return model
