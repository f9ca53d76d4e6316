"""Histogram gradient-boosted trees for two classes, kept as flat arrays that numpy walks for many rows at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: row t of each array is tree t, node k has the children 2k + 1 and 2k + 2."""

    base: float
    feature: np.ndarray  # (trees, 2**depth - 1)
    threshold: np.ndarray  # (trees, 2**depth - 1); a value at most the threshold goes left
    leaf: np.ndarray  # (trees, 2**depth)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1.0 / (1.0 + np.exp(-np.clip(total, -40, 40)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64,
    l2: float = 1.0, min_weight: float = 1.0,
) -> BoostedTrees:
    """Boost ``trees`` trees on the logistic loss over binned columns.

    Without rows, or with a single class, the model has no trees and gives the smoothed share of class 1.
    """
    share = (y.sum() + 1.0) / (len(y) + 2.0)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))

    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = [np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, x.T)]
    score = np.full(len(y), base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1.0 / (1.0 + np.exp(-score))
        slope, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            chosen = np.full(width, bins)
            for f, column in enumerate(binned):
                key = node * bins + column
                g = np.bincount(key, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(key, weight, width * bins).reshape(width, bins).cumsum(axis=1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
                gain[(h < min_weight) | (h_all - h < min_weight)] = 0
                gain[:, len(cuts[f]):] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                better = top > best
                best[better], chosen[better] = top[better], at[better]
                feature[first : first + width][better] = f
                threshold[first : first + width][better] = cuts[f][at[better]]
            split_on = feature[first : first + width][node]
            bin_of = np.choose(split_on, binned) if len(binned) <= 32 else np.array(binned)[split_on, np.arange(len(y))]
            node = 2 * node + (bin_of > chosen[node])
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, weight, inner + 1)
        leaf = rate * g / (h + l2)
        score += leaf[node]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return BoostedTrees(base, np.array(features), np.array(thresholds), np.array(leaves))
