"""Gradient-boosted trees on binned features, for small training sets and fast scoring.

All trees have the same depth and lie in three arrays, so that scoring follows all rows down all
levels with numpy indexing, tree by tree, without a Python step per row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``; a row goes to the second
    where its feature exceeds the threshold. ``leaves`` are added up, from ``start``, to log-odds."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(rows) and node[0] < len(features):
                node = 2 * node + 1 + (rows[each, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, smoothing: float = 1.0, least: float = 1.0) -> Trees:
    """Boosted trees for 0/1 labels, each split chosen from histograms of gradients.

    With no rows the model gives 0.5, with one class only nearly that class for every row.
    """
    n, width = rows.shape
    nodes = 2 ** depth - 1
    share = (labels.sum() + 0.5) / (n + 1)
    model = Trees(np.zeros((trees, nodes), dtype=np.int64), np.full((trees, nodes), np.inf),
                  np.zeros((trees, nodes + 1)), float(np.log(share / (1 - share))))
    if n == 0 or labels.min() == labels.max():
        return model
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f]) for f in range(width)])
    score = np.full(n, model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = (node - first) * bins
            sums = np.stack([[np.bincount(at + binned[f], weights, count * bins).reshape(count, bins)
                              for f in range(width)] for weights in (slope, curve)])
            left = np.cumsum(sums, axis=3)[..., :-1]
            whole = sums.sum(axis=3, keepdims=True)
            right = whole - left
            gain = sum(s[0] ** 2 / (s[1] + smoothing) for s in (left, right)) - whole[0] ** 2 / (whole[1] + smoothing)
            gain[(left[1] < least) | (right[1] < least)] = 0
            best = gain.transpose(1, 0, 2).reshape(count, -1)
            choice = best.argmax(axis=1)
            feature, cut = np.divmod(choice, bins - 1)
            splits = best[np.arange(count), choice] > 1e-9
            model.features[tree, first:first + count] = feature
            model.thresholds[tree, first:first + count] = np.where(splits, cuts[feature, cut], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), model.features[tree, node]] > model.thresholds[tree, node])
        leaf = node - nodes
        slopes, curves = np.bincount(leaf, slope, nodes + 1), np.bincount(leaf, curve, nodes + 1)
        model.leaves[tree] = rate * slopes / (curves + smoothing)
        score += model.leaves[tree, leaf]
    return model
