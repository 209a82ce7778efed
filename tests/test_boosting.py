"""Scoring with boosted trees, on rows made up for the test."""

import numpy as np
import pandas as pd

from fleetspark.operators import boosting
from fleetspark.operators.boosting import Trees, fit_trees


def _walk(trees, row):
    """The score of one row, found by following every tree from its root to a leaf."""
    score = 0.0
    for node in trees.roots:
        while trees.left[node] != node:
            inside = trees.low[node] < row[trees.feature[node]] <= trees.high[node]
            node = trees.right[node] if inside else trees.left[node]
        score += trees.value[node]
    return 1 / (1 + np.exp(-score))


def test_prepared_trees_reach_the_same_leaves():
    rng = np.random.default_rng(1)
    rows = np.column_stack([rng.integers(0, 12, 4000), rng.normal(size=(4000, 3))]).astype(float)
    labels = ((rows[:, 0] % 3 == 1) ^ (np.sin(5 * rows[:, 1]) > rows[:, 2])).astype(float)
    nodes = pd.concat(fit_trees(rows, labels, np.ones(4000), [12], 60, 12, 0.1, 0.8, 0.8, 1.0, 0.0, 7))
    trees = Trees.from_nodes(nodes)
    assert nodes.groupby("tree").size().max() > 2 * 64
    trees.prepare()
    some = np.vstack([rows[:300], [[12, 0, 0, 0], [99, np.inf, -np.inf, 0]]])
    assert trees.probability(some).tolist() == [_walk(trees, row) for row in some]
    assert trees.probability(np.array([[1, np.nan, 0, 0]])) == trees.probability(np.array([[1, np.inf, 0, 0]]))
    assert len(trees.probability(rows[:0])) == 0


def test_shortcuts_of_fitting_leave_the_trees_as_they_are(monkeypatch):
    rng = np.random.default_rng(2)
    rows = np.column_stack([rng.integers(0, 400, 3000), rng.integers(0, 4, 3000), rng.normal(size=(3000, 2))]).astype(float)
    labels = ((rows[:, 0] % 5 == 1) ^ (rows[:, 2] > rows[:, 3])).astype(float)

    def fitted():
        return pd.concat(fit_trees(rows, labels, 1 + labels, [400, 4], 20, 8, 0.3, 0.8, 0.8, 1.0, 0.0, 7))

    nodes = fitted()
    for marked, kept in ((0, 0.8), (64, 0.0), (64, 1.1)):  # categories sorted; rows in leaves all kept, or none
        monkeypatch.setattr(boosting, "MARKED_CELLS", marked)
        monkeypatch.setattr(boosting, "KEPT_SHARE", kept)
        pd.testing.assert_frame_equal(fitted(), nodes)
