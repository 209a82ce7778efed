"""The classifier end to end on the smallest data set: laws rather than exact values."""

import numpy as np
import pandas as pd

from fleetspark.operators.boosting import Trees, fit_trees


def _trees(x, y, n_slots, **settings):
    settings = dict(n_trees=30, max_depth=15, learning_rate=0.3, subsample=1.0, colsample=1.0, min_child_weight=1.0,
                    min_split_gain=0.0, seed=1) | settings
    return pd.concat(fit_trees(x, y, np.ones(len(y)), n_slots, **settings))


def test_trees_learn_numbers_and_categories():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.integers(0, 5, 3000), rng.normal(size=3000), rng.normal(size=3000)])
    y = ((x[:, 0] == 3) ^ (x[:, 1] > 0.5)).astype(float)
    x[rng.random(3000) < 0.1, 2] = np.nan
    nodes = _trees(x, y, [5])
    trees = Trees.from_nodes(nodes.sample(frac=1, random_state=1))
    assert ((trees.probability(x) > 0.5) == y).mean() > 0.97
    assert trees.probability(np.array([[5.0, -1.0, 0.0]]))[0] < 0.5  # a category never seen
    # By hand: one split into the two labels, each leaf g / (h + 1) with g = n / 2 and h = n / 4.
    leaf = _trees(np.arange(8.0)[:, None], np.repeat([0.0, 1.0], 4), [], n_trees=1, max_depth=1)
    assert leaf["value"].tolist() == [0, 0.3 * -2 / 2, 0.3 * 2 / 2] and leaf["low"][0] == 3


def test_trees_without_a_split():
    for x, y in ((np.zeros((0, 2)), np.zeros(0)), (np.zeros((50, 2)), np.ones(50)), (np.random.rand(50, 2), np.zeros(50))):
        trees = Trees.from_nodes(_trees(x, y, [1], n_trees=3))
        assert len(trees.roots) == 3
        assert (np.round(trees.probability(np.zeros((2, 2)))) == (y.mean() if len(y) else 0)).all()
