"""Boosted trees for 0/1 labels, fitted on binned features and stored as lists of existing nodes.

Trees may be deep: a branch ends where its rows no longer carry enough weight or a split gains too
little, so a tree of depth 15 has as many nodes as its data ask for, not 65,535. Fitting takes one task
and a bounded number of rows; scoring is spread over all tasks of the scored rows.

Features are numbers or category slots. A split sends the rows whose value lies above ``low`` and not
above ``high`` to the right: for a number ``high`` is infinite, for a category the two enclose one slot,
just as a split on its indicator would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Values of a number are told apart by so many bins of equal frequency.
BINS = 64
# Pairs of node and category are found in a table of all pairs while it has at most so many cells a row.
MARKED_CELLS = 64
# Rows that have reached their leaf are left out once no more than this share of the rows goes on.
KEPT_SHARE = 0.8
# Added to the curvature of every leaf, so that few rows don't give a large value.
SMOOTHING = 1.0
# Rows and trees that are scored together; few enough to stay in a core's cache.
SCORED_ROWS = 256
BLOCK_TREES = 50

NODE_SCHEMA = "tree int, node int, feature int, low double, high double, left int, right int, value double"


@dataclass
class Trees:
    """Nodes of all trees in one list; each root's place is in ``roots``. A leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    blocks: list[TreeBlock] | None = None

    @staticmethod
    def from_nodes(nodes: pd.DataFrame) -> Trees:
        """From the rows of ``NODE_SCHEMA``, in any order."""
        nodes = nodes.sort_values(["tree", "node"])
        roots = np.flatnonzero(nodes["node"].to_numpy() == 0)
        shift = np.repeat(roots, np.diff([*roots, len(nodes)]))
        return Trees(roots, nodes["feature"].to_numpy(), nodes["low"].to_numpy(), nodes["high"].to_numpy(),
                     nodes["left"].to_numpy() + shift, nodes["right"].to_numpy() + shift, nodes["value"].to_numpy())

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        if self.blocks is None:
            self.prepare()
        rows = without_nan(rows)
        score = np.zeros(len(rows))
        for block in self.blocks:
            for start in range(0, len(rows), SCORED_ROWS):
                block.add_scores(rows[start:start + SCORED_ROWS], score[start:start + SCORED_ROWS])
        return 1 / (1 + np.exp(-score))

    def prepare(self) -> None:
        """Makes the tables for scoring; a copy sent elsewhere has them too."""
        bounds = list(zip(self.roots.tolist(), [*self.roots[1:].tolist(), len(self.feature)]))
        self.blocks = [TreeBlock(self, bounds[i:i + BLOCK_TREES]) for i in range(0, len(bounds), BLOCK_TREES)]


class TreeBlock:
    """Some trees, made ready to score many rows without following their branches.

    Every leaf is a bit. For each feature a table has, for every range of values between two cuts, the
    leaves that a row with such a value can reach. The leaf that all features allow is the row's own."""

    def __init__(self, trees: Trees, bounds: list[tuple[int, int]]):
        begin, end = bounds[0][0], bounds[-1][1]
        left, right = (side[begin:end].tolist() for side in (trees.left, trees.right))
        n_leaves = [1] * (end - begin)
        for node in reversed(range(end - begin)):  # children come after their parent
            if left[node] != node + begin:
                n_leaves[node] = n_leaves[left[node] - begin] + n_leaves[right[node] - begin]
        words, first, n_words = [], [0] * (end - begin), 0
        for root, _ in bounds:
            first[root - begin] = 64 * n_words
            n = -(-n_leaves[root - begin] // 64)
            words.append(n_words)
            n_words += n
        self.values = np.zeros(64 * n_words)
        splits: dict[int, list[int]] = {}
        for node in range(end - begin):
            if left[node] == node + begin:
                self.values[first[node]] = trees.value[begin + node]
            else:
                first[left[node] - begin] = first[node]
                first[right[node] - begin] = first[node] + n_leaves[left[node] - begin]
                splits.setdefault(int(trees.feature[begin + node]), []).append(node)
        self.tables = []
        for feature, nodes in splits.items():
            at = begin + np.array(nodes)
            cuts = np.unique([trees.low[at], trees.high[at]])
            lows, highs = np.searchsorted(cuts, trees.low[at]) + 1, np.searchsorted(cuts, trees.high[at]) + 1
            table = np.full((len(cuts) + 1, n_words), ~np.uint64(0))
            for node, low, high in zip(nodes, lows.tolist(), highs.tolist()):
                middle = first[right[node] - begin]
                for word, mask in _without(first[node], middle):
                    table[low:high, word] &= mask
                for word, mask in _without(middle, first[node] + n_leaves[node]):
                    table[:low, word] &= mask
                    table[high:, word] &= mask
            self.tables.append((feature, cuts, table))
        # Bits beyond a tree's last leaf are never reached.
        self.reachable = np.zeros(n_words, dtype=np.uint64)
        for word, (root, _) in zip(words, bounds):
            for i in range(0, n_leaves[root - begin], 64):
                self.reachable[word + i // 64] = np.uint64((1 << min(64, n_leaves[root - begin] - i)) - 1)

    def add_scores(self, rows: np.ndarray, score: np.ndarray) -> None:
        open_ = np.tile(self.reachable, (len(rows), 1))
        allowed = np.empty_like(open_)
        for feature, cuts, table in self.tables:
            open_ &= np.take(table, np.searchsorted(cuts, rows[:, feature]), axis=0, out=allowed, mode="clip")
        # One bit is left for each row and tree; they follow each other in the order of the trees.
        found = np.flatnonzero(open_ != 0)
        bit = np.bitwise_count(open_.reshape(-1)[found] - np.uint64(1)).reshape(len(rows), -1)
        word = found.reshape(len(rows), -1) - open_.shape[1] * np.arange(len(rows))[:, None]
        for tree in self.values[64 * word + bit].T:
            score += tree


def _without(start: int, end: int) -> Iterator[tuple[int, np.uint64]]:
    """The words that hold the bits from ``start`` up to ``end``, with a mask that clears these."""
    for word in range(start // 64, -(-end // 64)):
        low, high = max(start - 64 * word, 0), min(end - 64 * word, 64)
        yield word, np.uint64(((1 << 64) - 1) ^ ((1 << high) - (1 << low)))


def without_nan(rows: np.ndarray) -> np.ndarray:
    """NaN counts as larger than every number, in fitting and scoring alike."""
    return np.where(np.isnan(rows), np.inf, rows)


def fit_trees(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_slots: list[int], n_trees: int, max_depth: int,
              learning_rate: float, subsample: float, colsample: float, min_child_weight: float, min_split_gain: float,
              seed: int) -> Iterator[pd.DataFrame]:
    """The nodes of one tree after the other. The first ``len(n_slots)`` features are categories with
    slots from 0; all values beyond the last slot share one more. Equal input gives equal trees."""
    rng = np.random.default_rng(seed)
    rows = without_nan(rows)
    n_categories, width = len(n_slots), rows.shape[1]
    # Bins take one or two bytes a row where they can, so that a feature stays in a core's cache.
    cuts, binned = [], np.zeros((width, len(rows)), dtype=np.min_scalar_type(max([BINS, *n_slots])))
    for f in range(width):
        if f < n_categories:
            cuts.append(np.arange(n_slots[f] + 1))
            binned[f] = np.minimum(rows[:, f], n_slots[f])
        else:
            cuts.append(np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) if len(rows) else np.zeros(0))
            binned[f] = np.searchsorted(cuts[f], rows[:, f])
    score = np.zeros(len(rows))
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = weights * (labels - chance), weights * chance * (1 - chance)
        some = np.flatnonzero(rng.random(len(rows)) < subsample)
        features = np.sort(rng.choice(width, max(1, round(colsample * width)), replace=False))
        nodes, leaf = _fit_tree(binned, cuts, n_categories, features, some, slope, curve, max_depth, min_child_weight, min_split_gain)
        nodes["value"] *= learning_rate
        score += nodes["value"][leaf]
        yield pd.DataFrame({"tree": tree, "node": np.arange(len(nodes["value"])), **{
            name: nodes[name] for name in ("feature", "low", "high", "left", "right", "value")}})


def _find_leaves(binned: np.ndarray, nodes: dict[str, np.ndarray], leaf: np.ndarray) -> None:
    """Fills in ``leaf`` where it is negative."""
    open_ = np.flatnonzero(leaf < 0)
    node = np.zeros(len(open_), dtype=np.int64)
    while len(open_):
        x = binned[nodes["feature"][node], open_]
        step = np.where((x > nodes["low_bin"][node]) & (x <= nodes["high_bin"][node]), nodes["right"][node], nodes["left"][node])
        moved = step != node
        leaf[open_[~moved]] = node[~moved]
        open_, node = open_[moved], step[moved]


def _fit_tree(binned, cuts, n_categories, features, rows, slope, curve, max_depth, min_child_weight, min_split_gain):
    """One tree, level by level, and the leaf of every row, used for fitting or not. ``place`` has the node
    of each row among those of the level, or their number if the row has reached its leaf."""
    found = {name: [] for name in ("feature", "low", "high", "low_bin", "high_bin", "left", "right", "value")}
    leaf = np.full(binned.shape[1], -1)
    column = np.zeros(len(binned), dtype=np.int64)
    column[features] = np.arange(len(features))
    x = np.stack([np.take(binned[f], rows) for f in features])
    slope, curve = slope[rows], curve[rows]
    place, node_of, count, total = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64), 1, 0
    for depth in range(max_depth + 1):
        g, h = (np.bincount(place, w, count + 1)[:count] for w in (slope, curve))
        itself = np.arange(total, total + count)
        level = {"feature": np.zeros(count, dtype=np.int32), "low": np.full(count, np.inf), "high": np.full(count, np.inf),
                 "low_bin": np.full(count, 1 << 30), "high_bin": np.full(count, 1 << 30), "left": itself.copy(),
                 "right": itself.copy(), "value": g / (h + SMOOTHING)}
        # A node can only split if both sides can have the least weight.
        able = np.flatnonzero(h >= 2 * min_child_weight) if depth < max_depth else np.zeros(0, dtype=np.int64)
        splits = np.zeros(0, dtype=np.int64)
        if len(able):
            if len(able) < count:
                place = np.take(_renamed(able, count), place)
            gain, feature, cut = _best_splits(x, n_categories, features, place, slope, curve, g[able], h[able], min_child_weight)
            good = np.flatnonzero(gain / 2 > min_split_gain)
            splits, feature, cut = able[good], feature[good], cut[good]
        if len(splits):
            category = feature < n_categories
            at = np.array([cuts[f][c] for f, c in zip(feature.tolist(), cut.tolist())], dtype=float)
            level["feature"][splits] = feature
            level["low"][splits], level["high"][splits] = np.where(category, at - 0.5, at), np.where(category, at + 0.5, np.inf)
            level["low_bin"][splits], level["high_bin"][splits] = np.where(category, cut - 1, cut), np.where(category, cut, 1 << 30)
            below = total + count + 2 * np.arange(len(splits))
            level["left"][splits], level["right"][splits], level["value"][splits] = below, below + 1, 0
        for name, values in level.items():
            found[name].append(values)
        total += count
        if not len(splits):
            break
        place = np.take(_renamed(good, len(able)), place)
        going = np.flatnonzero(place < len(splits))
        if len(going) < KEPT_SHARE * len(place):
            leaf[rows] = node_of
            rows, node_of, place, slope, curve = (np.take(values, going) for values in (rows, node_of, place, slope, curve))
            x, going = np.stack([np.take(values, going) for values in x]), np.arange(len(going))
        node = np.take(place, going)
        value = np.take(x.reshape(-1), np.take(column[feature] * x.shape[1], node) + going)
        low, high = (np.take(level[name][splits], node) for name in ("low_bin", "high_bin"))
        node = 2 * node + ((value > low) & (value <= high))
        count = 2 * len(splits)
        place = np.full(len(place), count)
        place[going], node_of[going] = node, total + node
    leaf[rows] = node_of
    nodes = {name: np.concatenate(values) for name, values in found.items()}
    _find_leaves(binned, nodes, leaf)
    return nodes, leaf


def _renamed(kept: np.ndarray, count: int) -> np.ndarray:
    """New numbers of ``count`` nodes and of the place after them: ``kept`` ones in order, then all others."""
    renamed = np.full(count + 1, len(kept))
    renamed[kept] = np.arange(len(kept))
    return renamed


def _best_splits(x, n_categories, features, place, slope, curve, g, h, min_child_weight):
    """For each node the largest gain, its feature, and the bin after which (numbers) or at which
    (categories) to split. ``x`` has the bins of each feature."""
    n = len(g)
    best, feature, cut = np.zeros(n), np.zeros(n, dtype=np.int32), np.zeros(n, dtype=np.int64)
    whole = g * g / (h + SMOOTHING)

    def gain_of(right_g, right_h, g, h, whole):
        left_g, left_h = g - right_g, h - right_h
        gain = left_g ** 2 / (left_h + SMOOTHING) + right_g ** 2 / (right_h + SMOOTHING) - whole
        return np.where((left_h >= min_child_weight) & (right_h >= min_child_weight), gain, 0)

    def keep(nodes, gains, f, cuts):
        better = gains > best[nodes]
        best[nodes[better]], feature[nodes[better]], cut[nodes[better]] = gains[better], f, cuts[better]

    first_bins = place * BINS
    for f, values in zip(features, x):
        if f >= n_categories:
            cells = first_bins + values
            sums = [np.bincount(cells, w, (n + 1) * BINS)[:n * BINS].reshape(n, BINS) for w in (slope, curve)]
            right = [total[:, None] - np.cumsum(s, axis=1)[:, :-1] for total, s in zip((g, h), sums)]
            gains = gain_of(*right, g[:, None], h[:, None], whole[:, None])
            at = gains.argmax(axis=1)
            keep(np.arange(n), gains[np.arange(n), at], f, at)
        else:
            # Only pairs of node and slot that occur, as there may be very many slots.
            n_slots = int(values.max()) + 1
            cells, which = _distinct(place * n_slots + values, (n + 1) * n_slots)
            cells = cells[:np.searchsorted(cells, n * n_slots)]
            nodes, slots = np.divmod(cells, n_slots)
            sums = [np.bincount(which, w)[:len(cells)] for w in (slope, curve)]
            gains = gain_of(*sums, g[nodes], h[nodes], whole[nodes])
            # The first of the largest gains of each node; its cells follow each other.
            starts = np.flatnonzero(np.diff(nodes, prepend=-1))
            most = np.repeat(np.maximum.reduceat(gains, starts), np.diff(starts, append=len(nodes)))
            largest = np.flatnonzero(gains == most)
            first = largest[np.searchsorted(largest, starts)]
            keep(nodes[first], gains[first], f, slots[first])
    return best, feature, cut


def _distinct(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of ``cells`` (below ``size``) in order, and the place of each cell among them."""
    if size > MARKED_CELLS * len(cells):
        return np.unique(cells, return_inverse=True)
    # Marking them in a table takes less time than sorting.
    marked = np.zeros(size, dtype=bool)
    marked[cells] = True
    distinct = np.flatnonzero(marked)
    place = np.empty(size, dtype=np.int32)
    place[distinct] = np.arange(len(distinct))
    return distinct, np.take(place, cells)
