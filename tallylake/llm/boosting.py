"""Small gradient-boosted trees for two classes.

Trees are fitted in memory to a bounded sample and then turned into column
expressions, so that scoring is ordinary Spark SQL, or applied to arrays
inside a task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A split (feature, threshold, tree at most, tree above) or a leaf's value.
Tree = tuple | float


def _grow(x: np.ndarray, cuts: list[np.ndarray], binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, least: int) -> Tree:
    g, h = gradient.sum(), weight.sum()
    leaf = float(g / (h + 1))
    best, found = g * g / (h + 1) + 1e-6, None
    if depth and len(gradient) >= 2 * least:
        for f, at in enumerate(cuts):
            if not len(at):
                continue
            sums = [np.cumsum(np.bincount(binned[:, f], w, len(at) + 1))[:-1] for w in (gradient, weight, None)]
            fits = (sums[2] >= least) & (len(gradient) - sums[2] >= least)
            gain = np.where(fits, sums[0] ** 2 / (sums[1] + 1) + (g - sums[0]) ** 2 / (h - sums[1] + 1), 0)
            if gain.max() > best:
                best, found = gain.max(), (f, int(gain.argmax()))
    if found is None:
        return leaf
    f, cut = found
    low = binned[:, f] <= cut
    sides = (_grow(x[s], cuts, binned[s], gradient[s], weight[s], depth - 1, least) for s in (low, ~low))
    return (f, float(cuts[f][cut]), *sides)


def _values(tree: Tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    f, at, low, high = tree
    return np.where(x[:, f] <= at, _values(low, x), _values(high, x))


class BoostedTrees:
    """Logistic boosting; ``margins`` are log odds of class 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3, least: int = 5):
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in x.T] if len(x) else []
        # A cut lies halfway to the next value, which leaves room for unseen ones.
        for i, at in enumerate(cuts):
            values = np.unique(x[:, i])
            after = values[np.minimum(np.searchsorted(values, at, "right"), len(values) - 1)]
            cuts[i] = np.unique((at + after) / 2)
        binned = np.stack([np.searchsorted(at, column) for at, column in zip(cuts, x.T, strict=True)], axis=1) if len(x) else x
        margin = np.full(len(y), self.start)
        for _ in range(trees if 0 < y.sum() < len(y) else 0):
            p = 1 / (1 + np.exp(-margin))
            tree = _grow(x, cuts, binned, y - p, p * (1 - p), depth, least)
            tree = _scaled(tree, rate)
            self.trees.append(tree)
            margin += _values(tree, x)

    def margins(self, x: np.ndarray) -> np.ndarray:
        return sum((_values(t, x) for t in self.trees), np.full(len(x), self.start))

    def expression(self, features: Sequence[Column]) -> Column:
        """The margin as a column expression over the feature columns."""

        def of(tree: Tree) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(tree)
            f, at, low, high = tree
            return F.when(features[f] <= at, of(low)).otherwise(of(high))

        return sum((of(t) for t in self.trees), F.lit(self.start))


def _scaled(tree: Tree, rate: float) -> Tree:
    return (*tree[:2], _scaled(tree[2], rate), _scaled(tree[3], rate)) if isinstance(tree, tuple) else tree * rate


def isotonic(scores: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and non-decreasing shares of class 1 between which to interpolate (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for score, label in sorted(zip(scores.tolist(), y.tolist(), strict=True)):
        blocks.append([score, score, label, 1])
        while len(blocks) > 1 and (blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3] or blocks[-2][1] == blocks[-1][0]):
            _, high, total, n = blocks.pop()
            blocks[-1][1:] = [high, blocks[-1][2] + total, blocks[-1][3] + n]
    ends = [(x, total / n) for low, high, total, n in blocks for x in ((low, high) if high > low else (low,))]
    return np.array([e[0] for e in ends]), np.array([e[1] for e in ends])
