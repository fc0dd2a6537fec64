"""Small gradient-boosted trees for yes-or-no labels, in numpy."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Logistic boosting with trees of ``depth`` levels; each level of a tree tests one feature per node.

    Made for tens of thousands of rows and tens of features, to be trained once
    and sent to the tasks that score.
    """

    def __init__(self, rounds: int = 60, depth: int = 3, rate: float = 0.3, shrink: float = 1.0):
        self.rounds, self.depth, self.rate, self.shrink = rounds, depth, rate, shrink
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.base = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower")
        binned = np.stack([np.searchsorted(cuts[:, f], x[:, f], side="left") for f in range(x.shape[1])], axis=1)
        mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(mean / (1 - mean)))
        score = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            tree, leaf = self._grow(binned, cuts, p - y, p * (1 - p))
            self.trees.append(tree)
            score += tree[2][leaf]
        return self

    def _grow(self, binned, cuts, slope, curve):
        nodes = (1 << self.depth) - 1
        feature, cut, node = np.zeros(nodes, int), np.full(nodes, np.inf), np.zeros(len(slope), int)
        for i in range(nodes):
            rows = np.flatnonzero(node == i)
            best = 1e-6
            for f in range(binned.shape[1] if len(rows) > 1 else 0):
                g = np.cumsum(np.bincount(binned[rows, f], slope[rows], BINS))
                h = np.cumsum(np.bincount(binned[rows, f], curve[rows], BINS))
                gain = (g ** 2 / (h + self.shrink) + (g[-1] - g) ** 2 / (h[-1] - h + self.shrink)
                        - g[-1] ** 2 / (h[-1] + self.shrink))[:-1]
                if gain.max() > best:
                    best, feature[i], cut[i] = gain.max(), f, cuts[gain.argmax(), f]
                    right = binned[:, f] > gain.argmax()
            node[rows] = 2 * i + 1 + (right[rows] if best > 1e-6 else 0)
        leaf = node - nodes
        value = -self.rate * (np.bincount(leaf, slope, nodes + 1)
                              / (np.bincount(leaf, curve, nodes + 1) + self.shrink))
        return (feature, cut, value), leaf

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.base)
        for feature, cut, value in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
            score += value[node - len(feature)]
        return 1 / (1 + np.exp(-score))
