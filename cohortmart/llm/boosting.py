"""Gradient-boosted trees for two classes, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting of full binary trees. A node at place i has its children at
    2 * i + 1 and 2 * i + 2; a row goes to the second if its feature is over the threshold."""

    def __init__(self, rounds: int = 30, depth: int = 3, rate: float = 0.3, bins: int = 32):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins
        self.base, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        if not len(x):
            return self
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[:-1])) for c in x.T]
        total = np.full(len(x), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            tree = self._grow(x, y - p, p * (1 - p), cuts)
            self.trees.append(tree)
            total += self._values(tree, x)
        return self

    def _grow(self, x: np.ndarray, slope: np.ndarray, bend: np.ndarray, cuts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        inner = 2**self.depth - 1
        feature, threshold, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(2 * inner + 1)
        rows = {0: np.arange(len(x))}
        for node in range(2 * inner + 1):
            own = rows.pop(node, np.zeros(0, np.int64))
            g, h = slope[own].sum(), bend[own].sum()
            value[node] = self.rate * g / (h + 1)
            if node >= inner:
                continue
            best = 1e-6
            for f, edges in enumerate(cuts):
                at = np.searchsorted(edges, x[own, f])  # bins; those up to k hold the values <= edges[k]
                left_g = np.cumsum(np.bincount(at, slope[own], len(edges) + 1))[:-1]
                left_h = np.cumsum(np.bincount(at, bend[own], len(edges) + 1))[:-1]
                gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g**2 / (h + 1)
                if len(gain) and gain.max() > best:
                    best, feature[node], threshold[node] = gain.max(), f, edges[gain.argmax()]
            over = x[own, feature[node]] > threshold[node]
            rows[2 * node + 1], rows[2 * node + 2] = own[~over], own[over]
        return feature, threshold, value

    def _values(self, tree: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
        feature, threshold, value = tree
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        return value[node]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.base + sum((self._values(t, x) for t in self.trees), np.zeros(len(x)))
