"""Gradient-boosted trees for two classes, with monotonic constraints.

Trees are complete binary trees of one depth, kept as flat arrays: scoring
walks all rows down a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``limit`` hold each tree's inner nodes level by level
    (a row goes right where its value is above the limit), ``leaf`` the
    values that the trees add up."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of features."""
        total, inner = np.full(len(rows), self.start), self.feature.shape[1]
        every = np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, signs: np.ndarray, trees: int = 40, depth: int = 3,
        rate: float = 0.3, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Fit trees to labels 0 and 1.

    ``signs`` gives each feature's constraint: 1 where a larger value may
    only raise the probability, -1 where it may only lower it, 0 for none.
    With a single class, or no rows, the probability is that class's share,
    smoothed.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if len(np.unique(labels)) < 2:
        return Trees(start, np.zeros((0, inner), int), np.zeros((0, inner)),
                     np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column, "left") for cut, column in zip(cuts, rows.T)])
    total = np.full(len(rows), start)
    features = np.zeros((trees, inner), int)
    limits = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for at in range(inner):
            low, high = bounds[at]
            here = np.flatnonzero(node == at)
            best, middle = 1e-9, None
            whole = slope[here].sum() ** 2 / (bend[here].sum() + smooth)
            for f, cut in enumerate(cuts):
                if not len(cut) or not len(here):
                    continue
                g = np.cumsum(np.bincount(binned[f, here], slope[here], len(cut) + 1))
                h = np.cumsum(np.bincount(binned[f, here], bend[here], len(cut) + 1))
                left, right = g[:-1] / (h[:-1] + smooth), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + smooth)
                left, right = np.clip(left, low, high), np.clip(right, low, high)
                gain = (2 * left * g[:-1] - left ** 2 * (h[:-1] + smooth)
                        + 2 * right * (g[-1] - g[:-1]) - right ** 2 * (h[-1] - h[:-1] + smooth)
                        - whole)
                gain[signs[f] * (right - left) < 0] = -np.inf
                k = int(np.argmax(gain))
                if gain[k] > best:
                    best, middle = gain[k], (left[k] + right[k]) / 2
                    features[t, at], limits[t, at] = f, cut[k]
            sign = signs[features[t, at]] if middle is not None else 0
            bounds[2 * at + 1] = (low, min(high, middle)) if sign > 0 else \
                (max(low, middle), high) if sign < 0 else (low, high)
            bounds[2 * at + 2] = (max(low, middle), high) if sign > 0 else \
                (low, min(high, middle)) if sign < 0 else (low, high)
            node[here] = 2 * at + 1 + (rows[here, features[t, at]] > limits[t, at])
        for k in range(inner + 1):
            here = node == inner + k
            value = slope[here].sum() / (bend[here].sum() + smooth)
            leaves[t, k] = rate * np.clip(value, *bounds[inner + k])
        total += leaves[t, node - inner]
    return Trees(start, features, limits, leaves)
