"""Gradient-boosted trees for two classes, on binned feature values.

All trees have the same depth and are stored as flat arrays: the children of node ``i`` are
``2 i + 1`` and ``2 i + 2``, so a whole table of rows goes down a tree one level at a step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """``feature`` and ``limit`` have a row for each tree with its inner nodes; a value above the
    limit goes right. ``leaf`` has what each leaf adds to the log odds."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row of ``x``."""
        odds, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            odds += leaf[node - inner]
        return 1 / (1 + np.exp(-odds))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, smooth: float = 5.0) -> Trees:
    """Boosted trees for the labels ``y`` (0 or 1). With no rows, or one class only, the result is a
    constant close to that class."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    inner, model = 2**depth - 1, []
    if not len(y) or y.min() == y.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    limits = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(cut, c) for cut, c in zip(limits, x.T, strict=True)])
    odds = np.full(len(y), base)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = y - chance, chance * (1 - chance)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            low, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            cut = np.full(width, BINS)
            for k, values in enumerate(binned):
                place = (node - low) * BINS + values
                g = np.bincount(place, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(place, curve, width * BINS).reshape(width, BINS).cumsum(axis=1)
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + smooth) + (total_g - g) ** 2 / (total_h - h + smooth) - total_g**2 / (total_h + smooth)
                gain[:, len(limits[k]) :] = 0
                at = gain.argmax(axis=1)
                value = gain[np.arange(width), at]
                for i in np.flatnonzero(value > best):
                    best[i], cut[i] = value[i], at[i]
                    feature[low + i], limit[low + i] = k, limits[k][at[i]]
            node = 2 * node + 1 + (binned[feature[node], np.arange(len(y))] > cut[node - low])
        g = np.bincount(node - inner, slope, inner + 1)
        h = np.bincount(node - inner, curve, inner + 1)
        leaf = rate * g / (h + smooth)
        odds += leaf[node - inner]
        model.append((feature, limit, leaf))
    return Trees(*(np.array(part) for part in zip(*model, strict=True)), base)
