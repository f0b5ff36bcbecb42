"""Gradient-boosted trees for a yes-or-no question, on features in a few bins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 16


@dataclass
class Trees:
    """Complete binary trees of one depth: split features and bins by level, leaf values last."""

    feature: np.ndarray
    bin: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row of binned features."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.bin, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - (1 << self.depth) + 1]
        return total


def fit(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 3, rate: float = 0.3, smooth: float = 1.0) -> Trees:
    """Trees fitted to the logistic loss: every split takes the largest gain."""
    told = np.flatnonzero(x.min(0) != x.max(0))  # the features that tell rows apart
    x = x[:, told]
    n, m = x.shape
    inner = (1 << depth) - 1
    flat = x.astype(np.int32) + np.arange(m, dtype=np.int32) * BINS
    score = np.zeros(n)
    features, bins, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), BINS), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            if rows.size and m:
                sums = [np.bincount(flat[rows].ravel(), np.repeat(w[rows], m), m * BINS).reshape(m, BINS).cumsum(1) for w in (g, h)]
                all_g, all_h = sums[0][0, -1], sums[1][0, -1]
                gain = sums[0]**2 / (sums[1] + smooth) + (all_g - sums[0])**2 / (all_h - sums[1] + smooth)
                best = int(np.argmax(gain))
                if gain.flat[best] > all_g**2 / (all_h + smooth) + 1e-6:
                    features[t, at], bins[t, at] = divmod(best, BINS)
            node[rows] = 2 * at + 1 + (x[rows, features[t, at]] > bins[t, at] if m else 0)
        leaf = node - inner
        values[t] = -rate * np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + smooth)
        score += values[t][leaf]
    return Trees(told[features] if m else features, bins, values, depth)
