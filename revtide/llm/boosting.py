"""Histogram gradient-boosted trees for two classes, as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth. Node i has the children 2i+1 and
    2i+2; all trees are walked together, one level at a time."""

    feature: np.ndarray  #: trees x inner nodes
    limit: np.ndarray  #: trees x inner nodes; larger values go right
    leaf: np.ndarray  #: trees x leaves
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees = np.arange(len(self.leaf))
        rows = np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(int(np.log2(self.leaf.shape[1])) if len(trees) else 0):
            right = x[rows, self.feature[trees, node]] > self.limit[trees, node]
            node = 2 * node + 1 + right
        total = self.leaf[trees, node - self.feature.shape[1]].sum(axis=1) if len(trees) else np.zeros(len(x))
        return 1 / (1 + np.exp(-(self.base + total)))


def fit(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
    rate: float = 0.15, least_rows: int = 10, l2: float = 1.0,
) -> Trees:
    """Boost ``trees`` trees on logistic loss. Without rows, or with one
    label only, the result is the (smoothed) share of label 1."""
    inner, leaves = 2**depth - 1, 2**depth
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    width = x.shape[1]
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    code = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], axis=1)  # bin b: cuts[b-1] < x <= cuts[b]
    slot = code + np.arange(width) * bins
    score = np.full(len(y), base)
    feature, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + slot).ravel()
            sums = [
                np.bincount(at, np.repeat(w, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2)
                for w in (grad, hess, np.ones(len(y)))
            ]
            (g, h, n), (gt, ht, nt) = sums, [s[:, :, -1:] for s in sums]
            gain = g**2 / (h + l2) + (gt - g) ** 2 / (ht - h + l2) - gt**2 / (ht + l2)
            gain[(n < least_rows) | (nt - n < least_rows)] = -1
            best = gain.reshape(count, -1).argmax(axis=1)
            for k, b in enumerate(best):
                f, c = divmod(int(b), bins)
                if gain[k, f, c] > 1e-6 and c < len(cuts[f]):
                    feature[t, first + k], limit[t, first + k] = f, cuts[f][c]
            own = feature[t, node]
            node = 2 * node + 1 + (x[np.arange(len(y)), own] > limit[t, node])
        end = node - inner
        leaf[t] = rate * np.bincount(end, grad, leaves) / (np.bincount(end, hess, leaves) + l2)
        score += leaf[t][end]
    return Trees(feature, limit, leaf, base)
