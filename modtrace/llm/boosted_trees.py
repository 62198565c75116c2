"""Histogram gradient-boosted trees for two classes, as flat numpy arrays.

Every tree is complete: node ``i`` has the children ``2i+1`` and ``2i+2``, so a
whole batch of rows goes down one level with one array expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """``features`` and ``cuts`` by (tree, inner node), ``leaves`` by (tree, leaf)."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of features."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (rows[at, features[node]] > cuts[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4,
               bins: int = 64, rate: float = 0.2, ridge: float = 1.0) -> Forest:
    """Fit by second-order boosting on the logistic loss over binned features.

    Without rows the forest predicts 0.5, and with one class only its share.
    """
    inner = 2 ** depth - 1
    count, width = rows.shape
    share = (labels.sum() + 0.5) / (count + 1)
    base = float(np.log(share / (1 - share)))
    if count == 0 or labels.min() == labels.max():
        none = np.zeros((0, inner))
        return Forest(base, none.astype(np.int64), none, np.zeros((0, inner + 1)))
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)], 1)
    cells = binned + np.arange(width) * bins
    score = np.full(count, base)
    all_features, all_cuts, all_leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = p - labels, p * (1 - p)
        features, cuts = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            keys = ((node - first)[:, None] * width * bins + cells).ravel()
            g, h = (np.bincount(keys, np.repeat(v, width), nodes * width * bins)
                    .reshape(nodes, width, bins).cumsum(2) for v in (slope, bend))
            whole_g, whole_h = g[..., -1:], h[..., -1:]
            gain = (g ** 2 / (h + ridge) + (whole_g - g) ** 2 / (whole_h - h + ridge)
                    - whole_g ** 2 / (whole_h + ridge))[..., :-1].reshape(nodes, -1)
            best = gain.argmax(1)
            split = gain[np.arange(nodes), best] > 1e-9
            f, b = np.divmod(best, bins - 1)
            features[first:first + nodes] = f
            cuts[first:first + nodes] = np.where(split, edges[f, b], np.inf)
            node = 2 * node + 1 + (rows[np.arange(count), features[node]] > cuts[node])
        leaf = node - inner
        leaves = -rate * (np.bincount(leaf, slope, inner + 1)
                          / (np.bincount(leaf, bend, inner + 1) + ridge))
        score += leaves[leaf]
        all_features.append(features)
        all_cuts.append(cuts)
        all_leaves.append(leaves)
    return Forest(base, np.array(all_features), np.array(all_cuts), np.array(all_leaves))
