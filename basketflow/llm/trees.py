"""Gradient-boosted decision trees for two classes, in NumPy, for small training tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Trees:
    """Complete trees of equal depth: per tree and inner node a feature and a cut, per leaf a value."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[at, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, *, rounds: int = 40, depth: int = 4, rate: float = 0.3,
              ridge: float = 2.0) -> Trees:
    """Boost the logistic loss with Newton steps on quantile histograms."""
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, j], side="left") for j, e in enumerate(edges)])
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    score = np.full(n, base)
    features, cuts, leaves = [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = labels - p, p * (1 - p)
        feature, cut, place = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, np.inf), np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            best = np.full(nodes, 1e-9)
            for j in range(width):
                if not len(edges[j]):
                    continue
                cell = (place - first) * BINS + binned[j]
                g = np.bincount(cell, gradient, nodes * BINS).reshape(nodes, BINS)
                h = np.bincount(cell, weight, nodes * BINS).reshape(nodes, BINS)
                left_g, left_h = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = (left_g ** 2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge) - all_g ** 2 / (all_h + ridge))
                at = gain[:, : len(edges[j])].argmax(1)
                value = gain[np.arange(nodes), at]
                better = value > best
                best[better] = value[better]
                feature[first:first + nodes][better] = j
                cut[first:first + nodes][better] = edges[j][at[better]]
            place = 2 * place + 1 + (rows[np.arange(n), feature[place]] > cut[place])
        place -= 2 ** depth - 1
        leaf = rate * np.bincount(place, gradient, 2 ** depth) / (np.bincount(place, weight, 2 ** depth) + ridge)
        score += leaf[place]
        features.append(feature), cuts.append(cut), leaves.append(leaf)
    return Trees(np.array(features), np.array(cuts), np.array(leaves), base)
