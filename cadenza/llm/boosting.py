"""Gradient-boosted trees on histograms of binned features, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.1
LEAST_ROWS = 20  # in a leaf
PENALTY = 1.0  # on leaf values


@dataclass
class Trees:
    """``feature`` and ``threshold`` by tree and inner node (node i has the children
    2i + 1 and 2i + 2), ``value`` by tree and leaf, and the score before any tree."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1: all rows go down all trees level by level."""
        trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        score = self.base + self.value[trees, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-score))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Trees for finite features ``x`` and labels ``y`` of 0 and 1. Without rows, or
    with one label only, the score is that label's share."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves)), float(np.log(share / (1 - share))))
    if len(y) < 2 * LEAST_ROWS or y.min() == y.max():
        return model
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    cells = binned + BINS * np.arange(x.shape[1])
    score = np.full(len(y), model.base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            split = _best_split(cells[rows], gradient[rows], weight[rows], x.shape[1]) if len(rows) >= 2 * LEAST_ROWS else None
            if split:
                feature, cut = split
                model.feature[tree, at], model.threshold[tree, at] = feature, edges[cut, feature]
                node[rows] = 2 * at + 1 + (binned[rows, feature] > cut)
            else:
                node[rows] = 2 * at + 1
        leaf = node - inner
        total, mass = (np.bincount(leaf, v, leaves) for v in (gradient, weight))
        model.value[tree] = RATE * total / (mass + PENALTY)
        score += model.value[tree, leaf]
    return model


def _best_split(cells: np.ndarray, gradient: np.ndarray, weight: np.ndarray, features: int) -> tuple[int, int] | None:
    """The feature and bin after which to cut, from one histogram of all features."""
    flat, size = cells.ravel(), features * BINS
    g, h, n = (np.bincount(flat, v, size).reshape(features, BINS).cumsum(axis=1)[:, :-1]
               for v in (np.repeat(gradient, features), np.repeat(weight, features), None))
    total, mass, rows = gradient.sum(), weight.sum(), len(gradient)
    gain = g**2 / (h + PENALTY) + (total - g) ** 2 / (mass - h + PENALTY) - total**2 / (mass + PENALTY)
    gain[(n < LEAST_ROWS) | (rows - n < LEAST_ROWS)] = 0
    feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
    return (int(feature), int(cut)) if gain[feature, cut] > 1e-6 else None
