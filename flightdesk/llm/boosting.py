"""Gradient-boosted decision trees for yes-or-no labels, in NumPy."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of a fixed depth over binned features, each fitted to the gradient that the ones before it left."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2):
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
        self.depth, self.trees, binned = depth, [], self._bin(features)
        score = np.zeros(len(labels))
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, weights * (labels - chance), weights * chance * (1 - chance) + 1e-9, rate)
            self.trees.append(tree)
            score += self._follow(tree, binned)

    def _bin(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, column, "right") for cuts, column in zip(self.cuts, features.T)], 1).astype(np.int64)

    def _grow(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, width = binned.shape
        columns, bins, place = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, BINS), np.zeros(rows, int)
        for level in range(self.depth):
            nodes = 2**level
            gains = np.full((nodes, width, BINS), -1.0)
            for column in range(width):
                key = place * BINS + binned[:, column]
                g = np.bincount(key, slope, nodes * BINS).reshape(nodes, BINS).cumsum(1)
                h = np.bincount(key, curve, nodes * BINS).reshape(nodes, BINS).cumsum(1)
                value = lambda a, b: a * a / (b + 1)
                gains[:, column] = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
            best = gains.reshape(nodes, -1).argmax(1)
            at = nodes - 1 + np.arange(nodes)
            columns[at], bins[at] = best // BINS, best % BINS
            own = nodes - 1 + place
            place = place * 2 + (binned[np.arange(rows), columns[own]] > bins[own])
        leaves = 2**self.depth
        return columns, bins, rate * np.bincount(place, slope, leaves) / (np.bincount(place, curve, leaves) + 1)

    def _follow(self, tree: tuple[np.ndarray, np.ndarray, np.ndarray], binned: np.ndarray) -> np.ndarray:
        columns, bins, values = tree
        place, rows = np.zeros(len(binned), int), np.arange(len(binned))
        for level in range(self.depth):
            own = 2**level - 1 + place
            place = place * 2 + (binned[rows, columns[own]] > bins[own])
        return values[place]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        binned = self._bin(features)
        return sum((self._follow(tree, binned) for tree in self.trees), np.zeros(len(features)))
