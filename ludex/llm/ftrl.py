"""Follow-the-regularised-leader updates with elastic-net penalties, for sparse linear models."""

from __future__ import annotations

import numpy as np


class Leader:
    """Per-coordinate FTRL-proximal state of a weight table with one row per feature.

    ``l1`` sets the weights of features with little evidence to exactly zero, ``l2`` shrinks the
    rest; ``rate`` and ``ease`` give the step of a coordinate, rate / (ease + sqrt(sum of g^2)).
    """

    def __init__(self, features: int, outputs: int, rate: float, l1: float, l2: float, ease: float = 1.0):
        self.z = np.zeros((features, outputs))
        self.n = np.zeros((features, outputs))
        self.rate, self.l1, self.l2, self.ease = rate, l1, l2, ease

    def weights(self, rows=slice(None)) -> np.ndarray:
        z = self.z[rows]
        step = (self.ease + np.sqrt(self.n[rows])) / self.rate + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / step

    def update(self, rows: np.ndarray, gradient: np.ndarray, weights: np.ndarray) -> None:
        """Add one example's gradient; ``rows`` must be distinct and ``weights`` their current values."""
        n = self.n[rows]
        grown = n + gradient * gradient
        self.z[rows] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.rate * weights
        self.n[rows] = grown
