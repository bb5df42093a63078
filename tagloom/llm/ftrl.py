"""Sparse logistic regression trained with FTRL-Proximal (McMahan et al. 2013)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rates ``alpha / (beta + sqrt(n))``.

    As in the paper, ``n`` is the sum of squared gradients and ``z`` is the adjusted gradient sum.
    A weight is exactly zero until ``abs(z)`` exceeds ``l1``. ``seed`` controls the row shuffling.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    epochs: int = 4
    seed: int = 0

    def _weights(self, z: np.ndarray, n: np.ndarray, l1: np.ndarray) -> np.ndarray:
        denominator = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return (np.clip(z, -l1, l1) - z) / denominator

    def fit(
        self,
        indices: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, float]:
        """Fit CSR rows and return the weights and intercept. Indices must be unique within a row."""
        intercept_index = int(indices.max(initial=-1)) + 1
        z = np.zeros(intercept_index + 1)
        n = np.zeros(intercept_index + 1)
        l1 = np.append(np.full(intercept_index, self.l1), 0)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for row in rng.permutation(len(labels)).tolist():
                row_slice = slice(offsets[row], offsets[row + 1])
                active = np.append(indices[row_slice], intercept_index)
                inputs = np.append(values[row_slice], 1)
                z_old, n_old = z[active], n[active]
                weights = self._weights(z_old, n_old, l1[active])
                gradient = (
                    0.5 + 0.5 * math.tanh(weights @ inputs / 2) - labels[row]
                ) * inputs
                n_new = n_old + gradient**2
                sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha
                z[active], n[active] = z_old + gradient - sigma * weights, n_new
        weights = self._weights(z, n, l1)
        return weights[:-1], float(weights[-1])
