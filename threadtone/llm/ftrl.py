"""Sparse logistic regression with FTRL-Proximal (follow-the-regularized-leader; McMahan et al., 2013)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse feature vector: unique feature indices and their values.
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    A weight is exactly 0 while the magnitude of its accumulated gradient is at most ``l1``. The bias has no L1 penalty.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    epochs: int = 6

    def fit(
        self, examples: Sequence[Example], labels: np.ndarray, num_features: int
    ) -> tuple[np.ndarray, float]:
        """Fit and return ``num_features`` weights and the bias, which is initialized to the log odds of ``labels``."""
        examples = [
            (np.append(indices, num_features), np.append(values, np.float32(1)))
            for indices, values in examples
        ]
        z = np.zeros(num_features + 1)
        n = np.zeros(num_features + 1)
        l1 = np.append(np.full(num_features, self.l1), 0.0)
        prior = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(examples)):
                indices, values = examples[row]
                old_z, old_n = z[indices], n[indices]
                weights = self._weights(old_z, old_n, l1[indices])
                gradient = (logistic(prior + weights @ values) - labels[row]) * values
                n[indices] = new_n = old_n + gradient**2
                z[indices] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )
        weights = self._weights(z, n, l1)
        return weights[:num_features], prior + float(weights[num_features])

    def _weights(self, z: np.ndarray, n: np.ndarray, l1: np.ndarray) -> np.ndarray:
        return np.copysign(np.maximum(np.abs(z) - l1, 0), -z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def logistic(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert ``log_odds`` to a probability with an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
