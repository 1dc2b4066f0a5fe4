"""Weight initialisation and the Adam optimiser for the small neural networks."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Sample normally distributed weights scaled by ``1 / sqrt(fan_in)``, where fan-in is the last dimension."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments: dict[str, np.ndarray] = {}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update to the weights that have an entry in ``gradients``."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            if name not in self._moments:
                self._moments[name] = np.zeros((2, *gradient.shape), np.float32)
            first_moment, second_moment = self._moments[name]
            # The epsilon keeps the moments of unused weights from decaying to subnormal floats, which are slow.
            gradient = gradient + np.float32(1e-15)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
