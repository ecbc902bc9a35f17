"""Shared training utilities for the small NumPy models."""

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates named parameter arrays in place."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self._parameters = parameters
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step using ``gradients``."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            self._parameters[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax of ``scores`` along ``axis``."""
    weights = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return weights / weights.sum(axis=axis, keepdims=True)
