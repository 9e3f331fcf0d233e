"""Adam optimiser for the small models trained with NumPy."""

import numpy as np


class Adam:
    """Adam optimiser that updates the given weight arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self.means = {name: np.zeros_like(array) for name, array in weights.items()}
        self.squares = {name: np.zeros_like(array) for name, array in weights.items()}
        self.steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
