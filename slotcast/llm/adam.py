"""Adam optimizer for the small NumPy networks."""

import numpy as np

Weights = dict[str, np.ndarray]


class Adam:
    """Adam with standard hyperparameters (Kingma and Ba 2015). Updates the named weight arrays in place."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.means = {name: np.zeros_like(array) for name, array in weights.items()}
        self.squares = {name: np.zeros_like(array) for name, array in weights.items()}
        self.steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        self.steps += 1
        lr *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self.weights[name] -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
