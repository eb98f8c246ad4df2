"""The Adam optimiser (Kingma and Ba, ICLR 2015), with default hyperparameters."""

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


class Adam:
    """Updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (array, np.zeros_like(array), np.zeros_like(array)) for array in parameters
        ]
        self._steps = 0

    def descend(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        for (parameter, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += (1 - _MEAN_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SQUARE_DECAY) * (gradient**2 - exp_avg_sq)
            parameter -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + _EPSILON)
