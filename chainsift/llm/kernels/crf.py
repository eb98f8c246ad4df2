"""A binary linear-chain conditional random field (CRF), batched over sequences.

Sequences are concatenated along the first axis, and ``lengths`` gives the length of each.
"""

from typing import NamedTuple

import numpy as np

from chainsift.llm.kernels.adam import Adam
from chainsift.llm.kernels.arrays import lengths_to_offsets, ragged_indices

_STEPS, _RATE, _PENALTY = 150, 0.1, 1e-3


def _normalise(scores: np.ndarray) -> np.ndarray:
    return scores / (scores[:, :1] + scores[:, 1:])


def _pass_messages(
    potentials: np.ndarray,
    transitions: np.ndarray,
    pos: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Compute forward or backward messages, traversing each sequence from its endpoint ``pos``."""
    messages = np.ones_like(potentials)
    while (active := lengths > 1).any():
        pos, lengths = pos[active], lengths[active] - 1
        messages[pos + step] = _normalise(
            (messages[pos] * potentials[pos]) @ transitions
        )
        pos = pos + step
    return messages


class ChainField(NamedTuple):
    """CRF model. ``weights`` has one column each for the previous, current and next position."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each position's emission log-odds for label 1, from its feature window."""
        previous, current, following = (features @ self.weights).T
        non_initial = np.flatnonzero(ragged_indices(lengths)[1])
        current[non_initial] += previous[non_initial - 1]
        current[non_initial - 1] += following[non_initial]
        return current

    def _forward_backward(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        scores = self.emissions(features, lengths)
        potentials = np.exp(-np.logaddexp(0, np.column_stack([scores, -scores])))
        transitions = np.exp(self.transitions)
        offsets = lengths_to_offsets(lengths)
        forward = _pass_messages(potentials, transitions, offsets[:-1], lengths, 1)
        backward = _pass_messages(
            potentials, transitions.T, offsets[1:] - 1, lengths, -1
        )
        return [forward, potentials, backward]

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        return _normalise(np.prod(self._forward_backward(features, lengths), axis=0))[
            :, 1
        ]

    def gradient(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "ChainField":
        """Compute the negative log-likelihood gradient: expected minus observed counts."""
        forward, potentials, backward = self._forward_backward(features, lengths)
        non_initial = np.flatnonzero(ragged_indices(lengths)[1])

        errors = np.zeros((len(labels), 3))
        errors[:, 1] = _normalise(forward * potentials * backward)[:, 1] - labels
        errors[non_initial - 1, 0], errors[non_initial, 2] = (
            errors[non_initial, 1],
            errors[non_initial - 1, 1],
        )

        transitions = np.exp(self.transitions)
        left = (forward * potentials)[non_initial - 1]
        right = (potentials * backward)[non_initial]
        totals = ((left @ transitions) * right).sum(axis=1, keepdims=True)
        observed = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        ).reshape(2, 2)
        return ChainField(
            features.T @ errors, (left / totals).T @ right * transitions - observed
        )

    @classmethod
    def fitted(
        cls, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "ChainField":
        """Fit a CRF by maximum likelihood with L2 regularisation."""
        model = cls(np.zeros((features.shape[1], 3)), np.zeros((2, 2)))
        optimiser = Adam(model)
        num_positions = max(len(labels), 1)
        for step in range(_STEPS):
            grads = model.gradient(features, lengths, labels)
            penalised = [
                grad / num_positions + _PENALTY * param
                for grad, param in zip(grads, model)
            ]
            optimiser.descend(penalised, _RATE * (1 - step / _STEPS))
        return model
