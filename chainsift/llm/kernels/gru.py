"""A bidirectional GRU with attention pooling, including its backward pass.

Inputs have shape (step, feature, window), so every operation is vectorised across windows.
``mask`` is false for padding steps in short windows; these leave the hidden state unchanged and get
zero attention. Both directions are computed together along an axis of length 2.
"""

from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _stack_directions(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)


def _merge_directions(directions: np.ndarray) -> np.ndarray:
    return directions[:, 0] + directions[::-1, 1]


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum outer products over steps and windows, separately for each direction."""
    return (left @ right.mT).sum(axis=0)


class Network(NamedTuple):
    """GRU model. Rows of the first three arrays are ordered: reset gate, update gate, candidate.

    ``heads`` projects each step's hidden state to an attention score and a per-step logit.
    """

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    heads: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, input_size: int, units: int, rng: np.random.Generator) -> "Network":
        shapes = (
            (2, 3 * units, input_size),
            (2, 3 * units, units),
            (2, 3 * units, 1),
            (2, 2, units),
            1,
        )
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    def _states(
        self, inputs: np.ndarray, mask: np.ndarray, cache: list | None
    ) -> np.ndarray:
        """Return the initial and per-step hidden states. Save activations to ``cache`` if given."""
        units = self.from_state.shape[2]
        states = np.zeros((len(inputs) + 1, 2, units, inputs.shape[2]), inputs.dtype)
        for step, (x_t, mask_t) in enumerate(
            zip(_stack_directions(inputs), _stack_directions(mask))
        ):
            x_proj = self.from_input @ x_t + self.gate_bias
            h_proj = self.from_state @ states[step]
            gates = sigmoid(x_proj[:, :-units] + h_proj[:, :-units])
            reset = gates[:, :units]
            update = gates[:, units:] * mask_t[:, None]
            candidate = np.tanh(x_proj[:, -units:] + reset * h_proj[:, -units:])
            states[step + 1] = states[step] + update * (candidate - states[step])
            if cache is not None:
                cache.append((reset, update, candidate, h_proj[:, -units:]))
        return states

    def _attend(
        self, states: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores, step_logits = _merge_directions(self.heads @ states[1:]).swapaxes(0, 1)
        scores = np.where(mask, scores, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        return attention / attention.sum(axis=0), step_logits + self.bias

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each window."""
        attention, step_logits = self._attend(self._states(inputs, mask, None), mask)
        return (attention * step_logits).sum(axis=0)

    def gradient(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple["Network", np.ndarray]:
        """Compute gradients of the mean log loss with respect to the parameters and the inputs."""
        cache: list[tuple[np.ndarray, ...]] = []
        states = self._states(inputs, mask, cache)
        attention, step_logits = self._attend(states, mask)
        logits = (attention * step_logits).sum(axis=0)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(inputs.dtype)
        d_step_logits = attention * d_logits
        d_head = _stack_directions(
            np.stack([d_step_logits * (step_logits - logits), d_step_logits], axis=1)
        )

        d_state = np.zeros_like(states[0])
        d_x_proj = []
        d_h_proj = []
        for step, (reset, update, candidate, h_proj) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + self.heads.mT @ d_head[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_x_proj.append(np.hstack([d_reset, d_update, d_candidate]))
            d_h_proj.append(np.hstack([d_reset, d_update, d_candidate * reset]))
            d_state = d_state * (1 - update) + self.from_state.mT @ d_h_proj[-1]

        d_x_proj = np.stack(d_x_proj[::-1])
        d_h_proj = np.stack(d_h_proj[::-1])
        grads = Network(
            _outer_sum(d_x_proj, _stack_directions(inputs)),
            _outer_sum(d_h_proj, states[:-1]),
            d_x_proj.sum(axis=(0, 3))[..., None],
            _outer_sum(d_head, states[1:]),
            d_logits.sum(keepdims=True),
        )
        return grads, _merge_directions(self.from_input.mT @ d_x_proj)
