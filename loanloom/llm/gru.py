"""A byte-level bidirectional GRU (Cho et al., 2014), implemented and trained in NumPy.

Inputs are arrays of shape (position, sequence), right-padded with ``PADDING``. Both directions
are computed in the same step, using an extra direction axis on every array.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256
_N_SYMBOLS = 257


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function in place."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.reciprocal(values, out=values)


def _bidirectional_indices(tokens: np.ndarray) -> np.ndarray:
    """Return the row index into ``ByteGru.inputs`` for each (step, direction, sequence)."""
    return np.stack((tokens, tokens[::-1] + _N_SYMBOLS), axis=1).astype(np.intp)


class ByteGru(NamedTuple):
    """GRU weights or their gradients. The gate axis is ordered reset, update, candidate.

    The input weights for ``PADDING`` are fixed at zero, so the backward hidden state stays zero across the padding.
    """

    inputs: np.ndarray  # (gate, direction and symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def random(
        cls, n_classes: int, n_units: int, rng: np.random.Generator
    ) -> "ByteGru":
        inputs = rng.normal(0, 0.1, (3, 2 * _N_SYMBOLS, n_units))
        # Bias the update gate toward the previous state to reduce vanishing gradients.
        inputs[1] += 1.5
        inputs[:, PADDING::_N_SYMBOLS] = 0
        recurrent = rng.normal(0, 0.5 / np.sqrt(n_units), (3, 2, n_units, n_units))
        output = rng.normal(0, 1 / np.sqrt(n_units), (2, n_classes, n_units))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, output, np.zeros((n_classes, 1)))
            )
        )

    def _states(
        self, indices: np.ndarray, gate_cache: list | None = None
    ) -> np.ndarray:
        """Return hidden states (step, direction, sequence, unit), zero state first. Record gates in ``gate_cache`` if given."""
        states = np.zeros(
            (len(indices) + 1, *indices.shape[1:], self.inputs.shape[-1]),
            self.inputs.dtype,
        )
        for step, step_indices in enumerate(indices):
            input_proj = self.inputs.take(step_indices, axis=1)
            hidden_proj = states[step] @ self.recurrent
            reset, update = _sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
            if gate_cache is not None:
                gate_cache.append((reset, update, candidate, hidden_proj[2]))
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states[1:].swapaxes(-1, -2)
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, sequence), zeroed at padded positions."""
        return (
            self._softmax(self._states(_bidirectional_indices(tokens)))
            * (tokens != PADDING)[:, None]
        )

    def gradient(self, tokens: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Backpropagate through time. The loss is cross-entropy averaged within each sequence, then over the batch."""
        indices = _bidirectional_indices(tokens)
        gate_cache = []
        states = self._states(indices, gate_cache)
        token_mask = tokens != PADDING
        d_logits = self._softmax(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (token_mask / token_mask.sum(axis=0) / len(labels))[:, None]
        d_direction_logits = np.stack((d_logits, d_logits[::-1]), axis=1)
        d_step_outputs = d_direction_logits.swapaxes(-1, -2) @ self.output

        d_input_proj = np.empty((3, *d_step_outputs.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for step, (reset, update, candidate, candidate_hidden_proj) in reversed(
            list(enumerate(gate_cache))
        ):
            d_state += d_step_outputs[step]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
            d_input_proj[:, step] = d_reset, d_update, d_candidate
            d_hidden_proj = np.array((d_reset, d_update, d_candidate * reset))
            d_recurrent += states[step].swapaxes(-1, -2) @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(-1, -2)
            ).sum(axis=0)

        n_units = states.shape[-1]
        flat_indices = (indices[..., None] * n_units + np.arange(n_units)).ravel()
        grads_by_gate = [
            np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_input_proj
        ]
        d_inputs = np.reshape(grads_by_gate, self.inputs.shape)
        d_inputs[:, PADDING::_N_SYMBOLS] = 0
        return ByteGru(
            d_inputs,
            d_recurrent,
            (d_direction_logits @ states[1:]).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )


def train(
    tokens: np.ndarray, labels: np.ndarray, n_units: int, n_steps: int, seed: int
) -> ByteGru:
    """Train a network with Adam on mini-batches of 64 sequences, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = ByteGru.random(len(class_counts), n_units, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batches = rng.choice(
        len(labels), (n_steps, 64), p=1 / class_counts[labels] / len(class_counts)
    )
    for step, batch in enumerate(batches, 1):
        learning_rate = 0.03 * min(1.0, 2 * (1 - (step - 1) / n_steps))
        grads = network.gradient(tokens[:, batch], labels[batch])
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return network
