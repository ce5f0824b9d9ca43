"""A bidirectional gated recurrent unit (GRU) network for per-byte classification."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Right-pads each window. It has no weights, so the backward hidden state stays zero over padding.
PADDING = 256
_VOCAB_SIZE = PADDING + 1


class ByteGru(NamedTuple):
    """The network's weights, or gradients of the same shapes.

    The three gates are update, reset and candidate; the two directions are forward and backward.
    Methods take ``windows`` of symbols, shaped (position, window).
    """

    inputs: np.ndarray  # gate, direction, byte, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    output: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1

    @classmethod
    def random(cls, units: int, num_classes: int, rng: np.random.Generator) -> ByteGru:
        """Create a network with randomly initialized weights."""
        shapes = (
            (3, 2, PADDING, units),
            (3, 2, units, units),
            (2, num_classes, units),
            (num_classes, 1),
        )
        std = 0.5 / np.sqrt(units)
        return cls(*(rng.normal(0, std, shape).astype(np.float32) for shape in shapes))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities at each position, shaped (position, class, window)."""
        return self._classify(self._read(_get_bidirectional_indices(windows)))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean per-byte cross-entropy through time, with one label per window."""
        input_ids = _get_bidirectional_indices(windows)
        gate_cache = []
        states = self._read(input_ids, gate_cache)
        is_byte = (windows != PADDING)[:, None]
        grad_logits = self._classify(states)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= is_byte / is_byte.sum()
        grad_logits_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_logits_by_direction.mT @ self.output

        grad_inputs = np.empty((len(input_ids), 3, *states.shape[1:]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(len(input_ids))):
            (update, reset, candidate), hidden_proj = gate_cache[step]
            grad_state += grad_from_output[step]
            grad_gates = grad_inputs[step]
            grad_gates[0] = (
                grad_state * (candidate - states[step]) * 2 * update * (1 - update)
            )
            grad_gates[2] = grad_state * update * (1 - candidate**2)
            grad_gates[1] = grad_gates[2] * hidden_proj * 2 * reset * (1 - reset)
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[2] *= reset
            grad_recurrent += states[step].mT @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ self.recurrent.mT
            ).sum(axis=0)
        return [
            _sum_by_byte(grad_inputs, input_ids),
            grad_recurrent,
            (grad_logits_by_direction @ states[1:]).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Take one Adam step, in place, for each learning rate and batch of labelled windows."""
        first_moments = [np.zeros_like(weights) for weights in self]
        second_moments = [np.zeros_like(weights) for weights in self]
        for step, (learning_rate, batch) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            gradients = self.gradients(*batch)
            clip_divisor = max(
                1.0, float(np.sqrt(sum((grad**2).sum() for grad in gradients)))
            )
            for weights, gradient, m, v in zip(
                self, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient / clip_divisor - m)
                v += 0.01 * ((gradient / clip_divisor) ** 2 - v)
                denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-6
                weights -= learning_rate * m / (1 - 0.9**step) / denominator

    def _read(
        self, input_ids: np.ndarray, gate_cache: list | None = None
    ) -> np.ndarray:
        """Return the hidden states of both directions, starting with the initial zero state.

        If given, ``gate_cache`` collects each step's gate activations for backpropagation.
        """
        units = self.recurrent.shape[-1]
        embeddings = np.pad(self.inputs, [(0, 0), (0, 0), (0, 1), (0, 0)]).reshape(
            3, -1, units
        )
        states = np.empty(
            (len(input_ids) + 1, *input_ids.shape[1:], units), embeddings.dtype
        )
        states[0] = 0
        for step_ids, state, next_state in zip(input_ids, states, states[1:]):
            gates = embeddings.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster in NumPy.
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= update
            next_state += state
            if gate_cache is not None:
                gate_cache.append((gates, hidden_proj[2]))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        logits_by_direction = self.output @ states[1:].mT
        scores = logits_by_direction[:, 0] + logits_by_direction[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def build_padded_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Stack byte ranges of ``data`` into a padded batch, shaped (position, window)."""
    position = np.arange(sizes.max())[:, None]
    return np.where(
        position < sizes, data.take(starts + position, mode="clip"), np.intp(PADDING)
    )


def _get_bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return indices into the input embedding table, shaped (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1)


def _sum_by_byte(grad_inputs: np.ndarray, input_ids: np.ndarray) -> np.ndarray:
    units = grad_inputs.shape[-1]
    rows = input_ids[:, None] + 2 * _VOCAB_SIZE * np.arange(3)[:, None, None]
    flat_indices = rows[..., None] * units + np.arange(units)
    sums = np.bincount(
        flat_indices.ravel(), grad_inputs.ravel(), 6 * _VOCAB_SIZE * units
    )
    return sums.reshape(3, 2, _VOCAB_SIZE, units)[:, :, :PADDING].astype(
        grad_inputs.dtype
    )
