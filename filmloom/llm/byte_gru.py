"""A bidirectional GRU that predicts class probabilities for every byte of a window.

Windows are the columns of an array of shape (positions, windows), padded with `PADDING`. Both directions are
stacked along one axis, so each time step takes only a few vectorized operations for the whole batch.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

PADDING = 256

_HALF = np.float32(0.5)
# This input saturates the update gate so that padding leaves the hidden state unchanged.
_GATE_SATURATION = 50.0


@dataclass
class ByteGru:
    """Byte-level GRU weights. The gate axis is ordered as update gate, reset gate, candidate state."""

    inputs: np.ndarray  # (direction, gate, token)
    recurrent: np.ndarray  # (direction, gate, state)
    outputs: np.ndarray  # (direction, class, state)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def random(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        inputs = sample_normal(0.1, 2, 3 * hidden_size, PADDING + 1)
        # Bias the update gates so that units start with different time scales, from one character to a few words.
        inputs[:, :hidden_size] += np.linspace(-1, 3, hidden_size, dtype=np.float32)[
            :, None
        ]
        inputs[:, :hidden_size, PADDING] = _GATE_SATURATION
        recurrent, outputs = (
            sample_normal(hidden_size**-0.5, 2, rows, hidden_size)
            for rows in (3 * hidden_size, num_classes)
        )
        return cls(inputs, recurrent, outputs, sample_normal(0, num_classes, 1))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (positions, classes, windows), with zeros at padded positions."""
        return self._probabilities(self._states(windows), windows)

    def fit(
        self,
        minibatches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        rate: float,
    ) -> None:
        """Train with Adam on `(windows, label per window)` minibatches, decaying the learning rate linearly to zero."""
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self.weights] for _ in range(2)
        )
        for step, (windows, labels) in zip(range(1, steps + 1), minibatches):
            gradients = self.gradients(windows, labels)
            clip_factor = max(
                1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
            )
            step_size = (
                rate
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, gradient, first_moment, second_moment in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient / clip_factor - first_moment)
                second_moment += 0.01 * ((gradient / clip_factor) ** 2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean per-byte cross-entropy through time. Return one gradient per array in `weights`."""
        hidden_size = self.recurrent.shape[-1]
        activations: list[tuple[np.ndarray, ...]] = []
        states = self._states(windows, activations)
        is_byte = windows != PADDING
        grad_logits = self._probabilities(states, windows)
        grad_logits[:, labels, np.arange(len(labels))] -= is_byte
        grad_logits = _stack_bidirectional(grad_logits / int(is_byte.sum()))

        grad_from_outputs = self.outputs.mT @ grad_logits
        grad_input_proj = np.empty(
            (len(windows), 2, 3 * hidden_size, len(labels)), states.dtype
        )
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_state = np.zeros_like(states[0])
        for t in reversed(range(len(windows))):
            update, reset, candidate, hidden_proj = activations[t]
            grad_state += grad_from_outputs[t]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = grad_state * (states[t] - candidate) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            np.concatenate(
                [grad_update, grad_reset, grad_candidate],
                axis=1,
                out=grad_input_proj[t],
            )
            np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset],
                axis=1,
                out=grad_hidden_proj[t],
            )
            grad_state = grad_state * update + self.recurrent.mT @ grad_hidden_proj[t]

        row_indices = np.arange(6 * hidden_size).reshape(2, 3 * hidden_size, 1)
        flat_indices = (
            row_indices * (PADDING + 1) + _stack_bidirectional(windows)[:, :, None]
        )
        return [
            np.bincount(
                flat_indices.ravel(), grad_input_proj.ravel(), self.inputs.size
            ).reshape(self.inputs.shape),
            (grad_hidden_proj @ states[:-1].mT).sum(axis=0),
            (grad_logits @ states[1:].mT).sum(axis=0),
            grad_logits[:, 0].sum(axis=(0, 2))[:, None],
        ]

    def _states(
        self, windows: np.ndarray, activations: list | None = None
    ) -> np.ndarray:
        """Return hidden states of shape (1 + steps, direction, state, windows), in each direction's processing order."""
        hidden_size = self.recurrent.shape[-1]
        states = np.empty(
            (len(windows) + 1, 2, hidden_size, windows.shape[1]), self.inputs.dtype
        )
        states[0] = 0
        input_proj = np.empty((2, 3 * hidden_size, windows.shape[1]), self.inputs.dtype)
        for t, tokens in enumerate(_stack_bidirectional(windows)):
            for direction in range(2):
                np.take(
                    self.inputs[direction],
                    tokens[direction],
                    axis=1,
                    out=input_proj[direction],
                    mode="clip",
                )
            hidden_proj = self.recurrent @ states[t]
            gates = _sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            hidden_proj = hidden_proj[:, 2 * hidden_size :]
            candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * hidden_proj)
            np.add(candidate, update * (states[t] - candidate), out=states[t + 1])
            if activations is not None:
                activations.append((update, reset, candidate, hidden_proj))
        return states

    def _probabilities(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states[1:]
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= _HALF
    np.tanh(values, out=values)
    values *= _HALF
    values += _HALF
    return values
