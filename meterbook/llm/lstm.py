"""A bidirectional LSTM that outputs one logit per sequence element."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterbook.llm.training import sigmoid


class BiLstm:
    """A BiLSTM over sequences concatenated as the rows of one matrix and delimited by ``offsets``.

    All sequences are processed together, sorted by descending length, so no padding is needed. The
    output layer takes the hidden states of both directions and a skip connection from the input.
    """

    def __init__(
        self, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.from_input = init_weights(2, input_size, 4 * hidden_size)
        self.from_state = init_weights(2, hidden_size, 4 * hidden_size)
        self.to_output = init_weights(2 * hidden_size + input_size)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.from_input, self.from_state, self.to_output]

    def odds(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        states = [
            self._read(features, offsets, direction).states for direction in (0, 1)
        ]
        return np.hstack([*states, features]) @ self.to_output

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list:
        """Return the cross-entropy gradients for ``parameters``. NaN labels are masked out."""
        caches = [self._read(features, offsets, direction) for direction in (0, 1)]
        output_features = np.hstack([*(cache.states for cache in caches), features])
        logit_grads = np.nan_to_num(
            sigmoid(output_features @ self.to_output) - labels
        ) / len(features)
        output_weights = self.to_output[: -features.shape[1]].reshape(2, -1)
        gate_grads = [
            cache.back_through_time(np.outer(logit_grads, w_output), w_recurrent)
            for cache, w_output, w_recurrent in zip(
                caches, output_weights, self.from_state
            )
        ]
        return [
            np.stack([features.T @ grad for grad in gate_grads]),
            np.stack(
                [
                    cache.states_before.T @ grad
                    for cache, grad in zip(caches, gate_grads)
                ]
            ),
            output_features.T @ logit_grads,
        ]

    def _read(
        self, features: np.ndarray, offsets: np.ndarray, direction: int
    ) -> _DirectionCache:
        hidden_size = self.from_state.shape[1]
        gates = features @ self.from_input[direction]
        buffers = np.zeros((4, len(features), hidden_size), gates.dtype)
        cache = _DirectionCache(_steps(offsets, direction), gates, *buffers)
        state = cell = np.zeros((len(offsets), hidden_size), gates.dtype)
        for step in cache.steps:
            cache.states_before[step] = state = state[: len(step)]
            cache.cells_before[step] = cell = cell[: len(step)]
            gates[step] = activations = sigmoid(
                gates[step] + state @ self.from_state[direction]
            )
            input_gate, forget_gate, output_gate, candidate = activations.reshape(
                -1, 4, hidden_size
            ).swapaxes(0, 1)
            cache.cells[step] = cell = forget_gate * cell + input_gate * (
                2 * candidate - 1
            )
            cache.states[step] = state = output_gate * np.tanh(cell)
        return cache


@dataclass(frozen=True)
class _DirectionCache:
    """Forward-pass activations for one direction, plus the row indices of each time step."""

    steps: list[np.ndarray]
    gates: np.ndarray
    states: np.ndarray
    cells: np.ndarray
    states_before: np.ndarray
    cells_before: np.ndarray

    def back_through_time(
        self, state_grads: np.ndarray, recurrent_weights: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the output layer's hidden-state gradients to the gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = np.split(
            self.gates, 4, axis=1
        )
        tanh_cells = np.tanh(self.cells)
        dstate_dcell = output_gate * (1 - tanh_cells**2)
        gate_grads = np.hstack(
            [2 * candidate - 1, self.cells_before, tanh_cells, 2 * input_gate]
        )
        gate_grads *= self.gates * (1 - self.gates)
        next_state_grad = next_cell_grad = np.zeros(
            (0, len(recurrent_weights)), gate_grads.dtype
        )
        for step in reversed(self.steps):
            state_grad = state_grads[step]
            state_grad[: len(next_state_grad)] += next_state_grad
            cell_grad = state_grad * dstate_dcell[step]
            cell_grad[: len(next_cell_grad)] += next_cell_grad
            gate_grads[step] *= np.hstack([cell_grad, cell_grad, state_grad, cell_grad])
            next_state_grad = gate_grads[step] @ recurrent_weights.T
            next_cell_grad = cell_grad * forget_gate[step]
        return gate_grads


def _steps(offsets: np.ndarray, direction: int) -> list[np.ndarray]:
    """Return, for each time step, the row index of every sequence that is still active."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    start_rows = (offsets[1:] - 1 if direction else offsets[:-1])[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    return [
        start_rows[:count] + (-t if direction else t)
        for t, count in enumerate(active_counts)
    ]
