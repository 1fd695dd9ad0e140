"""A bidirectional LSTM for binary sequence labelling, implemented in NumPy.

Sequences are packed into one matrix and processed together by timestep, so no padding is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from tallypress.llm.arrays import timestep_indices, sigmoid

Parameters = dict[str, np.ndarray]
# Item features, item labels and sequence lengths.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]

_DIRECTIONS = ("forward", "backward")


def _lstm_forward(
    inputs: np.ndarray,
    recurrent_weights: np.ndarray,
    timesteps: Sequence[np.ndarray],
    cache: list | None,
) -> np.ndarray:
    """Compute each item's hidden state from its input projection. ``cache``, if given, stores activations for backprop."""
    hidden_size = len(recurrent_weights)
    states = np.empty((len(inputs), hidden_size), inputs.dtype)
    hidden = cell = np.zeros_like(states)
    for indices in timesteps:
        prev_hidden = hidden[: len(indices)]
        prev_cell = cell[: len(indices)]
        preactivation = inputs[indices] + prev_hidden @ recurrent_weights
        gates = sigmoid(preactivation[:, : 3 * hidden_size])
        candidate = np.tanh(preactivation[:, 3 * hidden_size :])
        cell = (
            gates[:, :hidden_size] * prev_cell
            + gates[:, hidden_size : 2 * hidden_size] * candidate
        )
        tanh_cell = np.tanh(cell)
        states[indices] = hidden = gates[:, 2 * hidden_size :] * tanh_cell
        if cache is not None:
            cache.append((indices, prev_hidden, prev_cell, gates, candidate, tanh_cell))
    return states


def _lstm_backward(
    d_states: np.ndarray, recurrent_weights: np.ndarray, cache: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of :func:`_lstm_forward` with respect to its inputs and recurrent weights."""
    hidden_size = len(recurrent_weights)
    d_inputs = np.empty((len(d_states), 4 * hidden_size), d_states.dtype)
    prev_states = np.empty_like(d_states)
    d_hidden_next = np.zeros_like(d_states)
    d_cell_next = np.zeros_like(d_states)
    for indices, prev_hidden, prev_cell, gates, candidate, tanh_cell in reversed(cache):
        n_active = len(indices)
        d_hidden = d_states[indices] + d_hidden_next[:n_active]
        d_cell = d_cell_next[:n_active] + d_hidden * gates[:, 2 * hidden_size :] * (
            1 - tanh_cell**2
        )
        d_gates = (
            np.hstack([d_cell * prev_cell, d_cell * candidate, d_hidden * tanh_cell])
            * gates
            * (1 - gates)
        )
        d_inputs[indices] = d_preactivation = np.hstack(
            [
                d_gates,
                d_cell * gates[:, hidden_size : 2 * hidden_size] * (1 - candidate**2),
            ]
        )
        prev_states[indices] = prev_hidden
        d_hidden_next[:n_active], d_cell_next[:n_active] = (
            d_preactivation @ recurrent_weights.T,
            d_cell * gates[:, :hidden_size],
        )
    return d_inputs, prev_states.T @ d_inputs


@dataclass(frozen=True)
class SequenceLabeller:
    """A feature embedding, a forward and a backward LSTM, and a logistic output layer over all three."""

    parameters: Parameters

    @classmethod
    def untrained(
        cls,
        n_features: int,
        rng: np.random.Generator,
        embedding: int = 32,
        hidden: int = 16,
    ) -> Self:
        """Initialise a model with small random weights and a forget gate bias of 1."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        parameters = {
            "embed": init_weights(n_features, embedding),
            "embed_bias": np.zeros(embedding),
        }
        parameters |= {
            "output": init_weights(embedding + 2 * hidden),
            "output_bias": np.zeros(1),
        }
        for direction in _DIRECTIONS:
            parameters[f"{direction}_input"] = init_weights(embedding, 4 * hidden)
            parameters[f"{direction}_recurrent"] = init_weights(hidden, 4 * hidden)
            parameters[f"{direction}_bias"] = np.repeat([1.0, 0.0, 0.0, 0.0], hidden)
        return cls(
            {name: values.astype(np.float32) for name, values in parameters.items()}
        )

    def _layers(
        self, features: np.ndarray, lengths: np.ndarray, caches: dict[str, list]
    ) -> list[np.ndarray]:
        weights = self.parameters
        layers = [np.maximum(features @ weights["embed"] + weights["embed_bias"], 0)]
        for direction in _DIRECTIONS:
            inputs = (
                layers[0] @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
            )
            timesteps = timestep_indices(lengths, backwards=direction == "backward")
            layers.append(
                _lstm_forward(
                    inputs,
                    weights[f"{direction}_recurrent"],
                    timesteps,
                    caches.get(direction),
                )
            )
        return layers

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each item, given its whole sequence."""
        activations = np.hstack(self._layers(features, lengths, {}))
        return sigmoid(
            activations @ self.parameters["output"] + self.parameters["output_bias"]
        )

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> Parameters:
        """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
        weights = self.parameters
        caches = {direction: [] for direction in _DIRECTIONS}
        layers = self._layers(features, lengths, caches)
        activations = np.hstack(layers)
        d_logits = (
            sigmoid(activations @ weights["output"] + weights["output_bias"]) - labels
        ) / len(labels)
        gradients = {
            "output": d_logits @ activations,
            "output_bias": d_logits.sum(keepdims=True),
        }
        split_indices = np.cumsum([layer.shape[1] for layer in layers[:-1]])
        d_embedded, *d_directions = np.split(
            np.outer(d_logits, weights["output"]), split_indices, axis=1
        )
        for direction, d_states in zip(_DIRECTIONS, d_directions):
            d_inputs, d_recurrent = _lstm_backward(
                d_states, weights[f"{direction}_recurrent"], caches[direction]
            )
            gradients[f"{direction}_input"] = layers[0].T @ d_inputs
            gradients[f"{direction}_recurrent"] = d_recurrent
            gradients[f"{direction}_bias"] = d_inputs.sum(axis=0)
            d_embedded = d_embedded + d_inputs @ weights[f"{direction}_input"].T
        d_embedded = d_embedded * (layers[0] > 0)
        return gradients | {
            "embed": features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
        }

    def train(
        self, next_batch: Callable[[], Batch], steps: int, learning_rate: float = 0.02
    ) -> None:
        """Update the weights in place using Adam, with a learning rate that decays linearly to zero."""
        first_moments, second_moments = (
            {name: np.zeros_like(values) for name, values in self.parameters.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            step_size = (
                learning_rate
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*next_batch()).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.parameters[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-7)
                )
