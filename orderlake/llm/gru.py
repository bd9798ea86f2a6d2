"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays are laid out as (step, direction, unit, window), so each time step is vectorized over both
directions and a batch of windows.
"""

from __future__ import annotations

import numpy as np

from orderlake.llm.arrays import sigmoid

Parameters = dict[str, np.ndarray]


def initial_parameters(
    input_dim: int, hidden_dim: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights. Row order per direction: update gate, reset gate, candidate."""
    parameters = {
        "input": rng.normal(0, input_dim**-0.5, (2, 3 * hidden_dim, input_dim)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_dim**-0.5, (2, 3 * hidden_dim, hidden_dim)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_dim, 1)),
        "attention": np.zeros(2 * hidden_dim),
        "output": rng.normal(0, hidden_dim**-0.5, 2 * hidden_dim),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


class ForwardPass:
    """Computes ``log_odds`` from ``inputs`` of shape (step, window, input).

    ``mask``, of shape (step, window), is true for words and false for padding, which is excluded
    from attention.
    """

    def __init__(self, parameters: Parameters, inputs: np.ndarray, mask: np.ndarray):
        self._parameters = parameters
        num_steps, num_windows, _ = inputs.shape
        hidden_dim = self._hidden = parameters["recurrent"].shape[2]
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1).swapaxes(2, 3)
        self._states = np.zeros(
            (num_steps + 1, 2, hidden_dim, num_windows), inputs.dtype
        )
        self._steps = []
        for step in range(num_steps):
            state = self._states[step]
            input_proj = (
                parameters["input"] @ self._inputs[step] + parameters["gate_bias"]
            )
            hidden_proj = parameters["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_dim] + hidden_proj[:, : 2 * hidden_dim]
            )
            update = gates[:, :hidden_dim]
            reset = gates[:, hidden_dim:]
            recurrent_term = hidden_proj[:, 2 * hidden_dim :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_dim :] + reset * recurrent_term
            )
            self._states[step + 1] = candidate + update * (state - candidate)
            self._steps.append((update, reset, recurrent_term, candidate))

        self._both = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(mask, parameters["attention"] @ self._both, -1e4)
        weights = np.exp(scores - scores.max(axis=0))
        self._attention = weights / weights.sum(axis=0)
        self._pooled = np.einsum("sw,suw->uw", self._attention, self._both)
        self.log_odds = parameters["output"] @ self._pooled + parameters["output_bias"]

    def gradients(self, d_log_odds: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Compute the parameter and input gradients by backpropagation through time."""
        parameters = self._parameters
        d_pooled = np.outer(parameters["output"], d_log_odds)
        d_attention = np.einsum("uw,suw->sw", d_pooled, self._both)
        d_scores = self._attention * (
            d_attention - (self._attention * d_attention).sum(axis=0)
        )
        d_states = self._attention[:, None] * d_pooled
        d_states += d_scores[:, None] * parameters["attention"][:, None]

        d_input_proj, d_hidden_proj = self._through_time(d_states)
        d_inputs = d_input_proj.swapaxes(2, 3) @ parameters["input"]
        gradients = {
            "input": (d_input_proj @ self._inputs.swapaxes(2, 3)).sum(axis=0),
            "recurrent": (d_hidden_proj @ self._states[:-1].swapaxes(2, 3)).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sw,suw->u", d_scores, self._both),
            "output": self._pooled @ d_log_odds,
            "output_bias": d_log_odds.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _through_time(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the input and hidden-state projections at each time step."""
        hidden_dim = self._hidden
        d_outputs = np.stack(
            [d_states[:, :hidden_dim], d_states[::-1, hidden_dim:]], axis=1
        )
        transposed_weights = self._parameters["recurrent"].swapaxes(1, 2)
        d_input_proj, d_hidden_proj, d_state = [], [], 0
        for step in reversed(range(len(self._steps))):
            update, reset, recurrent_term, candidate = self._steps[step]
            d_state = d_state + d_outputs[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = (
                d_state * (self._states[step] - candidate) * update * (1 - update)
            )
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_state = d_state * update + transposed_weights @ d_hidden_proj[-1]
        return np.stack(d_input_proj[::-1]), np.stack(d_hidden_proj[::-1])


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the given parameters in place."""

    def __init__(self, parameters: Parameters):
        self._parameters = parameters
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            rms = np.sqrt(self._squares[name] / (1 - 0.99**self._steps))
            self._parameters[name] -= learning_rate * mean / (rms + 1e-8)
