"""A bidirectional GRU with attention pooling that maps a window of word vectors to one logit.

Array axes are ordered (step, direction, feature, window), omitting any that don't apply.
"""

from collections.abc import Callable

import numpy as np

from takerate.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights for ``n_hidden`` units in each direction."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (n_hidden, 2 * n_hidden),
        "query": (n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "input_bias": np.zeros((2, 3 * n_hidden, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _transposed(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)


def _run_recurrent_layer(
    weights: Weights, inputs: np.ndarray, learning: bool
) -> tuple[np.ndarray, Backward]:
    """Return the hidden states of both directions at every step, and the backward function."""
    n_steps, _, n_windows = inputs.shape
    size = weights["recurrent"].shape[-1]
    bidirectional_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((n_steps + 1, 2, size, n_windows), inputs.dtype)
    activations = []
    for step in range(n_steps):
        input_proj, hidden_proj = (
            weights["input"] @ bidirectional_inputs[step],
            weights["recurrent"] @ states[step],
        )
        input_proj += weights["input_bias"]
        gates = sigmoid(input_proj[:, size:] + hidden_proj[:, size:])
        candidate = np.tanh(
            input_proj[:, :size] + gates[:, :size] * hidden_proj[:, :size]
        )
        states[step + 1] = candidate + gates[:, size:] * (states[step] - candidate)
        if learning:
            activations.append(
                (gates[:, :size], gates[:, size:], candidate, hidden_proj[:, :size])
            )

    def backward(d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_states = np.stack([d_states[:, :size], d_states[::-1, size:]], axis=1)
        d_input_proj, d_hidden_proj = np.empty(
            (2, n_steps, 2, 3 * size, n_windows), inputs.dtype
        )
        d_state = np.zeros_like(states[0])
        for step, (reset, update, candidate, hidden_proj) in reversed(
            list(enumerate(activations))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_input_proj[step] = np.concatenate(
                [d_candidate, d_reset, d_update], axis=1
            )
            d_hidden_proj[step] = np.concatenate(
                [d_candidate * reset, d_reset, d_update], axis=1
            )
            d_state = (
                d_state * update
                + _transposed(weights["recurrent"]) @ d_hidden_proj[step]
            )
        gradients = {
            "input": (d_input_proj @ _transposed(bidirectional_inputs)).sum(axis=0),
            "input_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "recurrent": (d_hidden_proj @ _transposed(states[:-1])).sum(axis=0),
        }
        d_inputs = _transposed(weights["input"]) @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1), backward


def run_network(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, Backward]:
    """Compute each window's logit. Steps where ``mask`` is false are padding and get no attention.

    With ``learning`` set, the returned function backpropagates the logits' gradient to the weights and inputs.
    """
    states, recurrent_backward = _run_recurrent_layer(weights, inputs, learning)
    keys = np.tanh(weights["attention"] @ states)
    scores = np.where(mask, weights["query"] @ keys, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so it can be applied before pooling, which is cheaper.
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = (attention * d_logits)[:, None]
        d_scores = d_step_logits * (step_logits - pooled)[:, None]
        d_keys = weights["query"][:, None] * d_scores * (1 - keys**2)
        d_states = (
            weights["output"][:, None] * d_step_logits + weights["attention"].T @ d_keys
        )
        gradients, d_inputs = recurrent_backward(d_states)
        gradients["attention"] = (d_keys @ _transposed(states)).sum(axis=0)
        gradients["query"] = (keys * d_scores).sum(axis=(0, 2))
        gradients["output"] = (states * d_step_logits).sum(axis=(0, 2))
        gradients["output_bias"] = d_logits.sum(keepdims=True)
        return gradients, d_inputs

    return pooled + weights["output_bias"], backward


class Adam:
    """The Adam optimiser (Kingma and Ba 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._n_steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self._n_steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
