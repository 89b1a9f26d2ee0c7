"""A bidirectional GRU (Cho et al. 2014) with attention pooling (Yang et al. 2016), implemented in NumPy.

Inputs have shape (steps, windows, width). Both directions are computed together with shape (2, features, windows), so
that each gate is one contiguous block. The backward direction processes the steps in reverse.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. The first three arrays stack the update gate, reset gate and candidate rows."""
    return {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "offset": np.zeros(1),
    }


def _flip_backward_direction(directions: np.ndarray) -> np.ndarray:
    """Reverse the backward direction's steps to convert between sequence order and computation order."""
    return np.stack([directions[:, 0], directions[::-1, 1]], axis=1)


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return both directions' hidden states in sequence order, with shape (steps, 2 * hidden_size, windows)."""
    n_steps, n_windows, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    states = np.empty((n_steps, 2, hidden_size, n_windows), inputs.dtype)
    state = np.zeros(states.shape[1:], inputs.dtype)
    for step in range(n_steps):
        input_proj = weights["input"] @ inputs[[step, -1 - step]].mT
        input_proj += weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        if tape is not None:
            tape.append(
                (state, update, reset, candidate, hidden_proj[:, -hidden_size:])
            )
        state = state + update * (candidate - state)
        states[step, 0], states[-1 - step, 1] = state
    return states.reshape(n_steps, 2 * hidden_size, n_windows)


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return attention weights, step logits and pooled logits. Pooling is linear, so it can use logits instead of states.

    Each step's logit is added to its attention score, so one word can dominate its window from the start of training.
    """
    step_logits = weights["output"] @ states
    scores = np.where(mask, weights["attention"] @ states + step_logits, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, step_logits, (attention * step_logits).sum(axis=0)


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return each window's logit. ``mask`` is false for padding and must be true for at least one step per window."""
    return (
        _attention_pool(weights, _compute_hidden_states(weights, inputs), mask)[2]
        + weights["offset"]
    )


def logits_with_gradient(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logits and a function that backpropagates their gradient to the weights and inputs."""
    tape = []
    states = _compute_hidden_states(weights, inputs, tape)
    attention, step_logits, pooled = _attention_pool(weights, states, mask)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_scores = attention * d_logits * (step_logits - pooled)
        d_step_logits = attention * d_logits + d_scores
        gradient = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "bias")
        }
        gradient["attention"] = np.einsum("thn,tn->h", states, d_scores)
        gradient["output"] = np.einsum("thn,tn->h", states, d_step_logits)
        gradient["offset"] = d_logits.sum(keepdims=True)
        d_states = (
            weights["attention"][:, None] * d_scores[:, None]
            + weights["output"][:, None] * d_step_logits[:, None]
        )
        d_states = _flip_backward_direction(
            d_states.reshape(len(tape), *tape[0][0].shape)
        )
        d_inputs = np.zeros_like(inputs)
        d_state = 0
        for step in reversed(range(len(tape))):
            prev_state, update, reset, candidate, candidate_hidden_proj = tape[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            gradient["input"] += d_input_proj @ inputs[[step, -1 - step]]
            gradient["recurrent"] += d_hidden_proj @ prev_state.mT
            gradient["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_forward, d_backward = d_input_proj.mT @ weights["input"]
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
        return gradient, d_inputs

    return pooled + weights["offset"], backward


class Adam:
    """Adam with decoupled weight decay (AdamW; Loshchilov and Hutter 2019). Updates the weights in place."""

    def __init__(self, weights: Weights, weight_decay: float) -> None:
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradient: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (gradient[name] - first_moment)
            second_moment += 0.01 * (gradient[name] ** 2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-4
            self._weights[name] *= 1 - learning_rate * self._decay
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
