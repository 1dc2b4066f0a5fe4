"""A bidirectional GRU with attention pooling that outputs one logit per window of vectors.

Arrays are laid out as (step, direction, feature, window), so each time step is a single matrix
multiplication across both directions and all windows.
"""

from __future__ import annotations

import numpy as np

from nearsky.llm.kernels.optimiser import Weights, random_weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(rng: np.random.Generator, inputs: int, hidden: int) -> Weights:
    """Initialise the weights. Gate matrix rows are ordered as reset gate, update gate, candidate state."""
    return {
        "input": random_weights(rng, 2, 3 * hidden, inputs),
        "recurrent": random_weights(rng, 2, 3 * hidden, hidden) / 2,
        "gate_bias": np.zeros((2, 3 * hidden, 1), np.float32),
        "attention": random_weights(rng, 2 * hidden),
        "output": random_weights(rng, 2 * hidden),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over ``inputs``, shaped (step, feature, window). Attention skips steps where ``mask`` is false."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._steps = []
        size = weights["recurrent"].shape[-1]
        self._states = np.empty((len(inputs), 2 * size, inputs.shape[-1]), inputs.dtype)
        state = np.zeros((2, size, inputs.shape[-1]), inputs.dtype)
        for step, step_input in enumerate(self._inputs):
            input_proj = weights["input"] @ step_input + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, : 2 * size] + hidden_proj[:, : 2 * size])
            reset = gates[:, :size]
            update = gates[:, size:]
            candidate_proj = hidden_proj[:, 2 * size :]
            candidate = np.tanh(input_proj[:, 2 * size :] + reset * candidate_proj)
            self._steps.append((state, reset, update, candidate_proj, candidate))
            state = candidate + update * (state - candidate)
            self._states[step, :size], self._states[-1 - step, size:] = state

        scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("sw,sfw->fw", self._attention, self._states)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        grad_pooled = weights["output"][:, None] * grad_logits
        grad_scores = self._attention * np.einsum(
            "fw,sfw->sw", grad_pooled, self._states - self._pooled
        )
        grad_states = (
            self._attention[:, None] * grad_pooled
            + weights["attention"][:, None] * grad_scores[:, None]
        )
        grad_forward, grad_backward = np.split(grad_states, 2, axis=1)

        grad_input_proj = []
        grad_recurrent = 0
        grad_state = 0
        for step, (prev_state, reset, update, candidate_proj, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            grad_state = grad_state + np.stack(
                [grad_forward[step], grad_backward[-1 - step]]
            )
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
            grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
            grad_input_proj.insert(
                0, np.concatenate([grad_reset, grad_update, grad_candidate], axis=1)
            )
            grad_hidden_proj = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset], axis=1
            )
            grad_recurrent = grad_recurrent + grad_hidden_proj @ prev_state.mT
            grad_state = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj
            )

        grad_input_proj = np.stack(grad_input_proj)
        grad_inputs = weights["input"].mT @ grad_input_proj
        gradients = {
            "input": (grad_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": grad_recurrent,
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sw,sfw->f", grad_scores, self._states),
            "output": self._pooled @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]
