"""A small causal self-attention network that predicts the next token's class at each position in a window.

Each position attends to itself and earlier positions, with a learned relative position bias. Its
embedding and context vector feed one hidden layer and a softmax. There is a single head, so the key
and value projections are absorbed into the query and hidden matrices rather than stored separately.

The softmax is weighted by a fixed ``prior`` over classes given the current token, so the network's
full capacity goes to modelling the effect of earlier tokens.
"""

from __future__ import annotations

import math
import platform

import numpy as np

from nearsky.llm.kernels.optimiser import Weights, random_weights

# Clipping exponents keeps float32 sums finite and is much cheaper than subtracting each row's maximum.
_MAX_EXPONENT = 60.0


def init_weights(
    rng: np.random.Generator,
    rows: int,
    width: int,
    window: int,
    hidden: int,
    classes: int,
) -> Weights:
    """Initialise the weights, biasing attention towards the few tokens just before the current one."""
    distance_bias = -1.5 * np.log(np.maximum(np.arange(window, dtype=np.float32), 1))
    distance_bias[0] = -2
    return {
        "embedding": 2 * random_weights(rng, rows, width),
        "query": random_weights(rng, width, width) / 10,
        "distance_bias": distance_bias,
        "own": random_weights(rng, hidden, width),
        "context": random_weights(rng, hidden, width),
        "hidden_bias": np.full((hidden, 1), 0.5, np.float32),
        "output": random_weights(rng, classes, hidden) / 2,
    }


def _exp(values: np.ndarray) -> np.ndarray:
    np.clip(values, -_MAX_EXPONENT, _MAX_EXPONENT, out=values)
    return np.exp(values, out=values)


def exp_by_arithmetic(values: np.ndarray) -> np.ndarray:
    """Approximate the clipped exponential of float32 values in place. ``np.exp`` is not vectorised on ARM."""
    np.clip(values, -_MAX_EXPONENT, _MAX_EXPONENT, out=values)
    values *= math.log2(math.e)
    # Adding this constant rounds the base-2 exponent to an integer and leaves it in the low mantissa bits.
    rounding_bias = np.float32(3 << 22)
    power = values + rounding_bias
    scratch = power - rounding_bias
    values -= scratch
    # Approximate 2**fraction with a ratio of quadratics, accurate to 1e-6.
    np.multiply(values, values, out=scratch)
    scratch += 25.0390617
    values *= 8.6778234
    denominator = scratch - values
    values += scratch
    values /= denominator
    bits = values.view(np.uint32)
    exponent = power.view(np.uint32)
    exponent <<= 23
    bits += exponent
    return values


class Scorer:
    """Inference-only equivalent of ``ForwardPass`` for frozen weights.

    Processes one position at a time across all windows, which avoids computation for future tokens
    and context-only positions.
    """

    def __init__(self, weights: Weights, prior: np.ndarray):
        self._weights, self._prior = weights, prior
        self._layer = np.concatenate(
            [weights["own"], weights["context"], weights["hidden_bias"]], axis=1
        )
        self._features = np.ascontiguousarray(weights["embedding"].T)
        self._bias = np.exp(weights["distance_bias"])[:, None]
        self._exp = (
            exp_by_arithmetic
            if self._layer.dtype == np.float32 and platform.machine() == "aarch64"
            else _exp
        )

    def log_probabilities(
        self, rows: np.ndarray, targets: np.ndarray, ids: np.ndarray, start: int = 0
    ) -> np.ndarray:
        """Return the targets' natural log probabilities, shaped (position, window); 0 before position ``start``."""
        embeddings = self._features.take(rows, axis=1)
        width = len(self._features)
        inputs = np.ones((2 * width + 1, rows.shape[1]), embeddings.dtype)
        result = np.zeros(rows.shape, embeddings.dtype)
        offsets = np.arange(rows.shape[1]) * self._prior.shape[1]
        for position in range(start, len(rows)):
            inputs[:width] = embeddings[:, position]
            queries = self._weights["query"].T @ inputs[:width]
            attention = self._exp(
                np.einsum("fw,fkw->kw", queries, embeddings[:, : position + 1])
            )
            attention *= self._bias[position::-1]
            context = np.einsum("kw,fkw->fw", attention, embeddings[:, : position + 1])
            np.multiply(context, 1 / attention.sum(axis=0), out=inputs[width:-1])
            hidden = self._layer @ inputs
            odds = self._exp(
                np.clip(hidden, 0, np.inf, out=hidden).T @ self._weights["output"].T
            )
            odds *= self._prior.take(ids[position], axis=0)
            result[position] = np.log(odds.take(offsets + targets[position])) - np.log(
                odds @ np.ones_like(odds[0])
            )
        return result


class ForwardPass:
    """A forward pass that predicts ``targets`` from the embedding indices ``rows``, shaped (window, position).

    ``prior`` is indexed by the token ``ids``, which default to ``rows``.
    """

    def __init__(
        self,
        weights: Weights,
        rows: np.ndarray,
        targets: np.ndarray,
        prior: np.ndarray,
        ids: np.ndarray | None = None,
    ):
        self._weights, self._rows = weights, rows.ravel()
        window = rows.shape[1]
        self._distance = np.arange(window)[:, None] - np.arange(window)
        self._ones = np.ones(window, weights["query"].dtype)
        causal_bias = np.exp(weights["distance_bias"])[self._distance] * (
            self._distance >= 0
        )

        self._tokens = weights["embedding"].take(rows, axis=0)
        self._queries = (self._flat(self._tokens) @ weights["query"]).reshape(
            self._tokens.shape
        )
        self._keys = np.ascontiguousarray(self._tokens.mT)
        self._attention = _exp(self._queries @ self._keys)
        self._attention *= causal_bias
        self._scale = 1 / (self._flat(self._attention) @ self._ones)[:, None]
        self._context = self._flat(self._attention @ self._tokens)
        self._context *= self._scale

        self._hidden = weights["own"] @ self._flat(self._tokens).T
        self._hidden += weights["context"] @ self._context.T
        self._hidden += weights["hidden_bias"]
        np.clip(self._hidden, 0, np.inf, out=self._hidden)
        self._odds = _exp(weights["output"] @ self._hidden)
        self._odds *= prior.take(self._rows if ids is None else ids.ravel(), axis=0).T
        self._total = self._odds.sum(axis=0)
        self._chosen = targets.ravel() * rows.size + np.arange(rows.size)

    @staticmethod
    def _flat(values: np.ndarray) -> np.ndarray:
        return values.reshape(-1, values.shape[-1])

    def log_probabilities(self) -> np.ndarray:
        """Return the targets' natural log probabilities, flattened in window order."""
        return np.log(self._odds.take(self._chosen)) - np.log(self._total)

    def gradients(self, loss_weights: np.ndarray) -> Weights:
        """Compute the gradients of the cross-entropy loss, weighting each target by ``loss_weights``."""
        weights, shape = self._weights, self._tokens.shape
        grad_logits = self._odds * (loss_weights / self._total)
        grad_logits.ravel()[self._chosen] -= loss_weights
        grad_hidden = weights["output"].T @ grad_logits
        grad_hidden *= self._hidden > 0

        grad_context = grad_hidden.T @ weights["context"]
        grad_context *= self._scale
        grad_scores = grad_context.reshape(shape) @ self._keys
        grad_scores -= np.einsum("nf,nf->n", grad_context, self._context).reshape(
            *shape[:2], 1
        )
        grad_scores *= self._attention
        grad_queries = self._flat(grad_scores @ self._tokens)
        grad_tokens = grad_hidden.T @ weights["own"]
        grad_tokens += grad_queries @ weights["query"].T
        grad_tokens += self._flat(self._attention.mT @ grad_context.reshape(shape))
        grad_tokens += self._flat(grad_scores.mT @ self._queries)

        grad_embedding = [
            np.bincount(self._rows, feature, len(weights["embedding"]))
            for feature in grad_tokens.T
        ]
        grad_distance_bias = np.bincount(
            np.abs(self._distance).ravel(), grad_scores.sum(axis=0).ravel()
        )
        return {
            "embedding": np.stack(grad_embedding, axis=1, dtype=grad_tokens.dtype),
            "query": self._flat(self._tokens).T @ grad_queries,
            "distance_bias": grad_distance_bias.astype(grad_tokens.dtype),
            "own": grad_hidden @ self._flat(self._tokens),
            "context": grad_hidden @ self._context,
            "hidden_bias": grad_hidden.sum(axis=1, keepdims=True),
            "output": grad_logits @ self._hidden.T,
        }
