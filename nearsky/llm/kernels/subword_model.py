"""A language model over subword ids, built on the causal self-attention network.

The softmax is factored by classes (Goodman, 2001): the network predicts the class of the next
subword from its whole window. The subword's share of that class, after the subword before it, is
counted over the training corpus. Together they are a proper distribution over the whole
vocabulary at the cost of a few dozen logits, cheap enough to train on every token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken

from nearsky.llm.kernels import attention, text
from nearsky.llm.kernels.optimiser import Adam, Weights

TRAINABLE_WEIGHTS = (
    "embedding",
    "query",
    "distance_bias",
    "own",
    "context",
    "hidden_bias",
    "output",
)
_TOKENS_PER_PASS = 5120
_SCORING_BATCH_WINDOWS = 3000
_UNSEEN_PSEUDOCOUNT = 0.02
_PAIR_DISCOUNT = 0.8
_PRIOR_SMOOTHING = 10

# Puts pairs of subwords into numbered cells, by their first and their second ids.
CellIndexFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
# For each of so many cells: how often its pairs occur in the whole corpus, and how many different ones do.
PairCountFn = Callable[[CellIndexFn, int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ModelShape:
    """The size of a model.

    Attributes:
        window: The tokens in a context window.
        width: The length of a token's vector.
        hidden: The units of the hidden layer.
        classes: The number of output classes.
        rows: The vectors of the embedding table. Frequent subwords own the first half, and the rest share the second.
            Subwords that share a row share its class too, but each has its own pair counts and prior.
    """

    window: int = 20
    width: int = 8
    hidden: int = 16
    classes: int = 24
    rows: int = 2048


class SubwordEncoder:
    """Spells each word of a batch of texts in subword ids, and puts an end id between and around the texts."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.end = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "words", pat_str=" ?[^ ]{1,64}", mergeable_ranks=ranks, special_tokens={}
        )
        self._starts_word = np.zeros(self.end, bool)
        self._starts_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

    def __call__(
        self, words: pa.Array, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that ``split_words`` has split, and the places of the end ids among them."""
        ids = self._encoding.encode_to_numpy(
            " ".join(["", *words.to_numpy(zero_copy_only=False)]), disallowed_special=()
        )
        spellings = text.from_buffers(
            np.append(np.flatnonzero(self._starts_word[ids]), len(ids)) * ids.itemsize,
            ids,
        )
        bounds, data = text.to_buffers(text.concatenate(spellings, tokens, bounds))
        bounds = bounds // ids.itemsize
        return np.insert(data.view(ids.dtype), bounds, self.end), bounds + np.arange(
            len(bounds)
        )


def _build_windows(ends: np.ndarray, window: int, overlap: int) -> np.ndarray:
    """Cover each text with windows, as rows of: the text, the start, and the range of positions that it answers for.

    Every window but a text's first repeats ``overlap`` positions as context only, so each token is predicted once.
    """
    sizes, stride = np.diff(ends), window - overlap
    counts = 1 - (-np.maximum(sizes - window, 0) // stride)
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = text.concat_ranges(np.zeros_like(counts), counts) * stride
    return np.stack(
        [owner, ends[owner] + start, overlap * (start > 0), sizes[owner] - start],
        axis=1,
    )


def _iter_forward_passes(
    model: Weights, ids: np.ndarray, windows: np.ndarray
) -> Iterator[tuple[attention.ForwardPass, np.ndarray]]:
    """The network applied to one batch of windows after another, with the positions that count."""
    position = np.arange(len(model["distance_bias"]))
    spans = np.lib.stride_tricks.sliding_window_view(
        np.pad(ids, (0, len(position))), len(position) + 1
    )
    per_pass = max(1, _TOKENS_PER_PASS // len(position))
    for first in range(0, len(windows), per_pass):
        _, start, low, high = windows[first : first + per_pass].T
        batch = spans[start].astype(np.intp)
        rows = model["row_of"].take(batch)
        counted = (position >= low[:, None]) & (position < high[:, None])
        targets = model["class_of"].take(rows[:, 1:])
        yield attention.ForwardPass(
            model, rows[:, :-1], targets, model["prior"], batch[:, :-1]
        ), counted


def train_steps(
    model: Weights,
    optimiser: Adam,
    ids: np.ndarray,
    ends: np.ndarray,
    rates: Iterator[float],
) -> int:
    """Take gradient steps over the texts' windows in random order, until these or ``rates`` end. Returns the steps."""
    windows = np.random.default_rng(len(ids)).permutation(
        _build_windows(ends, len(model["distance_bias"]), 0)
    )
    steps = 0
    for (result, counted), rate in zip(
        _iter_forward_passes(model, ids, windows), rates
    ):
        optimiser.step(
            result.gradients(counted.ravel() / np.float32(_TOKENS_PER_PASS)), rate
        )
        steps += 1
    return steps


def encode_bigrams(ids: np.ndarray) -> np.ndarray:
    """Every two neighbouring ids as one number."""
    return ids[:-1].astype(np.int64) << 32 | ids[1:]


def decode_bigrams(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the second id of each pair."""
    return pairs >> 32, pairs & 0xFFFFFFFF


def _cluster_embedding_rows(preceding: np.ndarray, shape: ModelShape) -> np.ndarray:
    """Group the embedding rows by the rows that precede them: k-means with the likelihood as closeness."""
    usual = (preceding.sum(axis=0) + 1) / (preceding.sum() + shape.rows)
    profiles = preceding[: shape.classes]
    for _ in range(12):
        smoothed = profiles + 10 * usual
        class_of = (
            preceding @ np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        profiles = (class_of == np.arange(shape.classes)[:, None]).astype(
            np.float32
        ) @ preceding
    return class_of


def _prior(following: np.ndarray, shape: ModelShape) -> np.ndarray:
    """The share of each class after each subword, smoothed towards the classes' overall shares."""
    counts = following + _PRIOR_SMOOTHING * (following.sum(axis=0) + 1) / (
        following.sum() + shape.classes
    )
    return (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def build_count_tables(
    tally: PairCountFn, vocabulary: int, shape: ModelShape
) -> Weights:
    """All that a model takes from the counts of its corpus: rows, classes, prior, and the sums for ``log10_shares``."""
    frequency, predecessors = tally(lambda _, second: second, vocabulary)
    rank = np.argsort(np.argsort(-frequency, kind="stable"))
    half = shape.rows // 2
    row_of = np.where(rank < half, rank, half + rank % half)
    preceding, _ = tally(
        lambda first, second: row_of[second] * shape.rows + row_of[first], shape.rows**2
    )
    class_of = _cluster_embedding_rows(preceding.reshape(shape.rows, shape.rows), shape)
    id_class = class_of[row_of]
    by_class = tally(
        lambda first, second: first * shape.classes + id_class[second],
        vocabulary * shape.classes,
    )
    following, different = (
        sums.reshape(vocabulary, shape.classes) for sums in by_class
    )
    variety = _PAIR_DISCOUNT * predecessors + _UNSEEN_PSEUDOCOUNT
    return {
        "id_counts": frequency,
        "row_of": row_of,
        "class_of": class_of,
        "prior": _prior(following, shape),
        "variety": variety / np.bincount(id_class, variety)[id_class],
        "given_up": (_PAIR_DISCOUNT * different + 1).astype(np.float32),
        "total": (following + 1).astype(np.float32),
    }


def warm_start(
    tables: Weights,
    ids: np.ndarray,
    ends: np.ndarray,
    shape: ModelShape,
    steps: int,
    seed: int,
) -> Weights:
    """Starting weights to go with the ``counted_tables``, trained on a sample for ``steps`` steps or 8 passes."""
    generator = np.random.default_rng(seed)
    network = attention.init_weights(
        generator, shape.rows, shape.width, shape.window, shape.hidden, shape.classes
    )
    model = tables | network
    steps = min(steps, 8 * -(-ends[-1] // _TOKENS_PER_PASS))
    optimiser = Adam(model)
    rates = np.linspace(0.03, 0.003, steps).tolist()
    done = 0
    while done < steps:
        done += train_steps(model, optimiser, ids, ends, islice(rates, done, None))
    return network


def log10_shares(
    model: Weights, pairs: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    """The logarithm of each second subword's share of its class after the first, by the pairs' ``counts`` in training.

    Every pair gives up part of its count. That is shared out by how many different subwords each one
    follows (Kneser and Ney, 1995), which says more about a new pair than the subword's own frequency.
    """
    first, second = decode_bigrams(pairs)
    cell = first, model["class_of"][model["row_of"][second]]
    kept = np.maximum(counts - _PAIR_DISCOUNT, 0)
    return np.log10(
        (kept + model["given_up"][cell] * model["variety"][second])
        / model["total"][cell]
    )


def log10_probabilities(
    model: Weights, ids: np.ndarray, ends: np.ndarray, shares: np.ndarray, overlap: int
) -> np.ndarray:
    """The logarithm of each text's probability, of all its subwords and its end, given their ``log10_shares``."""
    windows = _build_windows(ends, len(model["distance_bias"]), overlap)
    # Windows that start with the same amount of context go together, so that a batch can skip it.
    windows = windows[np.argsort(windows[:, 2], kind="stable")]
    scorer = attention.Scorer(model, model["prior"])
    position = np.arange(len(model["distance_bias"]) + 1)[:, None]
    by_window = []
    for first in range(0, len(windows), _SCORING_BATCH_WINDOWS):
        _, start, low, high = windows[first : first + _SCORING_BATCH_WINDOWS].T.copy()
        batch = ids.take(start + position, mode="clip").astype(np.intp)
        rows = model["row_of"].take(batch)
        logs = scorer.log_probabilities(
            rows[:-1], model["class_of"].take(rows[1:]), batch[:-1], low.min()
        )
        counted = (position[:-1] >= low) & (position[:-1] < high)
        by_window.append((logs * counted).sum(axis=0, dtype=np.float64))
    of_classes = np.bincount(windows[:, 0], np.concatenate(by_window))
    return of_classes / np.log(10) + np.add.reduceat(shares, ends[:-1])
