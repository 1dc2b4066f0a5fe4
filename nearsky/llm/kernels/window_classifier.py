"""A text classifier that scores every overlapping window of words with a recurrent network.

Each window has a non-negative score, and a text's log odds sum the scores of its top-k windows.
Clean passages therefore do not dilute the result, and an ambiguous word weighs more if others follow it.

Each word has four input features: a learned word embedding, the mean of its learned character
trigram embeddings, and the log-count ratios (Wang and Manning, 2012) of the word and of
its highest-ratio character n-gram. The ratios let the network learn from document-level labels
that depend on only a few words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearsky.llm.kernels import gru, text
from nearsky.llm.kernels.memory import release_memory
from nearsky.llm.kernels.optimiser import Adam, Weights

WINDOW_WORDS = 32
STRIDE_WORDS = 24
TOP_K_WINDOWS = 4
HIDDEN_SIZE = 12
VECTOR_SIZE = 6
VECTOR_BITS = 16
RATIO_BITS = 19
NGRAM_SIZES = range(4, 9)

_FOLDS = 8
_NGRAM_PARTITION_BITS = 3
# Number of label 0 and label 1 texts in each training batch.
_BATCH = np.array([24, 8])
_WINDOWS_PER_PASS = 512
# Input noise keeps the network from overfitting to the windows of a small sample.
_INPUT_NOISE = 0.3
_SEPARATORS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def _hash_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _replace_punctuation(texts: pa.Array) -> pa.Array:
    offsets, data = text.to_buffers(pc.utf8_lower(texts))
    return text.from_buffers(
        offsets, np.frombuffer(data.tobytes().translate(_SEPARATORS), np.uint8)
    ).view(pa.string())


class _TokenizedBatch:
    """A batch of texts split into lower-case words, with each distinct word space-padded for character n-grams."""

    def __init__(self, texts: pa.Array):
        words, self.tokens, self.bounds = text.split_words(_replace_punctuation(texts))
        self.word_keys = text.word_hashes(words)
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = text.lengths_to_offsets(self.lengths + 1)[:-1]
        joined = (
            " " + " ".join(words.to_numpy(zero_copy_only=False)) + " " * NGRAM_SIZES[-1]
        )
        self._characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self._room = np.minimum(
            -text.concat_ranges(-self.lengths - 2, self.lengths + 1), NGRAM_SIZES[-1]
        ).astype(np.uint8)
        self.trigram_slots = _hash_slots(next(self.grams([3])), VECTOR_BITS).astype(
            np.int32
        )

    def grams(self, sizes: range | list[int]) -> Iterator[np.ndarray]:
        """For each size, yield the n-gram hash at every character position, or 0 where it crosses a word boundary."""
        hashes = np.zeros(len(self._room), np.uint64)
        for size in range(1, sizes[-1] + 1):
            hashes = text.extend_hashes(
                hashes, self._characters[size - 1 : size - 1 + len(hashes)]
            )
            if size in sizes:
                yield hashes * (self._room >= size)

    def trigrams_of(self, word_ids: np.ndarray) -> np.ndarray:
        return self.trigram_slots[
            text.concat_ranges(self.starts[word_ids], self.lengths[word_ids])
        ]

    def vectors(self, weights: Weights, word_ids: np.ndarray) -> np.ndarray:
        """Return each given word's embedding concatenated with its mean trigram embedding."""
        lengths = self.lengths[word_ids]
        trigrams = weights["trigram_vectors"].take(self.trigrams_of(word_ids), axis=0)
        trigram_means = np.add.reduceat(
            trigrams, text.lengths_to_offsets(lengths)[:-1]
        ) / lengths[:, None].astype(np.float32)
        return np.hstack(
            [
                weights["word_vectors"].take(
                    _hash_slots(self.word_keys[word_ids], VECTOR_BITS), axis=0
                ),
                trigram_means,
            ]
        )

    def windows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the given texts into windows and return each one's index into ``rows``, word ids and non-padding mask."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        last_start = np.maximum(sizes - WINDOW_WORDS, 0)
        counts = (1 - (-last_start // STRIDE_WORDS)) * (sizes > 0)
        text_idx = np.repeat(np.arange(len(rows)), counts)
        starts = np.minimum(
            text.concat_ranges(np.zeros_like(counts), counts) * STRIDE_WORDS,
            last_start[text_idx],
        )
        positions = starts + np.arange(WINDOW_WORDS)[:, None]
        mask = positions < sizes[text_idx]
        return (
            text_idx,
            self.tokens[self.bounds[rows][text_idx] + positions * mask],
            mask,
        )


def _forward(
    weights: Weights, features: np.ndarray, word_ids: np.ndarray, mask: np.ndarray
) -> gru.ForwardPass:
    inputs = features.take(word_ids, axis=0)
    inputs[~mask] = 0
    return gru.ForwardPass(weights, inputs.transpose(0, 2, 1), mask)


def _window_logits(
    weights: Weights, features: np.ndarray, word_ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    parts = (
        slice(start, start + _WINDOWS_PER_PASS)
        for start in range(0, word_ids.shape[1], _WINDOWS_PER_PASS)
    )
    return np.concatenate(
        [
            _forward(weights, features, word_ids[:, part], mask[:, part]).logits
            for part in parts
        ]
    )


def _window_ratio_sums(features: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Sum the word ratio and n-gram ratio for every word in every window."""
    return features[:, -2:].sum(axis=1)[word_ids]


def _select_top_windows(
    text_idx: np.ndarray,
    word_ids: np.ndarray,
    ratio_sums: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Return the indices of each text's ``TOP_K_WINDOWS`` highest-scoring windows. ``text_idx`` must be ascending.

    If adjacent windows share their highest-ratio word, only the higher-scoring one is kept, so the overlap counts once.
    """
    top_words = word_ids[ratio_sums.argmax(axis=0), np.arange(len(text_idx))]
    duplicates = np.flatnonzero((np.diff(text_idx) == 0) & (np.diff(top_words) == 0))
    candidates = np.delete(
        np.arange(len(text_idx)),
        duplicates + (scores[duplicates] >= scores[duplicates + 1]),
    )
    rank = np.arange(len(candidates)) - np.searchsorted(
        text_idx[candidates], text_idx[candidates]
    )
    return candidates[
        np.lexsort((-scores[candidates], text_idx[candidates]))[rank < TOP_K_WINDOWS]
    ]


def _text_logits(
    weights: Weights, text_idx: np.ndarray, window_logits: np.ndarray, num_texts: int
) -> np.ndarray:
    return weights["text_bias"] + np.bincount(
        text_idx, np.logaddexp(0, window_logits), num_texts
    )


def _lookup_ratios(weights: Weights, kind: str, keys: np.ndarray) -> np.ndarray:
    entry = weights[f"{kind}_ratios"].take(_hash_slots(keys, RATIO_BITS))
    return entry["ratio"] * (entry["check"] == keys.astype(np.uint32))


def score(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text, or 0 if it has no words."""
    batch = _TokenizedBatch(texts)
    logits = weights["text_bias"]
    if "input" in weights and len(batch.tokens):
        ngram_ratios = np.maximum.reduce(
            [_lookup_ratios(weights, "gram", keys) for keys in batch.grams(NGRAM_SIZES)]
        )
        ratios = [
            _lookup_ratios(weights, "word", batch.word_keys),
            np.maximum.reduceat(ngram_ratios, batch.starts),
        ]
        features = np.column_stack(
            [batch.vectors(weights, np.arange(len(batch.starts))), *ratios]
        )
        text_idx, word_ids, mask = batch.windows(np.arange(len(texts)))
        window_logits = _window_logits(weights, features, word_ids, mask)
        top_k = _select_top_windows(
            text_idx, word_ids, _window_ratio_sums(features, word_ids), window_logits
        )
        logits = _text_logits(
            weights, text_idx[top_k], window_logits[top_k], len(texts)
        )
    return gru.sigmoid(logits.astype(np.float64)) * (np.diff(batch.bounds) > 0)


def _deduplicate_rows(batch: _TokenizedBatch, labels: np.ndarray) -> np.ndarray:
    """Return the rows that have words, dropping most near-duplicates, whose shared rare words would look predictive."""
    keys = batch.word_keys[batch.tokens]
    seen = set()
    rows = []
    for row in np.flatnonzero(np.diff(batch.bounds)):
        row_keys = keys[batch.bounds[row] : batch.bounds[row + 1]]
        shingles = np.zeros_like(row_keys)
        for shift in range(4):
            shingles = text.extend_hashes(shingles, np.roll(row_keys, shift))
        fingerprints = {
            (labels[row], shingle) for shingle in (shingles.min(), shingles.max())
        }
        if not fingerprints & seen:
            rows.append(row)
        seen |= fingerprints
    return np.array(rows, np.int64)


def _log_odds_ratios(counts: np.ndarray, prior: float) -> np.ndarray:
    """Compute the log odds ratios of label 1 relative to ``prior`` from per-label counts, scaled to about 0 to 3.

    One standard error is subtracted, because among many rare words some correlate with a label by chance.
    """
    negatives = counts[0] + 2 * (1 - prior)
    positives = counts[1] + 2 * prior
    lower_bound = np.log(positives / negatives * (1 - prior) / prior) - np.sqrt(
        1 / positives + 1 / negatives
    )
    return (np.maximum(lower_bound, 0) / 2).astype(np.float32)


def _build_ratio_table(keys: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Build a fixed-size hash table, keeping the key with the highest ratio on a collision."""
    table = np.zeros(1 << RATIO_BITS, [("check", np.uint32), ("ratio", np.float32)])
    order = np.argsort(-ratios)
    slots, first = np.unique(_hash_slots(keys[order], RATIO_BITS), return_index=True)
    table["check"][slots], table["ratio"][slots] = (
        keys[order[first]].astype(np.uint32),
        ratios[order[first]],
    )
    return table


def _iter_ngram_partitions(
    batch: _TokenizedBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and word ids one hash range at a time, since sorting needs several times their memory."""
    char_to_word = np.repeat(
        np.arange(len(batch.starts), dtype=np.int32), batch.lengths + 1
    )
    for hashes in batch.grams(NGRAM_SIZES):
        partition_ids = _hash_slots(hashes, _NGRAM_PARTITION_BITS).astype(np.uint8)
        for partition_id in range(1 << _NGRAM_PARTITION_BITS):
            positions = np.flatnonzero((partition_ids == partition_id) & (hashes != 0))
            yield hashes[positions], char_to_word[positions]


def _fit_ratio_tables(
    batch: _TokenizedBatch, rows: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the ratio tables fitted on all rows, and each word's two out-of-fold ratios for every fold.

    Training on out-of-fold ratios avoids label leakage, so they match what the network sees for new texts.
    A word's count is capped at ``TOP_K_WINDOWS`` per text, so that one repetitive text cannot skew its ratio.
    """
    counts = np.zeros((_FOLDS + 1, 2, len(batch.starts)), np.int32)
    for row in rows:
        word_ids, occurrences = np.unique(
            batch.tokens[batch.bounds[row] : batch.bounds[row + 1]], return_counts=True
        )
        counts[row % _FOLDS, labels[row], word_ids] += np.minimum(
            occurrences, TOP_K_WINDOWS
        )
    counts = counts.sum(axis=0, dtype=np.int32) - counts
    prior = counts[-1, 1].sum() / counts[-1].sum()
    ratios = np.zeros((_FOLDS + 1, len(batch.starts), 2), np.float32)
    ratios[..., 0] = [_log_odds_ratios(oof_counts, prior) for oof_counts in counts]

    all_keys, all_ratios = [], []
    for hashes, word_ids in _iter_ngram_partitions(batch):
        keys, ngram_ids = np.unique(hashes, return_inverse=True)
        for fold, oof_counts in enumerate(counts):
            ngram_ratios = _log_odds_ratios(
                np.array(
                    [np.bincount(ngram_ids, freqs[word_ids]) for freqs in oof_counts]
                ),
                prior,
            )
            np.maximum.at(ratios[fold, :, 1], word_ids, ngram_ratios[ngram_ids])
        all_keys.append(keys[ngram_ratios > 0])
        all_ratios.append(ngram_ratios[ngram_ratios > 0])
    tables = {
        "word_ratios": _build_ratio_table(batch.word_keys, ratios[-1, :, 0]),
        "gram_ratios": _build_ratio_table(
            np.concatenate(all_keys), np.concatenate(all_ratios)
        ),
    }
    return tables, ratios


def fit(
    texts: pa.Array, labels: np.ndarray, positive_rate: float, steps: int, seed: int
) -> Weights:
    """Train on texts labelled 0 or 1. Without texts of both labels, the model always predicts the label it saw, or 0.

    A positive label only means that some window is positive, so each step trains on each text's current
    highest-scoring windows. Early on, while scores are uninformative, windows are ranked by ratio instead.

    Args:
        texts: The training texts.
        labels: The label of each text.
        positive_rate: The fraction of label 1 among all texts, which may differ from that in the sample.
        steps: The number of gradient steps.
        seed: Random seed for the initial weights and the order of the texts.
    """
    batch = _TokenizedBatch(texts)
    rng = np.random.default_rng(seed)
    rows = _deduplicate_rows(batch, labels)
    rows_by_label = [rows[labels[rows] == label] for label in (0, 1)]
    if not all(map(len, rows_by_label)):
        return {"text_bias": np.array([np.inf if len(rows_by_label[1]) else -np.inf])}
    release_memory()
    tables, ratios = _fit_ratio_tables(batch, rows, labels)
    weights = tables | gru.init_weights(rng, 2 * VECTOR_SIZE + 2, HIDDEN_SIZE)
    # Offset the positive score that an untrained network gives every window.
    weights["text_bias"] = np.array([-TOP_K_WINDOWS], np.float32)
    for name in ("word_vectors", "trigram_vectors"):
        weights[name] = np.zeros((1 << VECTOR_BITS, VECTOR_SIZE), np.float32)

    optimiser = Adam(weights)
    for step in range(steps):
        sampled_rows = np.concatenate(
            [
                rng.choice(label_rows, count)
                for label_rows, count in zip(rows_by_label, _BATCH)
            ]
        )
        text_idx, word_ids, mask = batch.windows(sampled_rows)
        fold_word_keys, feature_idx = np.unique(
            sampled_rows[text_idx] % _FOLDS * len(batch.starts) + word_ids,
            return_inverse=True,
        )
        fold, word = np.divmod(fold_word_keys, len(batch.starts))
        features = np.hstack([batch.vectors(weights, word), ratios[fold, word]])
        ratio_sums = _window_ratio_sums(features, feature_idx)
        scores = (
            ratio_sums.max(axis=0)
            if step < steps // 2
            else _window_logits(weights, features, feature_idx, mask)
        )
        top_k = _select_top_windows(text_idx, feature_idx, ratio_sums, scores)

        features += rng.normal(0, _INPUT_NOISE, features.shape)
        result = _forward(weights, features, feature_idx[:, top_k], mask[:, top_k])
        logits = _text_logits(
            weights, text_idx[top_k], result.logits, len(sampled_rows)
        )
        errors = (
            (gru.sigmoid(logits) - labels[sampled_rows]) / len(sampled_rows)
        ).astype(np.float32)
        gradients, input_grads = result.gradients(
            errors[text_idx[top_k]] * gru.sigmoid(result.logits)
        )
        learning_rate = 0.03 * min(1, 2 * (1 - step / steps))
        optimiser.step(
            gradients | {"text_bias": errors.sum(keepdims=True)}, learning_rate
        )
        _update_trigram_vectors(
            weights,
            batch,
            word_ids[:, top_k][mask[:, top_k]],
            -learning_rate * input_grads.mT[mask[:, top_k]],
        )

    weights["text_bias"] += np.log(
        positive_rate / (1 - positive_rate) * _BATCH[0] / _BATCH[1]
    )
    return weights


def _update_trigram_vectors(
    weights: Weights, batch: _TokenizedBatch, word_ids: np.ndarray, delta: np.ndarray
) -> None:
    lengths = batch.lengths[word_ids]
    trigram_delta = np.repeat(
        delta[:, VECTOR_SIZE : 2 * VECTOR_SIZE] / lengths[:, None], lengths, axis=0
    )
    np.add.at(
        weights["word_vectors"],
        _hash_slots(batch.word_keys[word_ids], VECTOR_BITS),
        delta[:, :VECTOR_SIZE],
    )
    np.add.at(
        weights["trigram_vectors"],
        batch.trigrams_of(word_ids),
        trigram_delta.astype(np.float32),
    )
