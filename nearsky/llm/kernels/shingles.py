"""Build shingle sets for batches of texts, and their rarest-first prefixes for prefix filtering.

Each shingle is represented by a 64-bit hash. For counting, it is reduced to a *token*: a bucket id
plus 32 more bits. Token collisions only overestimate frequency, which can add candidates but never
causes false negatives. A token's *rank* is the token prefixed with a quantised frequency, so
sorting by rank puts rare tokens first and gives the same order in every document.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from nearsky.llm.kernels import text

MAX_BUCKETS = 1 << 24
BITMAP_WORDS = 8


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles and the offsets. Short non-empty texts are padded to one shingle."""
    words, word_indices, offsets = text.split_words(texts)
    word_counts = np.diff(offsets)
    padding = np.maximum(shingle_size - word_counts, 0) * (word_counts > 0)
    word_hashes = np.insert(
        text.word_hashes(words)[word_indices], np.repeat(offsets[1:], padding), 0
    )
    hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for shift in range(shingle_size):
        hashes = text.extend_hashes(hashes, word_hashes[shift : shift + len(hashes)])
    sets = []
    for start, end in pairwise(text.lengths_to_offsets(word_counts + padding).tolist()):
        shingles = np.sort(hashes[start : max(start, end - shingle_size + 1)])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return np.concatenate(sets), text.lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def token_sets(
    shingles: np.ndarray, offsets: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct tokens and the document index of each token."""
    tokens = (shingles // np.uint64(-(-(1 << 32) // num_buckets))).view(np.int64)
    doc_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    is_first = (np.diff(tokens, prepend=-1) != 0) | (
        np.diff(doc_indices, prepend=-1) != 0
    )
    return tokens[is_first], doc_indices[is_first]


def frequency_ranks(
    tokens: np.ndarray, counts: np.ndarray, common: bool = False
) -> np.ndarray:
    """Rank tokens by log frequency, with three levels per doubling of the count. ``common`` tokens sort last."""
    level = np.minimum(3 * np.log2(counts), 63).astype(np.int64) + 64 * common
    return level << 56 | tokens


class CommonTokens:
    """Rank lookup for hot keys: tokens that are too frequent to send to a single task."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        self._tokens = np.append(tokens[order], np.iinfo(np.int64).max)
        self._ranks = frequency_ranks(tokens, counts, common=True)[order]
        self._sieve = np.zeros(1 << 20, bool)
        self._sieve[tokens & len(self._sieve) - 1] = True

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of the common tokens in ``tokens``."""
        candidates = np.flatnonzero(self._sieve[tokens & len(self._sieve) - 1])
        lookup_indices = np.searchsorted(self._tokens, tokens[candidates])
        is_match = self._tokens[lookup_indices] == tokens[candidates]
        return candidates[is_match], self._ranks[lookup_indices[is_match]]


def find_duplicates(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of duplicated 32-bit values and their occurrence counts."""
    packed = np.sort(
        tokens.astype(np.uint64) << np.uint64(32)
        | np.arange(len(tokens), dtype=np.uint64)
    )
    indices = packed.astype(np.uint32)
    values = (packed >> np.uint64(32)).astype(np.uint32)
    run_lengths = np.diff(
        np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    ).astype(np.int32)
    counts = np.empty(len(tokens), np.int32)
    counts[indices] = np.repeat(run_lengths, run_lengths)
    return np.flatnonzero(counts > 1), counts[counts > 1]


def compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute a 128-bit digest of each shingle set."""
    return pa.array(
        [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ],
        pa.binary(),
    )


def compute_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute an XOR bitmap per set. Hamming distance is a lower bound on the size of the symmetric difference."""
    num_bits = 64 * BITMAP_WORDS
    num_sets = len(offsets) - 1
    bit_indices = np.repeat(np.arange(num_sets) * num_bits, np.diff(offsets)) + (
        shingles.view(np.int64) & num_bits - 1
    )
    words = np.packbits(
        np.bincount(bit_indices, minlength=num_sets * num_bits).astype(np.uint8) & 1
    ).view(np.int64)
    return text.to_list_array(words, np.full(num_sets, BITMAP_WORDS))


def shared_prefixes(
    sizes: np.ndarray,
    singleton_counts: np.ndarray,
    ranks: np.ndarray,
    doc_indices: np.ndarray,
    threshold: Fraction,
) -> pa.Array:
    """Return each set's prefix without its leading singleton tokens, which cannot match any other set.

    A set of size ``n`` shares at least ``ceil(threshold * n)`` shingles with any matching set, so the
    first shared shingle lies within its first ``n - ceil(threshold * n) + 1`` elements.
    """
    remaining = (
        sizes
        + (-sizes * threshold.numerator // threshold.denominator)
        + 1
        - singleton_counts
    )
    ranks = ranks[remaining[doc_indices] > 0]
    doc_indices = doc_indices[remaining[doc_indices] > 0]
    counts = np.bincount(doc_indices, minlength=len(sizes))
    lengths = np.clip(remaining, 0, counts)
    return text.to_list_array(
        ranks[
            np.lexsort((ranks, doc_indices))[
                text.concat_ranges(text.lengths_to_offsets(counts)[:-1], lengths)
            ]
        ],
        lengths,
    )


def intersection_and_union_sizes(
    left: pa.Array, right: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the shingle sets for each pair of texts."""
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    shingles, offsets = shingle_sets(texts.dictionary, shingle_size)
    sets = np.split(shingles, offsets[1:-1])
    pairs = texts.indices.to_numpy().reshape(2, -1)
    merged_pairs = (np.sort(np.concatenate([sets[i], sets[j]])) for i, j in pairs.T)
    intersection_sizes = np.array(
        [np.count_nonzero(merged[1:] == merged[:-1]) for merged in merged_pairs],
        np.int64,
    )
    return intersection_sizes, np.diff(offsets)[pairs].sum(axis=0) - intersection_sizes
