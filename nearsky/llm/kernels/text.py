"""Vectorised text operations on flat buffers that split batches into words and process each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
TOKEN_ID = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds ``limit`` by at most their last item."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffer of a string or binary array with no nulls."""
    _, offset_buffer, data = (large_values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_values.offset : large_values.offset + len(large_values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``offsets`` and ``data`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def concatenate(parts: pa.Array, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Gather ``parts`` by ``indices`` and concatenate each segment defined by ``offsets`` into one binary value."""
    byte_offsets, data = to_buffers(parts.take(indices))
    return from_buffers(byte_offsets[offsets], data)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace.

    Returns:
        A dictionary of distinct words, the dictionary index of each word occurrence, and the per-text offsets.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    words = lists.flatten().dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across processes."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one item to each sequence."""
    mixed = hashes ^ items
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


class WordwiseEncoder:
    """Encodes texts as token ids, tokenizing each distinct word once and caching the result.

    Texts are split before every space adjacent to a visible ASCII character, and between an ASCII
    letter and a following ASCII non-letter. The ids match whole-text encoding for any tokenizer that
    ends a word at its last letter and either attaches a space to the next word or drops it.

    Args:
        encode_words: Returns the token ids for each word in a list, as little-endian 32-bit integers.
        capacity: Maximum number of words cached across batches.
    """

    LONGEST_REMEMBERED = 64

    def __init__(
        self, encode_words: Callable[[list[str]], list[bytes]], capacity: int = 600_000
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        # Cache in flat arrays, because a dict of Python objects uses several times more memory on every worker.
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def __call__(self, texts: pa.Array) -> pa.Array:
        offsets, data = to_buffers(texts)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_buffers(boundaries, data).view(pa.string()).dictionary_encode()
        return concatenate(
            self._ids_of(words.dictionary),
            words.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up the token ids for each word, encoding any cache misses. ``words`` must be distinct."""
        indices = pc.index_in(self._known["word"], words)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        ids = pa.concat_arrays([*cached_ids.chunks, self._learn(words.take(misses))])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _learn(self, words: pa.Array) -> pa.Array:
        """Tokenize new words and cache the short ones until the cache is full."""
        ids = pa.array(
            self._encode_words(words.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        if remaining_capacity := self._capacity - len(self._known):
            is_short = pc.less_equal(pc.utf8_length(words), self.LONGEST_REMEMBERED)
            new_entries = pa.table({"word": words, "ids": ids}).filter(is_short)
            self._known = pa.concat_tables(
                [self._known, new_entries[:remaining_capacity]]
            ).combine_chunks()
        return ids
