"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

``tokenize_and_chunk`` produces chunks, ``pack_chunks`` assigns each a sequence and offset, and ``assemble_sequences``
concatenates the ids of each sequence. Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import math
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from nearsky.llm.documents import sanitise_text
from nearsky.llm.kernels import text
from nearsky.llm.kernels.memory import release_memory
from nearsky.llm.tasks import WorkerCache

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 8192
CHUNKS_PER_SHARD = 20_000
_BYTES_PER_TOKEN = 3
_WORDS_PER_CALL = 512
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")


class _WordTokenizer:
    """Encodes each word in a list as token ids, using the ``tokenizers`` library.

    Normalisation and pre-tokenization take most of that library's time. If they only map Latin letters
    character by character, words of those letters take a fast path straight to the tokenizer's model.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        probe = f" {_LATIN_LETTERS}"
        self._spelling = {
            ord(character): "".join(self._pre_tokens(character)) for character in probe
        }
        self._only_respells = self._pre_tokens(probe) == [
            probe.translate(self._spelling)
        ]

    def __call__(self, words: list[str]) -> list[bytes]:
        fast_path_mask = [
            self._only_respells and bool(_PLAIN_WORD.fullmatch(word)) for word in words
        ]
        slow_path_ids = self._in_full(
            [
                word
                for word, use_fast_path in zip(words, fast_path_mask)
                if not use_fast_path
            ]
        )
        tokenize = self._tokenizer.model.tokenize

        def encode_fast(word: str) -> bytes:
            ids = [token.id for token in tokenize(word.translate(self._spelling))]
            return struct.pack(f"<{len(ids)}I", *ids)

        return [
            encode_fast(word) if use_fast_path else next(slow_path_ids)
            for word, use_fast_path in zip(words, fast_path_mask)
        ]

    def _pre_tokens(self, word: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word = normalizer.normalize_str(word) if normalizer else word
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(word)]
            if pre_tokenizer
            else [word]
        )

    def _in_full(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * text.TOKEN_ID.itemsize
            )
            yield from text.from_buffers(
                offsets, np.array(encoding.ids, text.TOKEN_ID)
            ).to_numpy(zero_copy_only=False)


def _build_encoder(definition: str) -> text.WordwiseEncoder:
    return text.WordwiseEncoder(_WordTokenizer(definition))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split the result into chunks of up to ``capacity`` tokens.

    A null or empty text yields only the end token, and special-token strings are encoded as ordinary
    text. Each row is a document, even if it is a duplicate or its id is null. Other columns are ignored.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        tokenizer_path: Path to a ``tokenizers`` file. The tokenizer must never merge across words.
        capacity: The sequence length in tokens.
        end_id: The end-of-document token id.

    Returns:
        ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids``.
    """
    encoder = WorkerCache(
        docs.sparkSession,
        _build_encoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, data = text.to_buffers(encoder.get()(batch["text"]))
        offsets = offsets // text.TOKEN_ID.itemsize
        sizes = np.diff(offsets) + 1
        counts = -(-sizes // capacity)
        text_idx = np.repeat(np.arange(len(batch)), counts)
        chunk_idx = text.concat_ranges(np.zeros_like(counts), counts)
        length = np.minimum(sizes[text_idx] - chunk_idx * capacity, capacity)
        terminated_ids = np.insert(data.view(text.TOKEN_ID), offsets[1:], end_id)
        ids = text.from_buffers(
            text.lengths_to_offsets(length) * text.TOKEN_ID.itemsize, terminated_ids
        )
        columns = [
            batch["doc_id"].take(text_idx),
            chunk_idx.astype(np.int32),
            chunk_idx * capacity,
            length,
            ids,
        ]
        return pa.record_batch(
            columns, names=["doc_id", "piece", "start", "length", "ids"]
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                chunk_batch(batch[part])
                for part in text.slices_by_size(text.byte_lengths(batch["text"]))
            )
        release_memory()

    texts = docs.select(col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    return texts.mapInArrow(
        chunk_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class BestFitPacker:
    """Online best-fit bin packing in bounded space.

    Bit ``n`` of a bitmask is set while some open bin has exactly ``n`` free slots, so the
    tightest bin that fits is the lowest set bit at or above the item's size. When a new bin is needed
    and ``open_bins`` are already open, the fullest (the lowest set bit overall) is closed permanently.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._may_open = open_bins
        self._occupied = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset in it."""
        if size is None or not 0 < size <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {size}"
            )
        if candidate_mask := self._occupied >> size << size:
            bin_id, free_space = self._take_fullest(candidate_mask)
        else:
            if not self._may_open:
                self._take_fullest(self._occupied)
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if remaining := free_space - size:
            self._bins_by_space[remaining].append(bin_id)
            self._occupied |= 1 << remaining
            self._may_open -= 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_space = (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._occupied ^= 1 << free_space
        self._may_open += 1
        return bin_id, free_space


def estimate_shard_count(docs: DataFrame, capacity: int = SEQUENCE_LENGTH) -> int:
    """Estimate the shards needed for about ``CHUNKS_PER_SHARD`` chunks each, from text sizes without tokenizing."""
    num_chunks = docs.agg(
        F.sum(1 + floor(octet_length(sanitise_text()) / (capacity * _BYTES_PER_TOKEN)))
    ).first()[0]
    return math.ceil((num_chunks or 1) / CHUNKS_PER_SHARD)


def pack_chunks(
    chunks: DataFrame,
    shards: int,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, packing each sequence's chunks contiguously from offset 0.

    Chunks are hash-partitioned into shards, and each shard streams through its own ``BestFitPacker``, longest
    chunk first with ties broken by ``doc_id`` and ``piece``. The result therefore does not depend on input
    order, partitioning or retries, and sharding costs about one partially filled sequence per shard.

    Args:
        chunks: Rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
            fails the job. Other columns are passed through.
        shards: The number of shards to pack independently, e.g. from ``estimate_shard_count``.
        capacity: The sequence length in tokens.
        open_bins: The maximum number of open sequences per shard.
    """
    if shards < 1 or open_bins < 1:
        raise ValueError("packing needs at least one shard and one open bin")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            for row, (shard_id, length) in enumerate(
                zip(batch["sequence_id"].to_pylist(), batch["length"].to_pylist())
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                assignments[:, row] = shard_id << 32 | bin_id, offset
            yield pa.record_batch(
                [*batch.columns[:-2], *assignments], names=batch.schema.names
            )

    # Until a chunk is packed, its sequence_id holds its shard id.
    placeholders = {
        "sequence_id": pmod(xxhash64("doc_id", "piece"), lit(shards)),
        "offset": lit(0).cast("bigint"),
    }
    sharded = (
        chunks.drop(*placeholders)
        .withColumns(placeholders)
        .repartitionById(shards, col("sequence_id").cast("int"))
    )
    sorted_chunks = sharded.sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "piece"
    )
    return sorted_chunks.mapInArrow(pack_partition, sharded.schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its unpadded ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
