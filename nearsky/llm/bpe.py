"""Byte-level BPE encoding and decoding, using a SentencePiece model built from a ranked vocabulary.

SentencePiece repeatedly merges the adjacent pair that forms the highest-scoring piece, leftmost
first. Mapping each byte to one character and scoring by negative rank makes this equivalent to merging
by rank. No training is needed. Token ids are stored as little-endian uint32 values in a binary column.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Mapping
from itertools import accumulate, chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when

from nearsky.llm.documents import sanitise_text
from nearsky.llm.kernels import text
from nearsky.llm.tasks import WorkerCache, with_binary_columns

# The pre-tokenization pattern used by the public byte-level vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to code point U+0100 + b, so SentencePiece sees no spaces or control characters.
_BYTE_TO_CODEPOINT = {byte: 0x100 + byte for byte in range(256)}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

# Enum values and field numbers from SentencePiece's protobuf model format.
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_BPE = 2
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}

_Step = Callable[[pa.Array], pa.Array]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_message(
    field_numbers: Mapping[str, int], **fields: bytes | float | int
) -> bytes:
    encoded = b""
    for name, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_numbers[name] << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_numbers[name] << 3 | 5) + struct.pack(
                "<f", value
            )
        else:
            encoded += _encode_varint(field_numbers[name] << 3) + _encode_varint(value)
    return encoded


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece model whose ids are the ranks. Unused ranks become placeholders that are never emitted.

    Raises:
        ValueError: A single-byte token is missing from the vocabulary, so some texts could not be encoded.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must rank all 256 single bytes")
    tokens = {rank: token for token, rank in ranks.items() if token}
    pieces = [
        (
            (_token_to_piece(tokens[rank]), _NORMAL)
            if rank in tokens
            else (f"<unused {rank}>", _CONTROL)
        )
        for rank in range(max(tokens) + 1)
    ] + [("<unk>", _UNKNOWN)]
    encoded_pieces = b"".join(
        _encode_message(
            _MODEL_FIELDS,
            pieces=_encode_message(
                _PIECE_FIELDS, piece=piece.encode(), score=float(-rank), type=piece_type
            ),
        )
        for rank, (piece, piece_type) in enumerate(pieces)
    )
    trainer = _encode_message(
        _TRAINER_FIELDS, model_type=_BPE, vocab_size=len(pieces), unk_id=len(pieces) - 1
    )
    normalizer = _encode_message(
        _NORMALIZER_FIELDS,
        name=b"identity",
        add_dummy_prefix=0,
        remove_extra_whitespaces=0,
        escape_whitespaces=0,
    )
    return encoded_pieces + _encode_message(
        _MODEL_FIELDS, trainer_spec=trainer, normalizer_spec=normalizer
    )


def _build_encoder(model: bytes) -> text.WordwiseEncoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    piece_to_ids = {
        processor.id_to_piece(token_id): [token_id]
        for token_id in range(len(processor))
    }
    pre_tokenize = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str

    def encode_words(words: list[str]) -> list[bytes]:
        matches = [
            [_token_to_piece(match.encode()) for match, _ in pre_tokenize(word)]
            for word in words
        ]
        pre_tokens = list(chain.from_iterable(matches))
        merged_ids = processor.encode(pre_tokens, num_threads=1) if pre_tokens else []
        # A pre-token in the vocabulary encodes as a single token, even if no merge sequence produces it.
        ids = map(piece_to_ids.get, pre_tokens, merged_ids)
        ids_by_word = (
            list(chain.from_iterable(islice(ids, len(word_matches))))
            for word_matches in matches
        )
        return [
            struct.pack(f"<{len(word_ids)}I", *word_ids) for word_ids in ids_by_word
        ]

    return text.WordwiseEncoder(encode_words)


class _Decoder:
    """Decodes a batch of token ids to bytes by inverting the byte-to-code-point mapping."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(token_id) for token_id in range(len(processor))]
        tokens = [
            (
                b""
                if piece.isascii()
                else piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            )
            for piece in pieces
        ]
        self._tokens = pa.array(tokens, pa.binary())
        self._is_placeholder = text.byte_lengths(self._tokens) == 0

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        offsets, data = text.to_buffers(packed_ids.fill_null(b""))
        offsets = offsets // text.TOKEN_ID.itemsize
        ids = np.minimum(data.view(text.TOKEN_ID), len(self._tokens) - 1)
        unknown_counts = np.diff(
            np.searchsorted(np.flatnonzero(self._is_placeholder[ids]), offsets)
        )
        is_invalid = (unknown_counts > 0) | packed_ids.is_null().to_numpy(
            zero_copy_only=False
        )
        return text.concatenate(self._tokens, ids, offsets).take(
            pa.array(np.arange(len(packed_ids)), mask=is_invalid)
        )


def _chain_steps(
    model: bytes, *builders: Callable[[bytes], _Step]
) -> Callable[[pa.Array], list[pa.Array]]:
    """Build a function that passes each step's output to the next and returns the outputs of all steps."""
    steps = [build(model) for build in builders]
    return lambda values: list(
        accumulate(steps, lambda result, step: step(result), initial=values)
    )[1:]


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Add or replace ``ids`` with the token ids of each row's full ``text``, without a shuffle.

    Null or empty text yields no tokens. Special-token strings are encoded as ordinary text.
    """
    return with_binary_columns(
        docs,
        WorkerCache(docs.sparkSession, _chain_steps, model, _build_encoder),
        sanitise_text(),
        ["ids"],
    )


def decode(docs: DataFrame, model: bytes) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from ``ids``. Cast it to a string to get the text.

    The result is null if ``ids`` is null, ends with a truncated id or contains an out-of-vocabulary id.
    """
    ids = when(octet_length("ids") % text.TOKEN_ID.itemsize == 0, col("ids"))
    return with_binary_columns(
        docs,
        WorkerCache(docs.sparkSession, _chain_steps, model, _Decoder),
        ids,
        ["decoded"],
    )


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode in one Python worker per task. Chaining ``encode`` and ``decode`` would start two."""
    pipeline = WorkerCache(
        docs.sparkSession, _chain_steps, model, _build_encoder, _Decoder
    )
    return with_binary_columns(docs, pipeline, sanitise_text(), ["ids", "decoded"])
