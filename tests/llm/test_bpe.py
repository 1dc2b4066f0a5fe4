"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import struct

import numpy as np
import pytest
import tiktoken

from nearsky.llm import bpe, jobs
from nearsky.llm.documents import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_fixture_rows,
    make_tokenizer_edge_cases,
    with_conflicting_columns,
)
from tests.support import get_final_plan, get_fixture_dir, values

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.mark.parametrize("name", [jobs.BYTE_VOCABULARY, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    ranks = bpe.read_ranks(resolve_tokenizer_path(name))
    reference = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    unicode_sample = "a".join(
        chr(code_point)
        for code_point in range(1, 0x40000, 13)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        unicode_sample,
        *make_tokenizer_edge_cases(3_000),
        *(row["text"] for row in load_fixture_rows("sf0.001", "documents")),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "decoded")
    rows = values(
        bpe.round_trip(docs, bpe.serialise_model(ranks)), "doc_id", "ids", "decoded"
    )
    for text, (_, ids, decoded) in zip(texts, rows, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(
            text or ""
        )
        assert decoded == (text or "").encode()


def test_lowest_rank_merges_first_and_in_vocabulary_pre_tokens_skip_merging(spark):
    model = bpe.serialise_model(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 300}
    )
    encoded = values(
        bpe.encode(documents(spark, ["abc", "aaa", "xyz", "xyzz"]), model),
        "doc_id",
        "ids",
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in encoded] == [
        [97, 256],
        [258, 97],
        [300],
        [*b"xyzz"],
    ]


def test_invalid_token_ids_decode_to_null(spark):
    packed_ids = [struct.pack("<2I", 104, 255), b"", None]
    packed_ids += [b"\1\0", struct.pack("<I", 256), struct.pack("<2I", 1, 2**32 - 1)]
    df = spark.createDataFrame(list(enumerate(packed_ids)), "doc_id bigint, ids binary")
    decoded = values(
        bpe.decode(df, bpe.serialise_model(BYTE_RANKS | {b"ab": 257})),
        "doc_id",
        "decoded",
    )
    assert [row[1] for row in decoded] == [b"h\xff", b"", None, None, None, None]


def test_rejects_vocabulary_missing_single_bytes():
    with pytest.raises(ValueError, match="256 single bytes"):
        bpe.serialise_model({b"a": 0})


def test_job_plan_has_one_python_operator_and_no_shuffle(spark):
    plan = get_final_plan(jobs.token_digests(spark, get_fixture_dir("sf0.001")))
    assert plan.count("MapInArrow") == plan.count("apply(") == 1
    assert "Exchange" not in plan
