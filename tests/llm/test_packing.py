"""Tests for best-fit packing, using full-text tokenization and a list-based packer as references."""

from __future__ import annotations

import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from nearsky.llm import jobs, packing
from nearsky.llm.documents import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    load_fixture_rows,
    make_tokenizer_edge_cases,
    with_conflicting_columns,
)
from tests.support import make_dataframe, get_fixture_dir, values


def encode_texts(texts, name=jobs.WORD_VOCABULARY):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_packer_selects_best_fit_bin_and_evicts_fullest_first(sizes, open_bins):
    packer, loads, load_by_bin = packing.BestFitPacker(20, open_bins), [], {}
    for size in sizes:
        offset = max((load for load in loads if load + size <= 20), default=0)
        if offset or len(loads) == open_bins:
            loads.remove(offset or max(loads))
        loads += [offset + size] * (offset + size < 20)
        bin_id, actual_offset = packer.place(size)
        assert actual_offset == offset == load_by_bin.get(bin_id, 0)
        load_by_bin[bin_id] = offset + size


def test_fixture_documents_pack_into_near_minimal_sequence_count(spark):
    docs = load_fixture_rows("sf0.01", "documents")
    expected = []
    for doc, ids in zip(docs, encode_texts(doc["text"] for doc in docs)):
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = np.array(ids[start : start + 2048], "<u4")
            expected.append(
                (doc["doc_id"], chunk_index, start, len(chunk), zlib.crc32(chunk))
            )
    packed_df = jobs.pack_documents(spark, get_fixture_dir("sf0.01"))
    assert values(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)

    placements = values(packed_df, "sequence_id", "offset", "length")
    sequences = [
        np.array(list(group))
        for _, group in groupby(placements, lambda placement: placement[0])
    ]
    for _, offsets, lengths in map(np.transpose, sequences):
        assert offsets.tolist() == [0, *lengths.cumsum()[:-1]]
        assert lengths.sum() <= 2048
    assert len(sequences) <= 1 + 1.005 * sum(row[3] for row in expected) / 2048


@pytest.mark.parametrize("name", [jobs.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_assembled_sequences_preserve_tokens_of_edge_case_and_duplicate_rows(
    spark, name
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, *make_tokenizer_edge_cases(500)]
        ),
        (3, "one"),
        (None, "nameless"),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", rows), "length", "ids"
    )
    chunks_df = with_conflicting_columns(
        packing.tokenize_and_chunk(docs_df, resolve_tokenizer_path(name), capacity=64),
        "offset",
        "sequence_id",
    )
    actual = []
    for sequence in packing.assemble_sequences(
        packing.pack_chunks(chunks_df, shards=3, capacity=64, open_bins=4)
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= 64
        actual += zip(
            sequence.doc_ids,
            map(np.ndarray.tolist, np.split(ids, sequence.offsets[1:])),
        )
    tokenized_rows = zip(rows, encode_texts([text for _, text in rows], name))
    expected = [
        (doc_id, ids[start : start + 64])
        for (doc_id, _), ids in tokenized_rows
        for start in range(0, len(ids), 64)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_packing_is_independent_of_input_partitioning(spark):
    rng = random.Random(0)
    chunks_df = make_dataframe(
        spark,
        "doc_id bigint, piece int, length bigint",
        [(n, 0, rng.randint(1, 9)) for n in range(500)],
    )
    first, second = (
        values(
            packing.pack_chunks(
                chunks_df.repartition(num_partitions), shards=5, capacity=10
            )
        )
        for num_partitions in (1, 7)
    )
    assert first == second


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    chunks_df = make_dataframe(
        spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)]
    )
    with pytest.raises(PythonException, match="1 to 10 tokens"):
        packing.pack_chunks(chunks_df, shards=1, capacity=10).collect()
