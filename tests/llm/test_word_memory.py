"""Tests that the encoder's word cache is memory-efficient and does not affect token IDs."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nearsky.llm.kernels.text import WordwiseEncoder


def code_points(words):
    return [word.encode("utf-32-le") for word in words]


def test_cache_has_low_memory_overhead_per_word():
    texts = pa.array([f"{number:05}" for number in range(50_000)])
    WordwiseEncoder(code_points)(texts)
    encoder = WordwiseEncoder(code_points)
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes / len(texts) < 2 * (5 + 5 * 4)


def test_reencodes_only_words_exceeding_length_limit_or_cache_capacity():
    calls = []
    long_word = "x" * (WordwiseEncoder.LONGEST_REMEMBERED + 1)
    encoder = WordwiseEncoder(
        lambda words: calls.append(words) or code_points(words), capacity=2
    )
    for texts in ([long_word, "a"], ["b", "a", "c"], ["c", "b", long_word, "a"]):
        assert encoder(pa.array(texts)).to_pylist() == code_points(texts)
    assert calls == [[long_word, "a"], ["b", "c"], ["c", long_word]]


@settings(deadline=None)
@given(st.lists(st.lists(st.text("ab é.\0😀"))), st.integers(0, 20))
def test_token_ids_are_independent_of_earlier_batches(batches, capacity):
    encoder = WordwiseEncoder(code_points, capacity)
    for texts in batches:
        assert encoder(pa.array(texts, pa.string())).to_pylist() == code_points(texts)
