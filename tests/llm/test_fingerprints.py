"""Tests for bottom-k sketch estimates against exact set operations."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from nearsky.llm import fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import get_final_plan, make_dataframe, values


def compare_fingerprints(spark, pairs, k=fingerprints.SKETCH_SIZE):
    sketches_df = make_dataframe(spark, "a string, b string", pairs).withColumns(
        {column: fingerprints.compute_sketch(column, k) for column in "ab"}
    )
    a, b = col("a"), col("b")
    similarity_cols = fingerprints.estimate_jaccard(
        a, b, k
    ), fingerprints.estimate_containment(a, b, k)
    return [
        tuple(row)
        for row in sketches_df.select(
            *similarity_cols, fingerprints.distinct_shingles(a, k)
        ).collect()
    ]


def test_estimates_are_exact_below_sketch_capacity(spark):
    pairs = [
        ("a b c d e f", "A  b\nc d e f g h"),
        ("a b", "a b"),
        ("a b", "b a"),
        ("x " * 50, "x x x x x"),
    ]
    pairs += [(None, " "), ("", "word"), ("word", None)]
    expected = [
        (0.5, 1, 2),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 1),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]
    assert compare_fingerprints(spark, pairs) == expected


def test_long_text_estimates_are_within_tolerance_wherever_texts_differ(spark):
    start, middle, end = (make_random_text(seed, 6_000) for seed in range(3))
    pairs = [
        (f"{start} {middle}", f"{start} {end}"),
        (end, f"{start} {middle} {end}"),
        (start, middle),
    ]
    for pair, (jaccard, containment, distinct_count) in zip(
        pairs, compare_fingerprints(spark, pairs, k=1_024)
    ):
        a, b = (get_shingles(text, 5) for text in pair)
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=0.05)
        assert containment == pytest.approx(len(a & b) / len(a), abs=0.05)
        assert distinct_count == pytest.approx(len(a), rel=0.1)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = make_random_text(4, 10_000).split()
    chunks = [
        ("book", " ".join(words[start : start + 1_004]))
        for start in range(0, 10_000, 1_000)
    ]
    df = make_dataframe(
        spark,
        "hash string, text string",
        [*chunks, chunks[0], ("whole", " ".join(words)), (None, None)],
    )
    merged = dict(
        fingerprints.merge_sketches_by_group(
            fingerprints.with_fingerprints(df), "hash"
        ).collect()
    )
    assert merged["book"] == merged["whole"]
    assert (len(merged["book"]), merged[None]) == (fingerprints.SKETCH_SIZE, [])


def test_edge_case_and_duplicate_texts_are_sketched_natively_and_round_trip_through_hex(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, make_random_text(1, 100)] * 2
    sketches_df = fingerprints.with_fingerprints(
        with_conflicting_columns(documents(spark, texts), "sketch", "distinct_shingles")
    )
    assert values(sketches_df, "doc_id", "distinct_shingles") == [
        (n, len(get_shingles(t, 5))) for n, t in enumerate(texts)
    ]
    assert not any(
        node in get_final_plan(sketches_df) for node in ("Python", "Exchange")
    )
    round_tripped = fingerprints.from_hex(fingerprints.to_hex(col("sketch")))
    assert sketches_df.filter(round_tripped == col("sketch")).count() == len(texts)
    assert fingerprints.with_fingerprints(documents(spark, [])).collect() == []
