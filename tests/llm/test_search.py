"""Tests for exact top-k search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np

from nearsky.llm.kernels import pivots
from nearsky.llm.search import PivotIndex, quantise
from tests.llm.corpus import with_conflicting_columns
from tests.support import values


def run_index_search(spark, rows, k, **index_options):
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"),
        "vector",
        "block",
    )
    vectors_df = quantise(embeddings_df)
    return values(
        PivotIndex(vectors_df, **index_options).search(
            vectors_df.filter("vec_id % 10 = 0"), k, block_queries=16
        )
    )


def brute_force_top_k(vectors, k):
    for query_id, query in sorted(vectors.items()):
        if query_id % 10 == 0:
            scores = [
                (-sum(x * y for x, y in zip(query, vector)), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id
            ]
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
            )


def test_merged_blocks_match_brute_force_and_break_ties_by_smaller_id(spark):
    rng = np.random.default_rng(0)
    valid_vectors = {
        n: [0.5, -0.25, 0.1] if n % 3 == 0 else (rng.normal(size=3) * (n % 7)).tolist()
        for n in range(1_500)
    }
    valid_vectors |= {-10: [], 2_000: [1.0], 2_001: [0.1] * 5}
    invalid_rows = [
        (3_000, None),
        (3_010, [1.0, None, 2.0]),
        (3_020, [math.nan] * 3),
        (3_030, [-math.inf] * 3),
        (None, [9.0]),
    ]
    quantised = {
        n: [math.floor(1024 * x) for x in vector] for n, vector in valid_vectors.items()
    }
    actual = run_index_search(
        spark,
        [*valid_vectors.items(), (0, valid_vectors[0]), *invalid_rows],
        k=10,
        pivot_count=8,
        block_rows=600,
    )
    assert actual == list(brute_force_top_k(quantised, 10))


def test_returns_all_candidates_when_fewer_than_k_and_clamps_scores_to_int64(spark):
    rows = [(0, [1e12]), (1, [1e12]), (2, [-1e12]), (3, [1.0])]
    assert run_index_search(spark, rows, k=10) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 1024**2 * 10**12),
        (0, 3, 2, -(2**63)),
    ]


def test_pivots_prune_most_clustered_rows_without_losing_recall():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 64))
    vectors = np.floor(
        100 * (centres.repeat(100, axis=0) + rng.normal(0, 0.05, (4_000, 64)))
    ).astype(np.int64)
    block = pivots.PivotBlock(
        np.arange(4_000), vectors, *pivots.build_pivot_table(vectors, 48)
    )
    for query in vectors[::200]:
        ids, _, scored_count = block.search(-1, query, 10)
        assert (
            ids.tolist() == np.argsort(-(vectors @ query), kind="stable")[:10].tolist()
        )
        assert scored_count <= 512
