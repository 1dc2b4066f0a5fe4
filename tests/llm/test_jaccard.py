"""Tests for the Jaccard join and connected components against brute-force implementations."""

from __future__ import annotations

import random

import pytest

from nearsky.llm import prefixes
from nearsky.llm.components import connected_components
from nearsky.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_similar_pairs,
    make_random_text,
    get_shingles,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import make_dataframe, values


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["the"], [make_random_text(rng.random(), 1)], [words[index], "and"]]
        )
    return " ".join(words)


def make_edge_case_texts():
    """Generate near-threshold clusters, a transitive chain, a shared passage, duplicates and small shingle sets."""
    rng = random.Random(1)
    passage = make_random_text(1, 60)
    long_text = make_random_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, rng, 100),
    ]
    texts += [
        apply_random_edits(make_random_text(seed, 120), rng, rng.randrange(5))
        for seed in (3, 4)
        for _ in range(120)
    ]
    texts += [
        " ".join(make_random_text(5, 400).split()[start : start + 100])
        for start in range(0, 300, 7)
    ]
    texts += [
        f"{passage} {make_random_text(seed, seed % 15)}" for seed in range(100, 160)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 40))) for _ in range(150)]
    texts += [
        " ".join(make_random_text(6, 23).split()[:count]) for count in (23, 20, 16)
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def join(spark):
    with pytest.MonkeyPatch.context() as patch:
        # Raise the sampling rate so that the clusters' tokens count as frequent, as they would in a large corpus.
        patch.setattr(prefixes, "_PROBE_ONE_IN", 4)
        docs = with_conflicting_columns(
            documents(spark, make_edge_case_texts()),
            "size",
            "group",
            "component_id",
            "bucket",
        )
        return JaccardJoin(docs, shingle_words=4, threshold=0.85)


@pytest.fixture(scope="module")
def sets():
    return {
        doc_id: get_shingles(text, 4)
        for doc_id, text in enumerate(make_edge_case_texts())
    }


def test_components_match_brute_force(join, sets):
    component_ids = find_connected_components(sets, find_similar_pairs(sets, 85))
    assert values(join.components()) == [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in sets.items()
    ]


def test_finds_all_similar_pairs_of_distinct_sets_including_at_threshold(join, sets):
    min_id_by_set = {
        frozenset(shingles): doc_id
        for doc_id, shingles in reversed(sets.items())
        if shingles
    }
    representatives = [
        (doc_id, min_id_by_set.get(frozenset(shingles), doc_id))
        for doc_id, shingles in sets.items()
    ]
    assert values(join.membership(), "doc_id", "representative") == representatives
    expected = find_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}, 85
    )
    assert (17, 20) in {pair[2:] for pair in expected}
    assert values(join.links()) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_random_text(1, 200)
    other = make_random_text(2, 200)
    rows = [
        (7, text, "a"),
        (7, text, "a"),
        (9, f"{text} more", "b"),
        (None, other, "c"),
        (-(2**63), other, None),
    ]
    rows += [
        (2**63 - 1, other, "d"),
        (3, None, "e"),
        (4, None, "f"),
        (5, "first", "g"),
        (5, "second", "h"),
    ]
    deduplicated_df = JaccardJoin(
        make_dataframe(spark, "doc_id bigint, text string, digest string", rows)
    ).survivors()
    assert values(deduplicated_df, "doc_id", "digest") == [
        (-(2**63), None),
        (3, "e"),
        (4, "f"),
        (5, "h"),
        (7, "a"),
    ]


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_parameters(spark, options):
    with pytest.raises(ValueError):
        JaccardJoin(documents(spark, []), **options)


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(600)] + [
        (5_000, node) for node in range(1_000, 1_800)
    ]
    edges += [(rng.randrange(-900, 0), rng.randrange(-900, 0)) for _ in range(500)] + [
        (7, 8),
        (8, 7),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        make_dataframe(spark, "a bigint, b bigint", [*edges, (9_000, 9_000)]),
        links_per_task=300,
    )
    assert values(components_df) == sorted(expected.items())
