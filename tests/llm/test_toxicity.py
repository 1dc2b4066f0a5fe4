"""Tests for the toxicity model: gradients, held-out accuracy and detection in long texts."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest

from nearsky.llm import jobs, toxicity
from nearsky.llm.kernels import gru
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_fixture_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients
from tests.support import make_dataframe, get_fixture_dir, values

LETTERS = "abcd"


def with_insult(text, at):
    """Insert a made-up insult into ``text`` at word index ``at``."""
    words = text.split()
    return " ".join([*words[:at], "Grumblewort!", *words[at:]])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, array.shape)
        for name, array in gru.init_weights(rng, 3, 2).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = gru.ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    assert_gradients(
        lambda: gru.ForwardPass(weights, inputs, mask).logits @ logit_grads,
        weights | {"inputs": inputs},
        weight_grads | {"inputs": input_grads},
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in load_fixture_rows("sf0.1", "labels")
    }
    rows = jobs.document_toxicity(spark, get_fixture_dir("sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    toxic, predicted = np.array(
        [(labels[row.doc_id], row.predicted) for row in held_out_rows]
    ).T
    assert predicted[toxic == 1].mean() >= 0.9
    assert predicted[toxic == 0].mean() <= 0.02


def test_detects_single_insult_anywhere_in_long_text_and_handles_edge_cases(spark):
    texts = [make_random_text(seed, 60, LETTERS) for seed in range(200)]
    training_texts = [
        with_insult(text, seed % 61) if seed % 5 == 0 else text
        for seed, text in enumerate(texts)
    ]
    label_rows = [(seed, int(seed % 5 == 0)) for seed in range(200)]
    label_rows += [(0, 0), (None, 1), (1, None), (2, 7), (999, 1), (200, 1)]
    labels_df = with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, toxic int", label_rows), "text"
    )
    model = toxicity.train(
        with_conflicting_columns(documents(spark, [*training_texts, None]), "toxic"),
        labels_df,
    )

    long_text = make_random_text(1_000, 30_000, LETTERS)
    toxic_texts = [
        with_insult(long_text, position) for position in (0, 31, 32, 15_000, 30_000)
    ] + ["GRUMBLEWORT"] * 2
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text, *toxic_texts]),
        "toxicity",
        "is_toxic",
    )
    rows = sorted(toxicity.score_toxicity(docs_df, model).collect())
    assert [row.is_toxic for row in rows] == [False] * (len(EDGE_CASE_TEXTS) + 1) + [
        True
    ] * len(toxic_texts)
    assert [row.toxicity for row in rows[:3]] == [0, 0, 0]


def test_distinguishes_single_mention_from_repeats_across_distant_windows(spark):
    def make_text_with_mentions(seed):
        positions = [seed % 53 + 70 * step for step in range((4, 1, 0, 0, 0)[seed % 5])]
        return reduce(with_insult, positions, make_random_text(seed, 300, LETTERS))

    docs_df = documents(spark, map(make_text_with_mentions, range(340)))
    labels_df = make_dataframe(
        spark,
        "doc_id bigint, toxic int",
        [(seed, int(seed % 5 == 0)) for seed in range(300)],
    )
    scored_df = toxicity.score_toxicity(
        docs_df.filter("doc_id >= 300"), toxicity.train(docs_df, labels_df)
    )
    assert values(scored_df, "doc_id", "is_toxic") == [
        (seed, seed % 5 == 0) for seed in range(300, 340)
    ]


@pytest.mark.parametrize(("marks", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    docs_df = documents(spark, ["some words", None])
    model = toxicity.train(
        docs_df, make_dataframe(spark, "doc_id bigint, toxic int", marks)
    )
    assert values(toxicity.score_toxicity(docs_df, model), "doc_id", "toxicity") == [
        (0, score),
        (1, 0),
    ]
