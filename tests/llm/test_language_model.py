"""Tests for the language model: gradients, causality, total probability, exact counts and held-out likelihood."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from nearsky.llm import bpe, jobs
from nearsky.llm.documents import resolve_tokenizer_path
from nearsky.llm.kernels import attention, subword_model
from nearsky.llm.kernels.text import split_words
from nearsky.llm.language_model import LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_fixture_rows,
    make_random_text,
    with_conflicting_columns,
    words_of,
)
from tests.llm.gradients import assert_gradients
from tests.support import make_dataframe, values


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(jobs.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def texts():
    return [row["text"] for row in load_fixture_rows("sf0.01", "documents")]


@pytest.fixture(scope="module")
def model(spark, ranks, texts):
    return LanguageModel.train(
        with_conflicting_columns(
            documents(spark, [*texts[:800], *EDGE_CASE_TEXTS]), "name", "slot"
        ),
        ranks,
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(
        rng, rows=6, width=3, window=5, hidden=4, classes=3
    )
    return {
        name: rng.normal(0, 0.7, array.shape) for name, array in initial_weights.items()
    }


def count_pairs(ranks, texts):
    ids, _ = subword_model.SubwordEncoder(ranks)(
        *split_words(pa.array([text or "" for text in texts]))
    )
    return Counter(pairwise(ids.tolist()))


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs = rng.integers(6, size=(4, 5))
    targets = rng.integers(3, size=(4, 5))
    loss_weights = rng.random(20)
    forward = partial(
        attention.ForwardPass, network, inputs, targets, prior=rng.random((6, 3))
    )
    assert_gradients(
        lambda: -forward().log_probabilities() @ loss_weights,
        network,
        forward().gradients(loss_weights),
    )


def test_attention_is_causal(network):
    inputs = np.array([[0, 1, 2, 3, 4], [0, 1, 5, 3, 4]])
    result = attention.ForwardPass(
        network, inputs, np.zeros_like(inputs), prior=np.ones((6, 3))
    )
    original, perturbed = result.log_probabilities().reshape(2, 5)
    assert np.isclose(original, perturbed, rtol=0, atol=1e-12).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_exp_approximation_error_is_within_input_precision():
    exponents = np.linspace(-60, 60, 200_001, dtype=np.float32)
    error = np.abs(
        attention.exp_by_arithmetic(exponents.copy())
        / np.exp(exponents.astype(np.float64))
        - 1
    )
    assert (error <= 1e-6 + np.abs(exponents) * np.finfo(np.float32).eps).all()


@pytest.mark.parametrize("first", [0, 2])
def test_scorer_matches_forward_pass_and_skips_context_positions(network, first):
    rng = np.random.default_rng(3)
    ids = rng.integers(12, size=(7, 5))
    targets = rng.integers(3, size=(7, 5))
    prior = rng.random((12, 3))
    expected = (
        attention.ForwardPass(network, ids % 6, targets, prior, ids)
        .log_probabilities()
        .reshape(7, 5)
    )
    expected[:, :first] = 0
    actual = attention.Scorer(network, prior).log_probabilities(
        ids.T % 6, targets.T, ids.T, first
    )
    np.testing.assert_allclose(actual.T, expected, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("overlap", [0, 1, 2])
def test_sequence_probabilities_sum_to_one_with_each_token_scored_once(overlap):
    def concat_sequences(sequences):
        ids = np.array(
            [2, *(token for sequence in sequences for token in (*sequence, 2))]
        )
        return ids, np.flatnonzero(ids == 2)

    def aggregate_counts(key_fn, num_keys):
        keys = key_fn(*np.nonzero(counts))
        return np.bincount(keys, counts[counts > 0], num_keys), np.bincount(
            keys, minlength=num_keys
        )

    rng = np.random.default_rng(2)
    ids, ends = concat_sequences(
        rng.integers(2, size=length - 1) for length in rng.geometric(0.5, 20_000)
    )
    counts = np.bincount(3 * ids[:-1] + ids[1:]).reshape(3, 3)
    shape = subword_model.ModelShape(window=3, classes=2, rows=8)
    tables = subword_model.build_count_tables(aggregate_counts, 3, shape)
    weights = tables | subword_model.warm_start(
        tables, ids, ends, shape, steps=100, seed=0
    )
    all_sequences = concat_sequences(
        sequence for length in range(15) for sequence in product((0, 1), repeat=length)
    )
    all_ids = all_sequences[0]
    log_shares = subword_model.log10_shares(
        weights,
        subword_model.encode_bigrams(all_ids),
        counts[all_ids[:-1], all_ids[1:]],
    )
    total = (
        10
        ** subword_model.log10_probabilities(
            weights, *all_sequences, log_shares, overlap
        )
    ).sum()
    assert total == pytest.approx(1, abs=1e-3)


def test_count_tables_use_full_corpus_regardless_of_warm_start_size(
    spark, ranks, model, texts
):
    corpus = [*texts[:800], *EDGE_CASE_TEXTS]
    weights = LanguageModel.train(
        documents(spark, corpus).repartition(3), ranks, warm_documents=5
    ).weights
    for name in ("row_of", "class_of", "prior"):
        np.testing.assert_array_equal(weights[name], model.weights[name])

    row_of = weights["row_of"]
    class_of = weights["class_of"]
    frequency = Counter()
    next_class_counts = np.zeros(weights["prior"].shape)
    for (prev_id, next_id), count in count_pairs(ranks, corpus).items():
        frequency[next_id] += count
        next_class_counts[prev_id, class_of[row_of[next_id]]] += count
    most_frequent = sorted(
        frequency, key=lambda subword: (-frequency[subword], subword)
    )[:1024]
    assert row_of[most_frequent].tolist() == list(range(1024))
    next_class_counts += (
        10 * (next_class_counts.sum(axis=0) + 1) / (next_class_counts.sum() + 24)
    )
    np.testing.assert_allclose(
        weights["prior"],
        next_class_counts / next_class_counts.sum(axis=1, keepdims=True),
        rtol=1e-6,
    )


def test_subwords_sharing_an_embedding_row_have_separate_bigram_counts(spark, ranks):
    docs = documents(spark, ["red apple", "blue sky"] * 50)
    small_model = LanguageModel.train(
        docs, ranks, subword_model.ModelShape(classes=2, rows=2)
    )
    scores = dict(
        values(
            small_model.score(documents(spark, ["red apple", "red sky"])),
            "doc_id",
            "score",
        )
    )
    assert scores[0] > scores[1] + 1


def test_bigram_counts_are_exact_and_scores_match_with_broadcast_or_join(
    spark, ranks, model, texts
):
    bigram_counts = {
        subword_model.decode_bigrams(bigram): count
        for bigram, count in model.pairs.collect()
    }
    assert bigram_counts == count_pairs(ranks, [*texts[:800], *EDGE_CASE_TEXTS])
    docs = documents(spark, [*texts[790:810], *EDGE_CASE_TEXTS])
    join_scores = dict(values(model.score(docs, broadcast_pairs=0), "doc_id", "score"))
    assert join_scores == pytest.approx(
        dict(values(model.score(docs), "doc_id", "score")), rel=1e-9
    )


def test_unigram_baseline_is_exact_with_broadcast_or_join(spark, model, texts):
    counts = Counter(
        token
        for text in [*texts[:800], *EDGE_CASE_TEXTS]
        for token in [*words_of(text), None]
    )
    num_train_tokens = counts.total()
    eval_texts = [
        *texts[790:810],
        *EDGE_CASE_TEXTS,
        "embedding query",
        make_random_text(1, 30_000),
    ]
    rows = [*enumerate(eval_texts), (0, eval_texts[0]), (None, "nameless")]
    docs = with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", rows),
        "score",
        "rare",
        "word",
    )

    def compute_baseline(tokens):
        log_prob = sum(
            math.log10((counts[token] + 1) / (num_train_tokens + len(counts) + 1))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            num_train_tokens,
            pytest.approx(log_prob),
        )

    actual = values(model.score(docs, broadcast_words=500))
    assert [row[:-1] for row in actual] == [
        (n, *compute_baseline([*words_of(text), None]))
        for n, text in enumerate(eval_texts)
    ]
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_held_out_text_scores_higher_than_shuffled_or_reversed_text(
    spark, model, texts
):
    held_out = texts[800:]
    words = " ".join(held_out).split()
    random.Random(0).shuffle(words)
    shuffled = [
        " ".join(words[start :: len(held_out)]) for start in range(len(held_out))
    ]
    docs = documents(spark, [*held_out, *shuffled, *(text[::-1] for text in held_out)])
    scores = values(model.score(docs), "doc_id", "score")
    held_out_score, shuffled_score, reversed_score = np.array(scores)[:, 1].reshape(
        3, -1
    ).sum(axis=1) / len(words)
    assert held_out_score > -4.5
    assert held_out_score > shuffled_score + 0.3 > reversed_score


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark, ranks):
    (row,) = (
        LanguageModel.train(documents(spark, []), ranks)
        .score(documents(spark, ["two words"]))
        .collect()
    )
    assert row[1:5] == (3, 0, 0, 0)
    assert -math.inf < row.score < 0
