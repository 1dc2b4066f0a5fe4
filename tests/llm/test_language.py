"""Tests for language identification: held-out accuracy, rejection and edge cases."""

from __future__ import annotations

import random

import pytest

from nearsky.llm import jobs, language
from tests.llm.corpus import (
    documents,
    load_fixture_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, get_fixture_dir, values

# Two synthetic languages with disjoint alphabets.
ALPHABETS = {"low": "abcdefghijklm", "high": "nopqrstuvwxyz"}


def make_language_text(seed, num_words, alphabet):
    """Return a text of ``num_words`` words sampled from a language's 300-word vocabulary."""
    return " ".join(
        random.Random(seed).choices(
            make_random_text(0, 300, alphabet).split(), k=num_words
        )
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (seed, make_language_text(seed, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(100)
    ]
    rows += [(None, None, "mute"), (1, "123", "digits"), (2, "unlabelled words", None)]
    return language.train_dictionaries(
        with_conflicting_columns(
            make_dataframe(spark, jobs.SCHEMAS["documents"], rows), "draw", "rank"
        )
    )


def test_predicts_language_of_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in load_fixture_rows("sf0.01", "documents")
    }
    rows = jobs.document_languages(spark, get_fixture_dir("sf0.01")).collect()
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels)
    assert sum(correct) >= 0.98 * len(correct) > 200
    assert sum(row.lang_rejected for row in rows) <= 0.015 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_prediction_uses_full_text_and_rejects_low_margins(spark, dictionaries):
    low_text, high_text = (
        make_language_text(999, 20_000, alphabet) for alphabet in ALPHABETS.values()
    )
    texts = [
        low_text[:200].upper(),
        f"{low_text[:5_000]} {high_text}",
        f"{low_text} {high_text}",
        "日本語" * 20,
        None,
        "",
        "12 !?",
        low_text[:200],
    ]
    predictions_df = language.identify_language(
        with_conflicting_columns(documents(spark, texts), "lang_pred", "lang_score"),
        dictionaries,
    )
    rows = sorted(predictions_df.collect())
    assert [row.lang_rejected for row in rows] == [
        False,
        False,
        True,
        True,
        True,
        True,
        True,
        False,
    ]
    assert [row.lang_pred for row in rows if row.doc_id != 2] == [
        "low",
        "high",
        "high",
        "und",
        "und",
        "und",
        "low",
    ]
    assert [row.lang_score for row in rows[3:7]] == [0.5, 0, 0, 0]


def test_identifies_language_of_short_texts(spark, dictionaries):
    texts = [
        make_language_text(seed, 4, ALPHABETS["low"]) for seed in range(1_000, 1_050)
    ]
    predictions_df = language.identify_language(documents(spark, texts), dictionaries)
    assert (
        predictions_df.filter("lang_pred = 'low' and not lang_rejected").count() >= 48
    )


def test_training_uses_bounded_sample_of_labelled_texts_with_letters(
    spark, dictionaries
):
    assert set(dictionaries) == set(ALPHABETS)
    train_df = make_dataframe(
        spark,
        jobs.SCHEMAS["documents"],
        [(seed, make_random_text(seed, 500), "low") for seed in range(20)],
    )
    assert (
        len(language.train_dictionaries(train_df, samples=3, excerpt_chars=50)["low"])
        <= 3 * 51
    )


def test_handles_minimal_or_empty_training_data(spark):
    docs = documents(spark, ["word"])
    labelled_df = make_dataframe(spark, jobs.SCHEMAS["documents"], [(1, "a", "only")])
    for train_df, expected in [
        (labelled_df, ("only", False)),
        (labelled_df.limit(0), ("und", True)),
    ]:
        predictions_df = language.identify_language(
            docs, language.train_dictionaries(train_df)
        )
        assert values(predictions_df, "lang_pred", "lang_rejected") == [expected]
    assert language.identify_language(documents(spark, []), {}).collect() == []
