"""Tests for the corpus jobs and pipeline: parity with reference SQL, per-stage output and empty inputs."""

from __future__ import annotations

import duckdb
import pytest

import corpus_pipeline
from nearsky.llm import jobs, sql
from nearsky.llm.__main__ import main
from nearsky.workspace import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    load_fixture_rows,
    find_similar_pairs,
    get_shingles,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, get_fixture_dir, values

STATEMENTS = {
    jobs.near_duplicate_components: sql.NEAR_DUPLICATE_COMPONENTS,
    jobs.nearest_embeddings: sql.NEAREST_EMBEDDINGS,
    jobs.archive_pages: sql.ARCHIVED_PAGES,
    jobs.documents_without_boilerplate: sql.DOCUMENTS_WITHOUT_BOILERPLATE,
}


@pytest.fixture(autouse=True)
def default_batch_limit(configure):
    """Prevent the Arrow batch limit set by a pipeline stage from leaking into other tests."""
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in jobs.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job):
    data_dir = get_fixture_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in jobs.SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            job(spark, data_dir), connection.sql(STATEMENTS[job]).to_arrow_table()
        )


@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_job_runs_from_command_line(spark, tmp_path):
    main(
        [
            "document_fingerprints",
            "--data",
            get_fixture_dir("sf0.001"),
            "--result",
            f"{tmp_path}/result",
        ]
    )
    expected = sorted(
        row["doc_id"] for row in load_fixture_rows("sf0.001", "documents")
    )
    assert values(spark.read.parquet(f"{tmp_path}/result"), "doc_id") == expected


def test_each_pipeline_stage_processes_previous_stage_output(spark):
    fixture_rows = load_fixture_rows("sf0.01", "documents")
    data_dir = get_fixture_dir("sf0.01")
    rows = [
        *fixture_rows,
        *fixture_rows[:20],
        *enumerate(EDGE_CASE_TEXTS, 5_000),
        {**fixture_rows[0], "doc_id": None},
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, jobs.SCHEMAS["documents"], rows), "is_toxic", "toxicity"
    )
    stage_outputs = []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, data_dir), name)
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        stage_outputs.append(dict(values(docs, "doc_id", "text")))
    non_toxic, identified, cleaned, deduplicated = stage_outputs

    labels = load_fixture_rows("sf0.01", "labels")
    non_toxic_retained, toxic_retained = (
        [row["doc_id"] in non_toxic for row in labels if row["toxic"] == label]
        for label in (0, 1)
    )
    assert sum(non_toxic_retained) >= 0.97 * len(non_toxic_retained)
    assert sum(toxic_retained) <= 0.2 * len(toxic_retained)

    assert identified.items() < non_toxic.items()
    assert {5_000, 5_001, 5_004} <= non_toxic.keys() - identified.keys()
    assert len(identified) >= 0.97 * len(non_toxic)

    assert all(
        set(text.splitlines()) <= set(identified[doc_id].splitlines())
        for doc_id, text in cleaned.items()
    )
    assert (
        0.95 < sum(map(len, cleaned.values())) / sum(map(len, identified.values())) < 1
    )

    shingle_sets = {
        doc_id: get_shingles(text, 5)
        for doc_id, text in cleaned.items()
        if doc_id is not None
    }
    representative_ids = sorted(
        set(
            find_connected_components(
                shingle_sets, find_similar_pairs(shingle_sets, 80)
            ).values()
        )
    )
    assert values(docs, "doc_id", "text", "n_chars") == [
        (n, cleaned[n], len(cleaned[n])) for n in representative_ids
    ]
    assert len(deduplicated) < len(shingle_sets)

    assert (
        values(
            corpus_pipeline.pack_sequences(spark, docs, data_dir).filter("piece = 0"),
            "doc_id",
        )
        == representative_ids
    )
