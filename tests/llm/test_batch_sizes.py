"""Tests that long texts are sent to Python workers in size-limited Arrow batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, octet_length

import corpus_pipeline
from nearsky.llm import jobs, language_model, tasks
from tests.support import make_dataframe, values

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_language_model_trains_and_scores_long_texts_in_small_batches(
    spark, monkeypatch
):
    original_slices = language_model._slices
    original_settings = spark.conf.getAll

    def check_batch_size(batch):
        if batch.nbytes > 7 << 20:
            raise ValueError(f"a worker was sent {batch.nbytes} bytes at once")
        return batch

    monkeypatch.setattr(
        language_model,
        "_slices",
        lambda batches, *args: original_slices(map(check_batch_size, batches), *args),
    )
    padded = concat(lit("red"), lpad(lit("apple"), 100_000, " "))
    docs = spark.range(200, numPartitions=1).select(
        col("id").alias("doc_id"), padded.alias("text")
    )
    scored_df = language_model.LanguageModel.train(
        docs, {bytes([n]): n for n in range(256)}, warm_documents=5
    ).score(docs)
    assert values(scored_df, "doc_id", "n_tokens", "n_known", "train_tokens") == [
        (n, 3, 3, 600) for n in range(200)
    ]
    scores = values(scored_df, "score")
    assert scores[0] == pytest.approx(scores[-1], abs=1e-5)
    assert spark.conf.getAll.get(MAX_BATCH_BYTES_SETTING) == original_settings.get(
        MAX_BATCH_BYTES_SETTING
    )


@pytest.mark.parametrize(
    ("own", "applied"), [("1g", 4096), ("2KB", 2048), ("100", 100)]
)
def test_smaller_limit_applies_and_session_setting_is_restored_on_failure(
    spark, configure, own, applied
):
    configure({MAX_BATCH_BYTES_SETTING: own})
    with pytest.raises(InterruptedError), tasks.batches_up_to(spark, 4096):
        assert spark.conf.get(MAX_BATCH_BYTES_SETTING) == str(applied)
        raise InterruptedError
    assert spark.conf.get(MAX_BATCH_BYTES_SETTING) == own


def test_job_limit_overrides_previous_job_limit_but_respects_user_limit(
    spark, configure
):
    configure({MAX_BATCH_BYTES_SETTING: "3k"})
    tasks.limit_arrow_batch_bytes(spark, 1000)
    with tasks.batches_up_to(spark, 4096):
        assert spark.conf.get(MAX_BATCH_BYTES_SETTING) == "3072"
    assert spark.conf.get(MAX_BATCH_BYTES_SETTING) == "1000"
    tasks.limit_arrow_batch_bytes(spark, 2000)
    assert spark.conf.get(MAX_BATCH_BYTES_SETTING) == "2000"
    configure({MAX_BATCH_BYTES_SETTING: "500"})
    with tasks.batches_up_to(spark, 4096):
        assert spark.conf.get(MAX_BATCH_BYTES_SETTING) == "500"


@pytest.fixture
def only_small_batches(spark, configure, monkeypatch):
    """Use a single shuffle partition and fail any job that sends a worker a batch larger than 2 MB."""
    configure({"spark.sql.shuffle.partitions": "1", MAX_BATCH_BYTES_SETTING: "64m"})
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    arrow_udf = F.arrow_udf

    def check_batch_size(batch):
        if batch.nbytes > 2 << 20:
            raise ValueError(f"a worker was sent {batch.nbytes} bytes at once")
        return batch

    def checked_map(df, function, schema):
        return map_in_arrow(
            df, lambda batches: function(map(check_batch_size, batches)), schema
        )

    def checked_udf(function, return_type):
        return arrow_udf(lambda texts: function(check_batch_size(texts)), return_type)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map)
    monkeypatch.setattr(F, "arrow_udf", checked_udf)


def documents(spark, texts):
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    return make_dataframe(spark, jobs.SCHEMAS["documents"], rows).coalesce(1)


@pytest.fixture(scope="module")
def long_texts_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("long-texts")
    docs = documents(
        spark, ["red" + f"apple{doc_id}".rjust(100_000) for doc_id in range(60)]
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.select("doc_id", lit(0).alias("toxic")).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", ["toxicity", "language_id"])
def test_long_texts_are_classified_in_small_batches(
    spark, long_texts_dir, only_small_batches, name
):
    docs = jobs.read_table(spark, long_texts_dir, "documents")
    assert values(
        dict(corpus_pipeline.STAGES)[name](spark, docs, long_texts_dir), "doc_id"
    ) == list(range(60))


def test_pipeline_uses_small_batches_and_restores_session_setting(
    spark, long_texts_dir, only_small_batches
):
    assert values(
        corpus_pipeline.run(spark, long_texts_dir).filter("piece = 0"), "doc_id"
    ) == list(range(60))
    assert spark.conf.get(MAX_BATCH_BYTES_SETTING) == "64m"


def test_long_texts_are_tokenized_and_packed_in_small_batches(
    spark, only_small_batches
):
    docs = documents(spark, [" ".join(["the"] * (10 * 2048 - 1))] * 100)
    packed_df = corpus_pipeline.pack_sequences(spark, docs, "").withColumn(
        "bytes", octet_length("ids")
    )
    expected = [
        (doc_id, piece, 2048, 4 * 2048, 0)
        for doc_id in range(100)
        for piece in range(10)
    ]
    assert values(packed_df, "doc_id", "piece", "length", "bytes", "offset") == expected
    assert len(set(values(packed_df, "sequence_id"))) == len(expected)


def test_long_near_duplicates_are_shingled_and_compared_in_small_batches(
    spark, only_small_batches
):
    shared_prefixes = [
        " ".join(f"word{doc_id // 2}-{position}" for position in range(40))
        for doc_id in range(80)
    ]
    docs = documents(
        spark,
        [
            prefix + f"end{doc_id}".rjust(100_000)
            for doc_id, prefix in enumerate(shared_prefixes)
        ],
    )
    assert values(
        corpus_pipeline.drop_near_duplicates(spark, docs, ""), "doc_id"
    ) == list(range(0, 80, 2))
