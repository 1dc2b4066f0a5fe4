"""Toxicity scoring with a bidirectional recurrent network with attention, applied to all sliding windows of a text."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from nearsky.llm.documents import sample_doc_ids, sanitise_text
from nearsky.llm.kernels import window_classifier
from nearsky.llm.kernels.optimiser import Weights
from nearsky.llm.tasks import WorkerCache, make_arrow_udf, fit_on_sample
from nearsky.workspace import stage

THRESHOLD = 0.3


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 2_000,
    max_clean: int = 5_000,
    max_bytes: int = 24 << 20,
    steps: int = 200,
    seed: int = 0,
) -> Weights:
    """Fit the classifier on a bounded, deterministic sample of the labelled documents. The model is about 12 MB.

    Labels other than 0 and 1, labels without a document and texts without words are ignored. An id
    with conflicting labels is treated as toxic. If only one class is present, the model always predicts
    it; if there are no labels, it predicts 0.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``toxic``.
        max_toxic: Maximum number of toxic documents in the sample.
        max_clean: Maximum number of clean documents in the sample.
        max_bytes: Total text size at which no more documents are added to the sample.
        steps: Number of gradient steps.
        seed: Random seed for weight initialisation and training order.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    labels_by_doc = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).groupBy("doc_id")
    doc_labels = stage(labels_by_doc.agg(F.max("toxic").alias("toxic")), "labels")
    toxic_rate = doc_labels.agg(avg("toxic")).first()[0]
    sampled_labels = sample_doc_ids(doc_labels.filter("toxic = 1"), max_toxic).union(
        sample_doc_ids(doc_labels.filter("toxic = 0"), max_clean)
    )

    def fit(sample: pa.Table) -> Weights:
        return window_classifier.fit(
            sample["text"].combine_chunks(),
            sample["toxic"].to_numpy(),
            toxic_rate,
            steps,
            seed,
        )

    training_docs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", sanitise_text())
    )
    return fit_on_sample(training_docs, fit, max_bytes)


def _build_scorer(model: Weights) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: pa.array(window_classifier.score(model, texts))


def score_toxicity(
    docs: DataFrame, model: Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``toxicity`` (0 to 1) and ``is_toxic`` (``toxicity >= threshold``) for each row, without a shuffle.

    The score sums the evidence from the few most toxic windows, so an insult is not diluted by a long
    text, and borderline words score higher together than alone. A text that is null or has no words scores 0.
    """
    score_udf = make_arrow_udf(
        WorkerCache(docs.sparkSession, _build_scorer, model), "double"
    )
    return docs.withColumn("toxicity", score_udf(sanitise_text())).withColumn(
        "is_toxic", col("toxicity") >= threshold
    )
