"""From raw documents to packed training sequences: filter, clean, deduplicate, pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last return only the ``documents`` columns. Each result is checkpointed to shared storage
and read back, so losing an executor never forces an earlier stage to be recomputed.

Executors retain much of the memory allocated by earlier stages, so all stages use small Arrow batches.
Spark reads the batch size limit only at execution time. A stage called on its own therefore leaves
the limit set on the session, while ``run`` restores the original setting.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py /data/corpus /data/packed
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from nearsky.llm import boilerplate, jobs, language, toxicity
from nearsky.llm.jaccard import JaccardJoin
from nearsky.llm.tasks import batches_up_to, limit_arrow_batch_bytes
from nearsky.session import build_session
from nearsky.workspace import stage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
BATCH_BYTES = 1 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    limit_arrow_batch_bytes(spark, BATCH_BYTES)
    scored_df = toxicity.score_toxicity(docs, jobs.train_toxicity_model(spark, sf_dir))
    return scored_df.filter(~col("is_toxic")).select(*COLUMNS)


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently assigned to one corpus language."""
    limit_arrow_batch_bytes(spark, BATCH_BYTES)
    classified_df = language.identify_language(docs, language.train_dictionaries(docs))
    return classified_df.filter(~col("lang_rejected")).select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. All documents are kept, even if left empty."""
    cleaned_df = boilerplate.remove_boilerplate(docs.select(*COLUMNS))
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    limit_arrow_batch_bytes(spark, BATCH_BYTES)
    return JaccardJoin(docs.select(*COLUMNS)).survivors()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk with its token ids and position."""
    limit_arrow_batch_bytes(spark, BATCH_BYTES)
    return jobs.build_packed_chunks(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unclear_language),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    with batches_up_to(spark, BATCH_BYTES):
        for name, transform in STAGES:
            docs = stage(transform(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.result)
