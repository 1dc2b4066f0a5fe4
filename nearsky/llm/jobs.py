"""End-to-end corpus jobs. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha1, sha2

from nearsky.llm import (
    boilerplate,
    bpe,
    fingerprints,
    language,
    packing,
    search,
    toxicity,
    warc,
)
from nearsky.llm.documents import held_out, resolve_tokenizer_path
from nearsky.llm.jaccard import JaccardJoin
from nearsky.llm.kernels.optimiser import Weights
from nearsky.llm.language_model import LanguageModel
from nearsky.workspace import new_staging_path, stage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sketch of each document, so similarity and shingle cardinality can be estimated without the text."""
    sketched = fingerprints.with_fingerprints(read_table(spark, data_dir, "documents"))
    return sketched.select("doc_id", "sketch", "distinct_shingles")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents, predict each document's language and flag low-confidence results."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(CLASSIFIER_FOLDS)
    )
    predictions = language.identify_language(
        docs, language.train_dictionaries(docs.filter(~col("held_out")))
    )
    score = col("lang_score").alias("score")
    return predictions.select(
        "doc_id", "held_out", "lang_pred", score, "lang_margin", "lang_rejected"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).components()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten embeddings by inner product for each embedding whose id is divisible by 100."""
    vectors = search.quantise(read_table(spark, data_dir, "embeddings"))
    return search.PivotIndex(vectors).search(vectors.filter(col("vec_id") % 100 == 0))


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata, payload size and digest."""
    path = output or new_staging_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    payload_cols = {
        "payload_bytes": octet_length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    captures = stage(
        warc.read_archives(spark, path)
        .withColumns(payload_cols)
        .drop("payload", "url"),
        "captures",
    )
    resolved = warc.resolve_revisits(captures, borrow=payload_cols)
    return resolved.select(
        "page_id", *payload_cols, "record_type", "refers_to", "problem"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> Weights:
    """Train the toxicity classifier on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(CLASSIFIER_FOLDS))
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a classifier trained on three quarters of the labels."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS).alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


def build_packed_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return each chunk's position, checksum and, optionally, token ids."""
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    )
    chunks = chunks.withColumn("ids_crc32", crc32("ids"))
    return packing.pack_chunks(
        chunks if keep_ids else chunks.drop("ids"), packing.estimate_shard_count(docs)
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's position and checksum."""
    return build_packed_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir, keep_ids=False
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests for verifying the round trip."""
    model = bpe.serialise_model(
        bpe.read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    )
    return bpe.round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model
    ).select(
        "doc_id",
        (octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's boilerplate lines removed."""
    cleaned = boilerplate.remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "lines_removed")


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document with a word-count baseline and a language model trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    ranks = bpe.read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    scores = LanguageModel.train(docs.filter(~is_held_out), ranks).score(docs)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


JOBS = (
    document_fingerprints,
    document_languages,
    near_duplicate_components,
    nearest_embeddings,
    archive_pages,
    document_toxicity,
    pack_documents,
    token_digests,
    documents_without_boilerplate,
    document_likelihoods,
)
