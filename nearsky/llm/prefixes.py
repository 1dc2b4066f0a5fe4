"""Compute the prefix of each document's shingle set, with shingles ordered by document frequency in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from nearsky.llm.kernels import shingles, text
from nearsky.llm.kernels.memory import release_memory
from nearsky.llm.tasks import (
    WorkerCache,
    bucket_count,
    collect_most_frequent,
    pack_by_bucket,
    unpack_column,
)
from nearsky.workspace import stage

TEXT_BYTES_PER_BUCKET = 12 << 20
MAX_COMMON_TOKENS = 500_000
_PROBE_ONE_IN = 64
_MIN_SAMPLE_FREQUENCY = 8
# Per-document memory overhead in a batch, excluding the text. Mostly the bitmap's counters.
_BYTES_PER_DOCUMENT = 1024


def _sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in text.slices_by_size(
            text.byte_lengths(batch["text"]) + _BYTES_PER_DOCUMENT
        ):
            yield batch["doc_id"][chunk].to_numpy(), *shingles.shingle_sets(
                batch["text"][chunk], width
            )
    release_memory()


def _home(doc_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return (
        text.extend_hashes(doc_ids.view(np.uint64), np.uint64(1)) >> np.uint64(32)
    ).astype(np.int64) % num_buckets


def _find_common_tokens(texts: DataFrame, width: int, num_buckets: int) -> WorkerCache:
    """Find high-frequency tokens that would cause bucket skew, using a 1-in-64 sample of the documents.

    The sample only affects where a token is ranked. The join is exact for any token ordering.
    """

    def extract_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shingle_sets, offsets in _sets(batches, width):
            yield pa.record_batch(
                {"token": shingles.token_sets(shingle_sets, offsets, num_buckets)[0]}
            )

    sampled_tokens = texts.filter(xxhash64("doc_id") % _PROBE_ONE_IN == 0).mapInArrow(
        extract_tokens, "token bigint"
    )
    counts = (
        sampled_tokens.groupBy("token")
        .count()
        .filter(col("count") >= _MIN_SAMPLE_FREQUENCY)
    )
    top_tokens = collect_most_frequent(
        stage(counts, "common-tokens"), MAX_COMMON_TOKENS
    )
    return WorkerCache(
        texts.sparkSession,
        shingles.CommonTokens,
        top_tokens["token"].to_numpy(),
        top_tokens["count"].to_numpy(),
    )


def document_prefixes(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute the shingle set summary and prefix for each row of ``texts``, which must have unique ids and no nulls.

    Text is never shuffled. Each shingle is shuffled as a four-byte token to a bucket that counts its document frequency,
    and only tokens found in multiple documents are shuffled back. The most frequent are ranked from a bounded broadcast instead.

    Returns:
        ``doc_id``; the set's ``size``, ``digest`` and ``bitmap``; the number of ``unique`` tokens at the start of
        its prefix; and the rest of the ``prefix`` as ranks, which is empty if the set cannot have a near-duplicate.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = min(
        bucket_count(texts.sparkSession, text_bytes, TEXT_BYTES_PER_BUCKET),
        shingles.MAX_BUCKETS,
    )
    common_tokens = _find_common_tokens(texts, width, num_buckets)

    def bucket_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingle_sets, offsets in _sets(batches, width):
            tokens, doc_indices = shingles.token_sets(
                shingle_sets, offsets, num_buckets
            )
            common_indices, _ = common_tokens.get().find(tokens)
            tokens = np.delete(tokens, common_indices)
            doc_indices = np.delete(doc_indices, common_indices)
            yield pack_by_bucket(
                tokens >> 32,
                token=tokens.astype(np.uint32),
                doc_id=doc_ids[doc_indices],
            )

    def rank_shared_tokens(bucket: pa.Table) -> pa.Table:
        tokens = unpack_column(bucket, "token", np.uint32)
        shared_indices, counts = shingles.find_duplicates(tokens)
        ranks = shingles.frequency_ranks(
            bucket["bucket"][0].as_py() << 32 | tokens[shared_indices].astype(np.int64),
            counts,
        )
        doc_ids = unpack_column(bucket, "doc_id", np.int64)[shared_indices]
        return pa.table(
            pack_by_bucket(_home(doc_ids, num_buckets), rank=ranks, doc_id=doc_ids)
        )

    def summarise_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingle_sets, offsets in _sets(batches, width):
            tokens, doc_indices = shingles.token_sets(
                shingle_sets, offsets, num_buckets
            )
            common_indices, ranks = common_tokens.get().find(tokens)
            token_counts, common_counts = (
                np.bincount(indices, minlength=len(doc_ids))
                for indices in (doc_indices, doc_indices[common_indices])
            )
            yield pa.record_batch(
                {
                    "bucket": _home(doc_ids, num_buckets).astype(np.int32),
                    "doc_id": doc_ids,
                    "size": np.diff(offsets),
                    "digest": shingles.compute_digests(shingle_sets, offsets),
                    "bitmap": shingles.compute_bitmaps(shingle_sets, offsets),
                    "sent": token_counts - common_counts,
                    "common": text.to_list_array(ranks, common_counts),
                }
            )

    def build_prefixes(docs: pa.Table, shared_ranks: pa.Table) -> pa.Table:
        docs = docs.sort_by("doc_id")
        doc_indices = np.searchsorted(
            docs["doc_id"].to_numpy(), unpack_column(shared_ranks, "doc_id", np.int64)
        )
        unique_counts = docs["sent"].to_numpy() - np.bincount(
            doc_indices, minlength=len(docs)
        )
        common_ranks = docs["common"].combine_chunks()
        ranks = np.concatenate(
            [unpack_column(shared_ranks, "rank", np.int64), common_ranks.flatten()]
        )
        doc_indices = np.concatenate([doc_indices, common_ranks.value_parent_indices()])
        prefixes = shingles.shared_prefixes(
            docs["size"].to_numpy(), unique_counts, ranks, doc_indices, threshold
        )
        summaries = docs.select(["doc_id", "size", "digest", "bitmap"])
        return summaries.append_column("unique", [unique_counts]).append_column(
            "prefix", prefixes
        )

    summary_schema = "doc_id bigint, size bigint, digest binary, bitmap array<bigint>"
    grouped_tokens = texts.mapInArrow(
        bucket_tokens, "bucket int, token binary, doc_id binary"
    ).groupBy("bucket")
    grouped_ranks = grouped_tokens.applyInArrow(
        rank_shared_tokens, "bucket int, rank binary, doc_id binary"
    ).groupBy("bucket")
    grouped_docs = texts.mapInArrow(
        summarise_documents,
        f"bucket int, {summary_schema}, sent bigint, common array<bigint>",
    ).groupBy("bucket")
    return grouped_docs.cogroup(grouped_ranks).applyInArrow(
        build_prefixes, f"{summary_schema}, unique bigint, prefix array<bigint>"
    )
