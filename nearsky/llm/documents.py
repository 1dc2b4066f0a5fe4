"""Document, text and tokenizer helpers shared by the operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    crc32,
    desc,
    lit,
    make_valid_utf8,
    xxhash64,
)

from nearsky.operators.ranking import first_per_group


def sanitise_text(column: str | Column = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 with the Unicode replacement character."""
    return make_valid_utf8(coalesce(column, lit("")))


def held_out(n_folds: int, fold: int = 2) -> Column:
    """Check whether a document is held out of training: the CRC-32 of its id string modulo ``n_folds`` is ``fold``."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row with the lexicographically greatest text.

    The ids are checked first, so texts are shuffled only if there are duplicates.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    max_count = (
        valid_docs.groupBy("doc_id")
        .agg(count("*").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )
    return (
        first_per_group(valid_docs, ["doc_id"], [desc("text")])
        if max_count and max_count > 1
        else valid_docs
    )


def is_sample_candidate(
    hash_value: Column, sample_size: int, total: int | Column
) -> Column:
    """Check whether a 64-bit hash could plausibly be among the ``sample_size`` smallest of ``total`` hashes.

    About twice that many pass. Without this prefilter, every partition would send ``sample_size`` rows to one task.
    """
    return (hash_value / 2.0**64 + 0.5) * total <= 2 * sample_size + 64


def sample_doc_ids(ids: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows by ``doc_id``. Sample ids first, then fetch their texts."""
    id_hash = xxhash64("doc_id")
    n_distinct = ids.agg(approx_count_distinct("doc_id")).first()[0]
    return (
        ids.filter(is_sample_candidate(id_hash, sample_size, n_distinct))
        .orderBy(id_hash, "doc_id")
        .limit(sample_size)
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Only the driver reads the file; its contents are broadcast.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
