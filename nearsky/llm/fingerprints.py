"""Document fingerprints: bottom-k sketches of word shingles, using only built-in Spark expressions.

A sketch is an ascending array of the ``k`` smallest distinct 64-bit hashes of a text's shingles.
This is a uniform sample of the shingles that is consistent across texts, so two sketches can be used
to estimate the overlap of two texts. Estimates are exact while a sketch has fewer than ``k`` hashes;
beyond that their standard error is about ``1 / sqrt(k)`` or less.

Text is lowercased and split on ASCII whitespace. A text with fewer words than the shingle size
forms a single shingle. Null or blank text produces an empty sketch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from nearsky.llm.documents import sanitise_text
from nearsky.operators.ranking import top_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
SHINGLES_PER_CHUNK = 4096


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return transform(array(value), body)[0]


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches. The result is identical to sketching the union of the underlying sets."""
    return _bottom_k(concat(left, right), k)


def compute_sketch(
    text: str | Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a full text. Long texts are processed in chunks and merged incrementally."""
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch needs k of at least 2 and shingles of at least one word"
        )

    def sketch_words(words: Column) -> Column:
        n_shingles = greatest(size(words) - shingle_words + 1, lit(1))

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + SHINGLES_PER_CHUNK - 1, n_shingles)
            )
            return merge(
                acc,
                transform(
                    starts, lambda start: xxhash64(F.slice(words, start, shingle_words))
                ),
                k,
            )

        empty_sketch = array().cast("array<bigint>")
        chunk_starts = sequence(lit(1), n_shingles, lit(SHINGLES_PER_CHUNK))
        return when(
            size(words) > 0, aggregate(chunk_starts, empty_sketch, merge_chunk)
        ).otherwise(empty_sketch)

    words = array_remove(split(lower(sanitise_text(text)), r"[\x20\x09-\x0D]+"), "")
    return _let(transform(words, lambda word: xxhash64(word)), sketch_words)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Two empty sketches have similarity 1."""

    def compute_similarity(union: Column) -> Column:
        intersection = array_intersect(union, array_intersect(left, right))
        return coalesce(try_divide(size(intersection), size(union)), lit(1.0))

    return _let(merge(left, right, k), compute_similarity)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that are also in ``reference``; 1 if ``query`` is empty.

    A full ``reference`` sketch can only be tested for hashes up to its maximum. The result is null if
    ``query`` has none in that range, which becomes likely once the reference text is ``k`` times as long.
    """
    hashes_in_range = when(size(reference) < k, query).otherwise(
        F.filter(query, lambda value: value <= get(reference, k - 1))
    )
    containment = _let(
        hashes_in_range,
        lambda sample: try_divide(
            size(array_intersect(sample, reference)), size(sample)
        ),
    )
    return when(size(query) == 0, 1.0).otherwise(containment)


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from the fraction of the hash range spanned by the ``k`` smallest hashes."""
    range_fraction = get(sketch, k - 1) / 2.0**64 + 0.5
    return when(size(sketch) < k, size(sketch).cast("double")).otherwise(
        try_divide(lit(k - 1), range_fraction)
    )


def to_hex(sketch: Column) -> Column:
    """Serialise a sketch as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def from_hex(hex_string: Column) -> Column:
    """Parse a sketch serialised by ``to_hex``."""
    values = regexp_extract_all(hex_string, lit(".{16}"), 0)
    return transform(values, lambda value: conv(value, 16, -10).cast("bigint"))


def with_fingerprints(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the ``sketch`` and ``distinct_shingles`` columns for each row, without a shuffle."""
    sketched = docs.withColumn("sketch", compute_sketch("text", k, shingle_words))
    return sketched.withColumn("distinct_shingles", distinct_shingles(col("sketch"), k))


def merge_sketches_by_group(
    sketches: DataFrame, group_col: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged ``sketch`` per ``group_col`` value, including null, e.g. to roll up pages into sites.

    Each task emits at most ``k`` hashes per group, so groups can be arbitrarily large.
    """
    hashes = sketches.select(
        col(group_col).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    smallest_hashes = top_per_group(
        hashes, ["key"], [asc_nulls_last("hash")], k, "rank"
    )
    return smallest_hashes.groupBy(col("key").alias(group_col)).agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
