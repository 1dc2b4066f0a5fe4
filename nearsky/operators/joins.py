"""Join helpers that handle skewed keys and broadcast only small tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from nearsky.workspace import materialize

BROADCAST_BYTES = 32 << 20
# Number of 64-bit words in the Bloom filter, sized so the words and their indices fit in a broadcast.
_KEY_FILTER_WORDS = 1 << 20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table using null-safe equality on the join keys.

    The lookup table is usually an aggregate on the same keys. A plain join would reuse its
    partitioning, but adaptive query execution can only split a skewed partition when both sides come
    directly from a shuffle. The null-safe comparison makes the join add its own shuffles.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``df``.

    Observations compress so well that Spark's file-size estimate would lead it to broadcast millions of rows.
    """
    return df.hint("merge")


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of a flat-schema DataFrame: eight bytes per row and per value, plus all string bytes."""
    string_size_exprs = [
        F.sum(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_count, *string_bytes = df.agg(count("*"), *string_size_exprs).first()
    return 8 * row_count * (1 + len(df.columns)) + sum(filter(None, string_bytes))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within ``BROADCAST_BYTES``."""
    return size_in_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small enough. Otherwise, leave it to a shuffle join.

    Spark assumes an aggregate of a large table is also large, and only corrects that estimate after
    shuffling the other side of the join. Measuring the size first avoids that shuffle.
    """
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling either.

    The keys are broadcast as a Bloom filter of bounded size, so only the possible matches need an exact
    join. The false positive rate grows with the number of keys. Key types must match on both sides.
    """
    key_hash = xxhash64(*keys.columns)
    one = lit(1).cast("long")
    word_index = pmod(key_hash, lit(_KEY_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)
