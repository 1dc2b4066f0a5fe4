"""Exact-size sampling without replacement.

A sample consists of the rows with the lowest key hashes. It therefore depends only on the seed and
the keys, and a smaller sample is a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    least,
    lit,
    row_number,
    substring,
    xxhash64,
)

from nearsky.functions.draws import digest
from nearsky.operators.joins import broadcast_if_small, join_lookup

# Up to this sample size, a single task merges the top-k rows from each partition.
_TOP_K_LIMIT = 1_000
# Hashes are uniform, so their first four hex digits split any group evenly into 65,536 buckets.
_BUCKET_DIGITS = 4


def check_sample_size(size: int, limit: int | None = None) -> None:
    """Raise ``ValueError`` if ``size`` is negative or exceeds ``limit``."""
    if size < 0:
        raise ValueError(f"the sample size must not be negative, got {size}")
    if limit is not None and size > limit:
        raise ValueError(f"the sample size {size} is above the limit of {limit}")


def sample_exact(
    df: DataFrame, size: int, seed: int, key: str = "place_id"
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer. ``key`` must be unique."""
    check_sample_size(size)
    if size <= _TOP_K_LIMIT:
        hashed = df.withColumn("_digest", digest(col(key), seed, "sample"))
        return hashed.orderBy("_digest", key).limit(size).drop("_digest")
    # Avoid a literal: Spark would constant-fold it, leaving the join to the group's quota without a join key.
    single_group = df.withColumn("_group", xxhash64(key).bitwiseAND(0))
    sample = _take_lowest_hashes(
        single_group,
        "_group",
        lambda group_size: least(group_size, lit(size)),
        seed,
        key,
    )
    return sample.select(df.columns)


def sample_share(
    df: DataFrame, group_by: str, fraction: Fraction, seed: int, key: str = "place_id"
) -> DataFrame:
    """Sample exactly ``fraction`` of each group, rounded up, and add ``group_size``. Nulls form one group."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, got {fraction}")

    def compute_quota(group_size: Column) -> Column:
        return call_function(
            "div",
            group_size * fraction.numerator + fraction.denominator - 1,
            lit(fraction.denominator),
        )

    return _take_lowest_hashes(df, group_by, compute_quota, seed, key)


def _take_lowest_hashes(
    df: DataFrame,
    group_by: str,
    quota_fn: Callable[[Column], Column],
    seed: int,
    key: str,
) -> DataFrame:
    """Return the rows with the lowest hashes in each group, up to the group's quota.

    Cumulative bucket counts locate each group's cutoff bucket, so rows in later buckets are never shuffled.
    """
    hashed = df.withColumn("_digest", digest(col(key), seed, "sample"))
    hashed = hashed.withColumn("_bucket", substring("_digest", 1, _BUCKET_DIGITS))

    group_window = Window.partitionBy(group_by)
    group_size = F.sum("count").over(group_window)
    preceding_count = F.sum("count").over(group_window.orderBy("_bucket")) - col(
        "count"
    )
    cutoffs = (
        hashed.groupBy(group_by, "_bucket")
        .count()
        .withColumns(
            {"group_size": group_size, "_left": quota_fn(group_size) - preceding_count}
        )
        .filter(col("_left").between(1, col("count")))
        .select(group_by, col("_bucket").alias("_last_bucket"), "_left", "group_size")
    )

    rank = row_number().over(
        Window.partitionBy(group_by, "_bucket").orderBy("_digest", key)
    )
    return (
        join_lookup(hashed, broadcast_if_small(cutoffs), [group_by])
        .filter(col("_bucket") <= col("_last_bucket"))
        .withColumn("_rank", rank)
        .filter((col("_bucket") < col("_last_bucket")) | (col("_rank") <= col("_left")))
        .select(*df.columns, "group_size")
    )
