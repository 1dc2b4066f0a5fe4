"""Tests for deterministic, exact-size sampling."""

from __future__ import annotations

import math
from fractions import Fraction
from hashlib import md5

import pytest
from pyspark.sql.functions import col, when

from nearsky.operators.sampling import sample_exact, sample_share
from tests.support import values

ROW_COUNT = 200_000


def sort_by_hash(ids, seed):
    return sorted(
        ids, key=lambda place_id: md5(f"{seed}|sample|{place_id}".encode()).hexdigest()
    )


@pytest.mark.parametrize(
    ("size", "partitions"),
    [(0, 1), (400, 1), (400, 7), (1_001, 3), (50_001, 7), (ROW_COUNT + 1, 3)],
)
def test_sample_exact_selects_rows_with_lowest_hashes(spark, size, partitions):
    places = spark.range(ROW_COUNT, numPartitions=partitions).toDF("place_id")
    assert values(sample_exact(places, size, seed=5)) == sorted(
        sort_by_hash(range(ROW_COUNT), 5)[:size]
    )


@pytest.mark.parametrize("share", [Fraction(0), Fraction(1, 3), Fraction(1)])
def test_stratified_sample_size_is_rounded_up_per_group(spark, share):
    place_id = col("place_id")
    state = when(place_id == 0, "alone").when(place_id > 9, "crowded")
    groups = {"alone": range(1), None: range(1, 10), "crowded": range(10, 30_011)}
    places = spark.range(30_011).toDF("place_id").withColumn("state_code", state)
    expected = [
        (sampled_id, name, len(ids))
        for name, ids in groups.items()
        for sampled_id in sort_by_hash(ids, 5)[: math.ceil(share * len(ids))]
    ]
    assert values(sample_share(places, "state_code", share, seed=5)) == sorted(expected)


def test_sampling_rejects_invalid_size_and_fraction(spark):
    places = spark.range(3).toDF("place_id")
    with pytest.raises(ValueError, match="negative"):
        sample_exact(places, -1, seed=5)
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_share(places, "place_id", Fraction(3, 2), seed=5)
