"""Key generation, day sampling and validation for places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnan,
    lit,
    stack,
    when,
)

from nearsky.functions.draws import drawn_day
from nearsky.functions.evaluation import with_pushdown_barrier
from nearsky.functions.geo import valid_point
from nearsky.operators.joins import join_lookup
from nearsky.operators.nearest import StationSearch
from nearsky.operators.ranking import first_per_group
from nearsky.settings import Settings

PLACE_POINT = ["place_id", "latitude", "longitude"]


def with_place_key(places: DataFrame) -> DataFrame:
    """Add ``place_key``: the name and state concatenated without a separator, or null if either is null."""
    return places.withColumn("place_key", concat("place_name", "state_code"))


def with_random_day(
    places: DataFrame, settings: Settings, key: str = "place_id"
) -> DataFrame:
    """Add each place's random day as ``obs_day``."""
    return places.withColumn(
        "obs_day", with_pushdown_barrier(drawn_day(col(key), settings))
    )


def validate(places: DataFrame) -> DataFrame:
    """Add each place's validation ``status`` and, for duplicates, the lowest matching id as ``repeat_of``."""
    dedup_cols = ["place_name", "state_code", "latitude", "longitude"]
    missing_latitude, missing_longitude = (
        col(name).isNull() | isnan(name) for name in ("latitude", "longitude")
    )
    has_key = coalesce(
        (col("place_name") != "") & (col("state_code") != ""), lit(False)
    )
    validation_error = (
        when(missing_latitude | missing_longitude, "no_point")
        .when(~valid_point() & valid_point("longitude", "latitude"), "swapped")
        .when(~valid_point(), "out_of_range")
        .when(~has_key, "no_key")
    )
    duplicates = (
        places.filter(validation_error.isNull())
        .groupBy(*dedup_cols)
        .agg(F.min("place_id").alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_duplicate = col("first_id") < col("place_id")
    return join_lookup(places, duplicates, dedup_cols, "left").select(
        *places.columns,
        coalesce(validation_error, when(is_duplicate, "repeat"), lit("ok")).alias(
            "status"
        ),
        when(is_duplicate, col("first_id")).alias("repeat_of"),
    )


def suggest_repairs(
    places: DataFrame, stations: DataFrame, max_miles: float
) -> DataFrame:
    """Suggest a sign flip or coordinate swap for places with no station within ``max_miles``.

    A repair must bring the place within ``max_miles`` of a station. If several do, the one with the
    shortest distance is suggested.
    """
    search = StationSearch(stations)
    place_distances = search.join(places.select(PLACE_POINT), "left").select(
        *PLACE_POINT, "distance"
    )
    outliers = place_distances.filter(
        col("distance").isNull() | (col("distance") > max_miles)
    )

    latitude = col("latitude")
    longitude = col("longitude")
    repairs = {
        "latitude_sign": (-latitude, longitude),
        "longitude_sign": (latitude, -longitude),
        "swap": (longitude, latitude),
    }
    stack_args = [
        expr for name, point in repairs.items() for expr in (lit(name), *point)
    ]
    candidates = outliers.select(
        "place_id",
        col("distance").alias("listed_distance"),
        stack(lit(len(repairs)), *stack_args).alias("repair", "latitude", "longitude"),
    )
    in_range = search.join(candidates).filter(col("distance") <= max_miles)
    return first_per_group(in_range, ["place_id"], ["distance", "repair"]).select(
        *candidates.columns, "station", "distance"
    )


def find_key_collisions(places: DataFrame) -> DataFrame:
    """Return one row per key shared by multiple places, with counts of distinct spellings and valid points."""
    return (
        with_place_key(places)
        .filter(col("place_key").isNotNull())
        .groupBy("place_key")
        .agg(
            count("*").alias("place_count"),
            # For a given key the state determines the name, so this counts distinct (name, state) pairs.
            count_distinct("state_code").alias("spellings"),
            count_distinct(
                when(valid_point(), col("latitude")), col("longitude")
            ).alias("points"),
            F.min("place_id").alias("first_place_id"),
        )
        .filter(col("place_count") > 1)
    )
