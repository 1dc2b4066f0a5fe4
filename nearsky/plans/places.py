"""Sampling and validation jobs for the place list."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearsky.functions import draws
from nearsky.operators import places, sampling
from nearsky.plans.reports import SAMPLE_SIZE
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources.files import replace_table
from nearsky.sources.tables import Tables
from nearsky.workspace import materialize, new_staging_path


def sample_exact(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = SAMPLE_SIZE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deterministically sample exactly ``size`` places without replacement and return their keys and coordinates."""
    keyed = places.with_place_key(Tables(spark, data_dir)["places"])
    return sampling.sample_exact(
        keyed.select("place_id", "place_key", "latitude", "longitude"),
        size,
        settings.seed,
    )


def sample_share_by_state(
    spark: SparkSession,
    data_dir: str,
    *,
    share: Fraction = Fraction(1, 10),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sample an exact fraction of each state's places, rounded up, so that a large sample covers the whole continent."""
    places_df = Tables(spark, data_dir)["places"].drop("elevation")
    sample = sampling.sample_share(places_df, "state_code", share, settings.seed)
    return sample.withColumnRenamed("group_size", "state_places")


def assign_random_date(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each place a seeded random number and the date it maps to under classic and uniform sampling."""
    places_df = Tables(spark, data_dir)["places"].withColumn(
        "draw", draws.day_sampling_fraction(col("place_id"), settings)
    )
    return places_df.select(
        "place_id",
        "draw",
        draws.classic_day(col("draw"), settings).alias("drawn_day"),
        draws.uniform_day(col("draw"), settings).alias("uniform_day"),
    )


def validate_places(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate a place list before a run, writing valid rows to a table and quarantining the rest with a reason."""
    output_dir = output or new_staging_path(spark, "places")
    places_df = Tables(spark, data_dir)["places"]
    validated = materialize(places.validate(places_df))
    is_valid = col("status") == "ok"
    replace_table(
        validated.filter(is_valid).select(places_df.columns), f"{output_dir}/places"
    )
    replace_table(validated.filter(~is_valid), f"{output_dir}/rejected")
    return validated.select("place_id", "status", "repeat_of")


def suggest_point_repairs(
    spark: SparkSession, data_dir: str, *, max_miles: float = 500
) -> DataFrame:
    """Suggest corrections for places whose coordinates appear to be swapped or to have the wrong sign."""
    tables = Tables(spark, data_dir)
    return places.suggest_repairs(tables["places"], tables["stations"], max_miles)


def place_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places that the report would deduplicate because their name and state produce the same key."""
    return places.find_key_collisions(Tables(spark, data_dir)["places"])
