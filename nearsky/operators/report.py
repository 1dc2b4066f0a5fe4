"""Build the place report: assign a station and random day, join observations and airport codes, and format."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, struct, when

from nearsky.functions.formatting import (
    decimal_text,
    format_local_midnight,
    number_text,
    position_text,
    round_coordinate,
)
from nearsky.operators import records
from nearsky.operators.joins import fits_broadcast, join_lookup, force_shuffle_join
from nearsky.operators.nearest import join_nearest_station
from nearsky.operators.places import PLACE_POINT, with_random_day, with_place_key
from nearsky.operators.ranking import first_per_group
from nearsky.operators.records import STATION_DAY_KEY
from nearsky.operators.sampling import sample_exact
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.workspace import materialize


def assign(
    places: DataFrame,
    stations: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    how: str = "inner",
) -> DataFrame:
    """Add each place's nearest ``station``, the ``distance`` to it and a random ``obs_day``."""
    return join_nearest_station(with_random_day(places, settings), stations, how)


def deduplicate_by_place_key(
    assigned: DataFrame, tie_break_cols: Sequence[str]
) -> DataFrame:
    """Keep the place nearest its station for each ``place_key``. Places with a null key are not merged together."""
    fallback_key = when(col("place_key").isNull(), struct(*tie_break_cols))
    return first_per_group(
        assigned, ["place_key", fallback_key], ["distance", *tie_break_cols]
    )


def prepare_report_records(
    valid_records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the id, station, day and weather columns of raw records that have ``obs_day``, keeping duplicates."""
    labelled = records.label(records.cast_measures(valid_records), settings)
    return labelled.select(
        "record_id",
        *STATION_DAY_KEY,
        *records.weather_columns(settings),
        *records.imputation_flags(),
    )


def with_rounded_point(df: DataFrame) -> DataFrame:
    """Round each place's coordinates for the report. Apply this after assigning the nearest station."""
    return df.withColumns(
        {name: round_coordinate(col(name)) for name in ("latitude", "longitude")}
    )


def with_codes(df: DataFrame, station_codes: DataFrame) -> DataFrame:
    """Inner join the airport ``code``. Stations with no code row are dropped; those with several fan out."""
    return df.join(station_codes.select("station", "code"), "station")


def build_place_lines(
    assigned: DataFrame, station_codes: DataFrame, key: str = "place_id"
) -> DataFrame:
    """Build the place side of the report join: key, station-day and rounded coordinates, once per code row."""
    return with_codes(
        with_rounded_point(
            assigned.select(key, *STATION_DAY_KEY, "latitude", "longitude")
        ),
        station_codes,
    )


def join_observations(
    assigned: DataFrame,
    observations: DataFrame,
    station_codes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    key: str = "place_id",
) -> DataFrame:
    """Return one row per combination of assigned place, station code row and station-day record.

    A skewed station fans out to its places times its duplicate records. That join runs last so its
    output is never shuffled, and the random day spreads such a station over a year's worth of join keys.
    If the places are small enough to broadcast, the history is not shuffled and only the matching
    records are parsed.
    """
    place_lines = materialize(build_place_lines(assigned, station_codes, key))
    valid_records = records.filter_valid_station_days(
        records.filter_sampled_year(observations, settings)
    )
    if fits_broadcast(place_lines):
        valid_records = valid_records.join(
            broadcast(place_lines.select(STATION_DAY_KEY)), STATION_DAY_KEY, "left_semi"
        )
        return prepare_report_records(valid_records, settings).join(
            broadcast(place_lines), STATION_DAY_KEY
        )
    return force_shuffle_join(prepare_report_records(valid_records, settings)).join(
        place_lines, STATION_DAY_KEY
    )


def full_report(
    places: DataFrame,
    stations: DataFrame,
    observations: DataFrame,
    station_codes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build typed report rows for all places, each with its source ``record_id``."""
    return join_observations(
        assign(places.select(PLACE_POINT), stations, settings),
        observations,
        station_codes,
        settings,
    )


def build_sampled_report(
    places: DataFrame,
    stations: DataFrame,
    observations: DataFrame,
    station_codes: DataFrame,
    size: int,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build typed report rows for a sample of ``size`` places, deduplicated by ``place_key``."""
    sample = sample_exact(
        with_place_key(places).select(*PLACE_POINT, "place_key"), size, settings.seed
    )
    assigned = deduplicate_by_place_key(
        assign(sample, stations, settings), ["place_id"]
    )
    return join_observations(assigned, observations, station_codes, settings)


def keyed_report(
    places: DataFrame,
    stations: DataFrame,
    observations: DataFrame,
    station_codes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build typed report rows for places without ids, using ``place_key`` to deduplicate and to sample the day."""
    keyed = with_place_key(places).select("place_key", "latitude", "longitude")
    deduplicated = deduplicate_by_place_key(
        join_nearest_station(keyed, stations), ["latitude", "longitude"]
    )
    assigned = with_random_day(deduplicated, settings, key="place_key")
    return join_observations(
        assigned, observations, station_codes, settings, key="place_key"
    )


@cache
def record_text(settings: Settings) -> tuple[Column, ...]:
    """Return the formatted time, label and reading columns of a report record.

    A computed temperature always has a decimal point, which distinguishes it from the default.
    """
    temperature = col("temperature")
    is_default = col("temperature_filled")
    temperature_text = when(is_default, number_text(temperature)).otherwise(
        decimal_text(temperature)
    )
    return (
        format_local_midnight(col("obs_day"), settings.zone).alias("local_time"),
        col("conditions"),
        temperature_text.alias("temperature"),
        number_text(col("pressure")).alias("pressure"),
        number_text(col("humidity")).alias("humidity"),
    )


def format_report(
    report: DataFrame, settings: Settings = DEFAULT_SETTINGS, keep: Sequence[str] = ()
) -> DataFrame:
    """Format typed report rows as seven text fields, preceded by the columns in ``keep``."""
    position = position_text(col("latitude"), col("longitude")).alias("lat_lon")
    return report.select(*keep, "code", position, *record_text(settings))


def count_station_codes(station_codes: DataFrame) -> DataFrame:
    """Count each station's rows in the code table as ``code_rows``."""
    return (
        station_codes.dropna(subset="station")
        .groupBy("station")
        .agg(count("*").alias("code_rows"))
    )


def with_line_counts(
    assigned: DataFrame,
    observations: DataFrame,
    station_codes: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Add each assigned place's ``records``, ``code_rows`` and their product ``line_count``.

    Report summaries use these counts to avoid the join fan-out of the full report.
    """
    valid_records = records.filter_valid_station_days(
        records.filter_sampled_year(observations, settings)
    )
    record_counts = valid_records.groupBy(STATION_DAY_KEY).agg(
        count("*").alias("records")
    )
    with_code_counts = join_lookup(
        assigned, count_station_codes(station_codes), ["station"], "left"
    )
    joined = with_code_counts.join(
        force_shuffle_join(record_counts), STATION_DAY_KEY, "left"
    )
    return joined.fillna(0, ["records", "code_rows"]).withColumn(
        "line_count", col("records") * col("code_rows")
    )
