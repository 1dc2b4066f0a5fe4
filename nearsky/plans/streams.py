"""Streaming jobs that process all available input files and then stop.

Rerun a job with the same ``output`` to process only new files. To run one continuously,
instantiate its class from ``nearsky.streaming`` and call ``start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources.tables import Tables
from nearsky.streaming.feed import (
    HistoryUpsert,
    LabelFeed,
    StationSessions,
    WeeklyConditions,
)
from nearsky.streaming.places import CurrentPlaceWeather, MatchPlacesToFeed, PlaceReport
from nearsky.workspace import new_staging_path


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).stream("observation_feed")


def stream_place_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Enrich incoming places with weather records and append them to the pipe-delimited report."""
    tables = Tables(spark, data_dir)
    static_dfs = tables["stations"], tables["observations"], tables["station_codes"]
    return PlaceReport(
        tables.stream("places"),
        *static_dfs,
        output or new_staging_path(spark, "report"),
        settings,
    ).catch_up()


def stream_label_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate, clean, label and impute incoming station messages, quarantining invalid ones."""
    output_dir = output or new_staging_path(spark, "labelled-feed")
    return LabelFeed(
        _feed(spark, data_dir), output_dir, settings, state_partitions
    ).catch_up()


def stream_history_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert incoming messages into a table holding the latest version of each station-day."""
    return HistoryUpsert(
        _feed(spark, data_dir), output or new_staging_path(spark, "history")
    ).catch_up()


def stream_current_place_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update each place's current weather from its nearest station's latest message."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_staging_path(spark, "current-weather")
    job = CurrentPlaceWeather(
        tables["places"],
        tables["stations"],
        _feed(spark, data_dir),
        output_dir,
        settings,
    )
    return job.catch_up()


def stream_weekly_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain weekly condition counts across all stations, updating them as late and revised messages arrive."""
    return WeeklyConditions(
        _feed(spark, data_dir),
        output or new_staging_path(spark, "weekly-counts"),
        settings,
    ).catch_up()


def stream_match_places_to_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Join the place and message streams on station-day, emitting a weather record once both sides have arrived."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_staging_path(spark, "matches")
    inputs = tables.stream("places"), tables["stations"], _feed(spark, data_dir)
    return MatchPlacesToFeed(
        *inputs, output_dir, settings, state_partitions=state_partitions
    ).catch_up()


def stream_station_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Sessionize each station's messages to identify gaps of more than two days."""
    output_dir = output or new_staging_path(spark, "sessions")
    return StationSessions(
        _feed(spark, data_dir), output_dir, state_partitions=state_partitions
    ).catch_up()
