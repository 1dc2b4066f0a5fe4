"""Alternative strategies for assigning weather to places, mostly to drop fewer places than the standard report."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from nearsky.operators import borrowing, records, report
from nearsky.operators.network import CONTINENT
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources.report_files import write_report
from nearsky.sources.tables import Tables
from nearsky.workspace import materialize, new_staging_path


def _inputs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    first: date | None = None,
    last: date | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load places, stations and the daily history for a date range, which defaults to the sampled year."""
    tables = Tables(spark, data_dir)
    filtered_history = records.filter_date_range(
        tables.history(), first or settings.first_day, last or settings.last_day
    )
    return (
        tables["places"],
        tables["stations"],
        records.daily_history(filtered_history, settings),
    )


def report_from_observed_days(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sample each place's day from the days its nearest station reported, so that gaps do not drop places."""
    return borrowing.sample_observed_days(*_inputs(spark, data_dir, settings), settings)


def report_latest_earlier_day(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """As-of join each place to its station's latest record on or before its random day, and report the staleness."""
    return borrowing.join_as_of_day(
        *_inputs(spark, data_dir, settings, first=date.min), settings
    )


def report_nearest_reporting_station(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each place to the record of the nearest station that reported on its random day."""
    places, stations, daily = _inputs(spark, data_dir, settings)
    station_days = records.select_daily_weather(daily, settings)
    matched = borrowing.join_nearest_reporting_station(
        places, stations, station_days, settings
    )
    return matched.select(
        "place_id", "obs_day", "station", "distance", *records.WEATHER_COLUMNS
    )


def place_report_complete(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a report with exactly one line per valid place, skipping stations that did not report or have no code."""
    tables = Tables(spark, data_dir)
    daily = records.daily_history(tables.history(), settings)
    rows = borrowing.build_complete_report(
        tables["places"], tables["stations"], daily, tables["station_codes"], settings
    )
    lines = materialize(report.format_report(rows, settings, keep=["place_id"]))
    write_report(lines.drop("place_id"), output or new_staging_path(spark, "report"))
    return lines


def place_week_series(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 7,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build a time series of plausible weather over ``days`` consecutive days for each place."""
    end_date = settings.last_day + timedelta(days=days - 1)
    return borrowing.build_day_series(
        *_inputs(spark, data_dir, settings, last=end_date), days, settings
    )


def interpolate_place_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 3,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Interpolate readings from each place's nearest stations by inverse distance weighting, so nearby places differ."""
    return borrowing.interpolate_inverse_distance(
        *_inputs(spark, data_dir, settings), count, settings
    )


def grid_weather_map(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DEFAULT_SETTINGS.first_day,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Generate one day of plausible weather on a regular grid over the continent, without using a place list."""
    _, stations, daily = _inputs(spark, data_dir, settings, first=day, last=day)
    weather_map = borrowing.build_weather_map(
        borrowing.grid_points(spark, CONTINENT), stations, daily, settings
    )
    return weather_map.select(
        "lat_tenths", "lon_tenths", "station", "distance", *records.WEATHER_COLUMNS
    )
