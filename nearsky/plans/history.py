"""Jobs that label, impute and summarise station history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearsky.functions.measures import readings_with_defaults
from nearsky.operators import gap_filling, history, records
from nearsky.operators.records import RECORD_VALUE_COLUMNS, STATION_DAY_KEY
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources.tables import Tables

_PERCENTILES = (1, 25, 50, 75, 99)


def _labelled(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return records.label(
        records.cast_measures(Tables(spark, data_dir)["observations"]), settings
    )


def _load_daily_history(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return records.daily_history(
        Tables(spark, data_dir).history(), settings, by_station=True
    )


def classify_condition(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each observation using the first matching condition rule, defaulting to Clear Sky."""
    return _labelled(spark, data_dir, settings).select(
        "record_id", "rule_no", "conditions"
    )


def fill_measures(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive each observation's temperature, pressure and humidity, flagging missing values and imputing defaults."""
    readings = [*readings_with_defaults(settings.defaults), *records.imputation_flags()]
    return _labelled(spark, data_dir, settings).select("record_id", *readings)


def daily_history(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate the raw history to one labelled record per station and day, keeping the last one delivered."""
    columns = [
        *STATION_DAY_KEY,
        "record_id",
        *RECORD_VALUE_COLUMNS,
        "conditions",
        "mid_temp",
        "records",
    ]
    return records.label(
        records.get_latest_records(Tables(spark, data_dir).history()), settings
    ).select(columns)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges in which a station has no records and its places would be dropped from the report."""
    return history.find_gaps(Tables(spark, data_dir)["observations"])


def condition_spells(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find consecutive days with the same condition at each station, to select realistic wet, windy or sunny periods."""
    return history.find_label_runs(_load_daily_history(spark, data_dir, settings))


def station_monthly_climate(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each station's weather by month, as a baseline for plausible values."""
    return history.monthly_climate(_load_daily_history(spark, data_dir, settings))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate seasonal quantiles of each measure over the full history, to choose thresholds and defaults."""
    return history.measure_quantiles(
        Tables(spark, data_dir)["observations"], _PERCENTILES
    )


def fill_from_station_normals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing readings with the station's monthly mean instead of a constant."""
    return gap_filling.fill_from_normals(
        _load_daily_history(spark, data_dir, settings), settings
    )


def fill_from_adjacent_days(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a complete year for each station by interpolating over time, so that any sampled day has readings."""
    return gap_filling.fill_from_adjacent_days(
        _load_daily_history(spark, data_dir, settings), settings
    )


def fill_pressure_from_nearest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing pressure from the nearest station that measured it on the same day."""
    stations = Tables(spark, data_dir)["stations"]
    return gap_filling.fill_from_nearest(
        _load_daily_history(spark, data_dir, settings), stations, "pressure", settings
    )
