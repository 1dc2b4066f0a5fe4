"""Data quality checks for the input tables and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearsky.operators import network, quality, records
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources.tables import Tables


def station_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check station names across the three tables, since join key mismatches silently drop or duplicate report rows."""
    tables = Tables(spark, data_dir)
    return quality.audit_station_list(
        tables["stations"], tables["station_codes"], tables["observations"]
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and representation of missing values per station and measure."""
    return quality.profile_missing_values(Tables(spark, data_dir)["observations"])


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that parse as numbers but are physically implausible, before they reach a report."""
    return quality.find_implausible_readings(Tables(spark, data_dir)["observations"])


def condition_rule_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count how often each condition rule matches, determines the label or cannot be evaluated, for threshold tuning."""
    return quality.count_rule_matches(Tables(spark, data_dir)["observations"], settings)


def report_dropouts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each place's row count in the full report, or the reason it is excluded."""
    return quality.report_dropouts(*Tables(spark, data_dir).report_inputs(), settings)


def report_condition_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check the report for drift by comparing its monthly condition distribution with the historical one."""
    return quality.compute_condition_drift(
        *Tables(spark, data_dir).report_inputs(), settings
    )


def approx_report_variety(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct station-days and positions in the report for each state."""
    return quality.estimate_report_cardinality(
        *Tables(spark, data_dir).report_inputs(), settings
    )


def borrowing_error(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure nearest-neighbour estimation error by comparing each station's records with its neighbour's."""
    tables = Tables(spark, data_dir)
    daily = records.daily_history(tables.history(), settings)
    return quality.compute_neighbour_error(
        network.find_nearest_neighbours(tables["stations"]), daily
    )
