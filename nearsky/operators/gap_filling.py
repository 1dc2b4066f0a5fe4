"""Imputation strategies for missing readings that improve on a single global default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, datediff, expr, month, when

from nearsky.functions.measures import READINGS, coalesce_with_default
from nearsky.operators.history import station_day_window, forward_fill_year
from nearsky.operators.nearest import join_nearest_station, usable_stations
from nearsky.operators.ranking import first_per_group
from nearsky.operators.records import STATION_DAY_KEY
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.workspace import materialize


def fill_from_normals(
    daily: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing readings with the station's mean for that calendar month, and record each value's source."""
    month_window = Window.partitionBy("station", month("obs_day"))
    values, sources = [], []
    for reading, column in READINGS.items():
        observed = col(column)
        monthly_mean = avg(column).over(month_window)
        source = (
            when(observed.isNotNull(), "observed")
            .when(monthly_mean.isNotNull(), "normal")
            .otherwise("default")
        )
        values.append(
            coalesce_with_default(
                coalesce(observed, monthly_mean), reading, settings.defaults
            )
        )
        sources.append(source.alias(f"{reading}_source"))
    return daily.select(*STATION_DAY_KEY, *values, *sources)


def fill_from_adjacent_days(
    daily: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per station and day of the year, linearly interpolating gaps between the nearest known values."""
    anchors = {}
    for reading, column in READINGS.items():
        observation_sql = f"if({column} is null, null, named_struct('day', obs_day, 'value', {column}))"
        anchors[f"{reading}_before"] = expr(
            f"last({observation_sql}) ignore nulls"
        ).over(station_day_window())
        anchors[f"{reading}_after"] = expr(
            f"lead({observation_sql}) ignore nulls"
        ).over(station_day_window())
    calendar = forward_fill_year(
        daily.withColumns(anchors).select(*STATION_DAY_KEY, *anchors), settings
    )

    day = col("calendar_day")
    values = [
        coalesce_with_default(
            _interpolate_linear(day, col(f"{reading}_before"), col(f"{reading}_after")),
            reading,
            settings.defaults,
        )
        for reading in READINGS
    ]
    return calendar.select(
        "station",
        day.alias("obs_day"),
        (day == col("obs_day")).alias("observed"),
        *values,
    )


def _interpolate_linear(day: Column, before: Column, after: Column) -> Column:
    """Interpolate the value on ``day`` between two observations. If one is null, use the other."""
    fraction = datediff(day, before["day"]) / datediff(after["day"], before["day"])
    interpolated = when(
        day > before["day"],
        before["value"] + (after["value"] - before["value"]) * fraction,
    )
    return coalesce(interpolated, before["value"], after["value"])


def fill_from_nearest(
    daily: DataFrame,
    stations: DataFrame,
    reading: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return listed stations' days missing ``reading``, imputed from the nearest ``donor`` that reported it that day."""
    points = usable_stations(stations).distinct()
    station_readings = materialize(
        daily.select(*STATION_DAY_KEY, col(READINGS[reading]).alias("value")).join(
            points, "station"
        )
    )
    donors = station_readings.filter(col("value").isNotNull())
    recipients = (
        station_readings.filter(col("value").isNull())
        .drop("value")
        .withColumnRenamed("station", "recipient")
    )

    candidates = join_nearest_station(recipients, donors, "left", within="obs_day")
    return first_per_group(
        candidates, ["recipient", "obs_day"], ["distance", "station"]
    ).select(
        col("recipient").alias("station"),
        "obs_day",
        col("station").alias("donor"),
        "distance",
        coalesce_with_default(col("value"), reading, settings.defaults),
    )
