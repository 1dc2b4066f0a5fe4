"""Alternative strategies for joining weather to places, besides the report's exact match on nearest station and random day.

All take the daily history as input. The join key includes a day or a bucket of the random draw, which
avoids skew: even a station that serves a third of the places is spread over hundreds of keys.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from nearsky.functions.draws import day_sampling_fraction
from nearsky.functions.measures import READINGS, coalesce_with_default
from nearsky.operators.history import station_day_window, forward_fill_year
from nearsky.operators.joins import force_shuffle_join
from nearsky.operators.nearest import (
    StationSearch,
    join_nearest_station,
    usable_stations,
)
from nearsky.operators.network import BoundingBox
from nearsky.operators.places import PLACE_POINT, with_random_day
from nearsky.operators.records import (
    STATION_DAY_KEY,
    WEATHER_COLUMNS,
    select_daily_weather,
    imputation_flags,
    weather_columns,
)
from nearsky.operators.report import assign, with_rounded_point
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.workspace import materialize


def sample_observed_days(
    places: DataFrame,
    stations: DataFrame,
    daily: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sample a day for each place from the days of the year on which its nearest station reported.

    For a station with n observed days, a draw between i / n and (i + 1) / n selects day i. Draws are bucketed
    into fixed-width slots, and each day is joined on the slots that its range overlaps.
    """
    num_slots = settings.days
    day_index = col("day_no")
    num_observed = col("observed_days")
    year_records = select_daily_weather(daily, settings).filter(
        col("obs_day").between(settings.first_day, settings.last_day)
    )
    indexed_days = year_records.withColumns(
        {
            "day_no": row_number().over(station_day_window()) - 1,
            "observed_days": count("*").over(Window.partitionBy("station")).cast("int"),
        }
    )
    overlapping_slots = sequence(
        floor(day_index * num_slots / num_observed),
        ceil((day_index + 1) * num_slots / num_observed) - 1,
    )
    day_slots = indexed_days.withColumn("slot", explode(overlapping_slots))

    place_draws = places.select(
        *PLACE_POINT, day_sampling_fraction(col("place_id"), settings).alias("draw")
    )
    assigned = join_nearest_station(place_draws, stations).withColumn(
        "slot", floor(col("draw") * num_slots)
    )
    sampled = assigned.join(force_shuffle_join(day_slots), ["station", "slot"]).filter(
        floor(col("draw") * num_observed) == day_index
    )
    return sampled.select(
        "place_id", "station", "observed_days", "obs_day", *WEATHER_COLUMNS
    )


def join_as_of_day(
    places: DataFrame,
    stations: DataFrame,
    daily: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join each place to its station's latest record on or before its ``drawn_day``, with nulls if there is none.

    Records are forward-filled first, which turns the as-of join into an equi-join.
    """
    calendar = forward_fill_year(
        select_daily_weather(daily, settings), settings
    ).withColumnRenamed("calendar_day", "drawn_day")
    as_of_records = calendar.filter(col("obs_day") <= col("drawn_day"))
    assigned = assign(places.select(PLACE_POINT), stations, settings).withColumnRenamed(
        "obs_day", "drawn_day"
    )
    return assigned.join(
        force_shuffle_join(as_of_records), ["station", "drawn_day"], "left"
    ).select(
        "place_id",
        "station",
        "drawn_day",
        "obs_day",
        datediff("drawn_day", "obs_day").alias("days_stale"),
        *WEATHER_COLUMNS,
    )


def join_nearest_reporting_station(
    places: DataFrame,
    stations: DataFrame,
    station_days: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join each place to the ``station_days`` row of the nearest station that reported on its day, with no distance limit."""
    observations = materialize(
        station_days.join(usable_stations(stations).distinct(), "station")
    )
    return join_nearest_station(
        with_random_day(places.select(PLACE_POINT), settings),
        observations,
        within="obs_day",
    )


def build_complete_report(
    places: DataFrame,
    stations: DataFrame,
    daily: DataFrame,
    station_codes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build one typed report row per valid place, from the nearest station that has a code and reported on its day.

    If no such station reported on that day, fall back to the nearest one with any records and use its closest
    day (the earlier on a tie). A station with multiple codes uses the lowest. Places are left unmatched
    only if the history has no records for any station with a code.
    """
    codes = (
        station_codes.filter(col("code") != "")
        .groupBy("station")
        .agg(F.min("code").alias("code"))
    )
    coded_stations = usable_stations(stations).distinct().join(codes, "station")
    observations = materialize(
        daily.select(
            *STATION_DAY_KEY, *weather_columns(settings), *imputation_flags()
        ).join(coded_stations, "station")
    )
    place_days = with_random_day(places.select(PLACE_POINT), settings)
    year_records = observations.filter(
        col("obs_day").between(settings.first_day, settings.last_day)
    )
    matched = join_nearest_station(place_days, year_records, within="obs_day")

    all_days = {
        settings.first_day + timedelta(offset) for offset in range(settings.days)
    }
    if missing_days := sorted(
        all_days
        - {day for (day,) in year_records.select("obs_day").distinct().collect()}
    ):
        station_locations = materialize(
            observations.select("station", "latitude", "longitude").distinct()
        )
        unmatched = place_days.filter(
            col("obs_day").isin(missing_days)
        ).withColumnRenamed("obs_day", "drawn_day")
        fallback_records = force_shuffle_join(
            _nearest_records_by_day(
                observations.drop("latitude", "longitude").distinct(), missing_days
            )
        )
        fallback_matches = join_nearest_station(unmatched, station_locations).join(
            fallback_records, ["station", "drawn_day"]
        )
        matched = matched.union(fallback_matches.select(matched.columns))
    return with_rounded_point(matched)


def _nearest_records_by_day(station_days: DataFrame, days: list[date]) -> DataFrame:
    """Return each station's row closest in time to each of ``days`` (as ``drawn_day``), preferring the earlier on a tie."""
    window = station_day_window()
    adjacent_days = {
        "before": lag("obs_day").over(window),
        "after": lead("obs_day").over(window),
    }

    def is_closest(day: Column) -> Column:
        gap, prev_gap, next_gap = (
            F.abs(datediff(day, name)) for name in ("obs_day", *adjacent_days)
        )
        return (prev_gap.isNull() | (gap < prev_gap)) & (
            next_gap.isNull() | (gap <= next_gap)
        )

    target_day = explode(F.filter(lit(days), is_closest)).alias("drawn_day")
    return station_days.withColumns(adjacent_days).select(
        *station_days.columns, target_day
    )


def build_day_series(
    places: DataFrame,
    stations: DataFrame,
    daily: DataFrame,
    num_days: int,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``num_days`` consecutive days per place, starting at its sampled day. Days without a record have null weather."""
    if num_days < 1:
        raise ValueError(f"a series needs at least one day, got {num_days}")
    date_spine = (
        assign(places.select(PLACE_POINT), stations, settings)
        .withColumn("day_no", explode(sequence(lit(0), lit(num_days - 1))))
        .withColumn("obs_day", date_add("obs_day", "day_no"))
    )
    series = date_spine.join(
        force_shuffle_join(select_daily_weather(daily, settings)),
        STATION_DAY_KEY,
        "left",
    )
    return series.select(
        "place_id",
        "day_no",
        *STATION_DAY_KEY,
        isnotnull("conditions").alias("observed"),
        *WEATHER_COLUMNS,
    )


def interpolate_inverse_distance(
    places: DataFrame,
    stations: DataFrame,
    daily: DataFrame,
    k: int,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Interpolate readings from each place's ``k`` nearest stations, weighted by inverse squared distance."""
    nearest_stations = StationSearch(stations, k).join(
        with_random_day(places.select(PLACE_POINT), settings)
    )
    readings = nearest_stations.join(force_shuffle_join(daily), STATION_DAY_KEY, "left")
    return readings.groupBy("place_id", "obs_day").agg(
        count("record_id").cast("int").alias("stations_used"),
        *(
            coalesce_with_default(
                _inverse_distance_mean(col(source)), reading, settings.defaults
            )
            for reading, source in READINGS.items()
        ),
    )


def _inverse_distance_mean(value: Column) -> Column:
    """Compute the weighted mean, clamped to the input range against rounding error. Zero-distance stations override all others."""
    distance = col("distance")
    weight = when(value.isNotNull(), try_divide(lit(1.0), distance * distance))
    mean = coalesce(
        avg(when(distance == 0, value)), F.sum(weight * value) / F.sum(weight)
    )
    return least(greatest(mean, F.min(value)), F.max(value))


def grid_points(spark: SparkSession, bbox: BoundingBox) -> DataFrame:
    """Generate a 0.1-degree grid of points over a bounding box, indexed by ``lat_tenths`` and ``lon_tenths``."""
    south, north, west, east = (round(10 * edge) for edge in bbox)
    width = east - west + 1
    cells = spark.range((north - south + 1) * width).select(
        (floor(col("id") / width) + south).cast("int").alias("lat_tenths"),
        (col("id") % width + west).cast("int").alias("lon_tenths"),
    )
    return cells.withColumns(
        {"latitude": col("lat_tenths") / 10, "longitude": col("lon_tenths") / 10}
    )


def build_weather_map(
    points: DataFrame,
    stations: DataFrame,
    day_records: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join each point to the weather of the nearest station that has a row in a single day's history."""
    observations = (
        select_daily_weather(day_records, settings)
        .drop("obs_day")
        .join(usable_stations(stations), "station")
    )
    return join_nearest_station(points, materialize(observations))
