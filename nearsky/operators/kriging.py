"""Spatial interpolation of temperatures by kriging, with uncertainty that grows with distance from the stations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    date_from_unix_date,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_arrays,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from nearsky.functions.geo import valid_point
from nearsky.functions.measures import is_plausible
from nearsky.kernels import validation, variogram
from nearsky.kernels.validation import MIN_SQUARED_MILES, METHODS
from nearsky.kernels.variogram import Variogram
from nearsky.operators.joins import force_shuffle_join
from nearsky.operators.nearest import StationSearch
from nearsky.operators.network import get_station_points
from nearsky.operators.records import STATION_DAY_KEY, estimate_partition_count
from nearsky.workspace import materialize

_MAX_THINNINGS = 40
# Each station's temperatures are packed into one row per period of this many days.
_PERIOD_DAYS = 1024
# Candidates fetched per required neighbour, as fallbacks for stations with no reading on a given day.
_CANDIDATE_MULTIPLIER = 4
_CURVE_BITS = 20
_POINT_COLUMNS = ["station", "latitude", "longitude"]
_PURE_NUGGET_MODEL = Variogram(nugget=1.0, slope=0.0, exponent=1.0)


def get_station_temperatures(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ``mid_temp`` and the station coordinates for each station-day with plausible temperatures."""
    valid_temperatures = daily.filter(
        is_plausible("min_temp") & is_plausible("max_temp")
    ).select(*STATION_DAY_KEY, "mid_temp")
    return valid_temperatures.join(get_station_points(stations), "station")


def _build_station_series(temperatures: DataFrame) -> tuple[DataFrame, int]:
    """Return ``days`` and ``readings`` arrays per station and ``period``, along with the partition count to use."""
    num_partitions = estimate_partition_count(temperatures, temperatures.count())
    epoch_day = unix_date("obs_day")
    grouped = temperatures.repartition(num_partitions, "station").groupBy(
        *_POINT_COLUMNS, floor(epoch_day / _PERIOD_DAYS).alias("period")
    )
    entry = struct(
        epoch_day.alias("days"), col("mid_temp").cast("double").alias("readings")
    )
    packed = grouped.agg(collect_list(entry).alias("entries"))
    return (
        materialize(
            packed.select(*_POINT_COLUMNS, "period", "entries.days", "entries.readings")
        ),
        num_partitions,
    )


def empirical_variogram(temperatures: DataFrame) -> DataFrame:
    """Compute the semivariance (half the mean squared difference) of same-day station pairs in log2 distance bins.

    Each station is paired only with its nearest neighbour, first among all stations, then in random
    subsamples of a half, a quarter and so on. This covers all distances with about two pairs per station.
    """
    series, num_partitions = _build_station_series(temperatures)
    points = series.select(_POINT_COLUMNS).distinct()
    uniform_hash = (
        pmod(xxhash64("station"), lit(2**_MAX_THINNINGS)) + 1
    ) / 2**_MAX_THINNINGS
    subsamples = points.withColumn(
        "thinning", explode(sequence(lit(0), floor(-log2(uniform_hash)).cast("int")))
    )
    subsamples = materialize(subsamples)
    station_pairs = (
        StationSearch(subsamples, count=2, within="thinning")
        .join(subsamples.withColumnRenamed("station", "origin"))
        .filter(col("station") != col("origin"))
        .select(least("origin", "station"), greatest("origin", "station"), "distance")
        .toDF("first", "second", "distance")
        .distinct()
    )
    readings = series.select("station", "period", map_from_arrays("days", "readings"))
    first_readings = station_pairs.repartition(num_partitions, "first").join(
        force_shuffle_join(readings.toDF("first", "period", "here")), "first"
    )
    second_readings = force_shuffle_join(readings.toDF("second", "period", "there"))
    paired_readings = first_readings.repartition(
        num_partitions, "second", "period"
    ).join(second_readings, ["second", "period"])
    differences = map_values(
        map_zip_with(
            "here", "there", lambda _, first_temp, second_temp: first_temp - second_temp
        )
    )
    pair_differences = paired_readings.select(
        "distance", explode_outer(differences).alias("difference")
    ).dropna(subset="difference")
    return pair_differences.groupBy(
        floor(log2(col("distance") + 1)).cast("int").alias("band_no")
    ).agg(
        avg("distance").alias("mean_distance"),
        (avg(F.pow("difference", 2)) / 2).alias("semivariance"),
        F.count("*").alias("pair_days"),
    )


def fit_variogram(distance_bins: DataFrame) -> Variogram | None:
    """Fit a model to the ``empirical_variogram`` output (at most 14 rows). Return None if no two stations share a day."""
    rows = sorted(
        distance_bins.select("mean_distance", "semivariance", "pair_days").collect()
    )
    return variogram.fit(*np.array(rows).T) if rows else None


def krige(
    points: DataFrame, temperatures: DataFrame, model: Variogram | None, count: int
) -> DataFrame:
    """Estimate the temperature at each valid point from the ``count`` nearest stations reporting on its ``obs_day``.

    Adds ``stations_used``, ``nearest_distance``, ``temperature`` and ``uncertainty`` (the standard
    deviation of a reading taken at the point). If ``model`` is None, the estimate is the unweighted
    station mean and the uncertainty is null. If no station is found, both are null.
    """
    matched = StationSearch(temperatures, count, within="obs_day").with_matches(
        points.filter(valid_point())
    )
    return _with_estimate(matched, model).select(
        *points.columns,
        size("matches").alias("stations_used"),
        get("matches", 0)["distance"].alias("nearest_distance"),
        "estimate.temperature",
        when(lit(model is not None), col("estimate.uncertainty")).alias("uncertainty"),
    )


def leave_one_out_errors(
    temperatures: DataFrame, model: Variogram | None, count: int
) -> DataFrame:
    """Cross-validate each method by estimating every station-day from its ``count`` nearest other stations.

    Assumes one location per station, as in ``get_station_temperatures``, so neighbours are computed once for all days.
    Falls back to searching all stations only on days when too few of those neighbours reported.
    """
    error_sums = materialize(_compute_neighbour_errors(temperatures, model, count))
    unresolved = error_sums.select(
        *_POINT_COLUMNS, inline(arrays_zip("open_days", "open_readings"))
    )
    if not unresolved.isEmpty():
        targets = unresolved.withColumn("open_days", date_from_unix_date("open_days"))
        targets = targets.toDF("origin", "latitude", "longitude", "obs_day", "observed")
        same_day_temperatures = temperatures.join(
            broadcast(targets.select("obs_day").distinct()), "obs_day", "left_semi"
        )
        fallback_errors = _compute_search_errors(
            targets, same_day_temperatures, model, count
        )
        error_sums = error_sums.select(fallback_errors.columns).union(fallback_errors)

    errors_by_method = inline(
        arrays_zip(lit(list(METHODS)).alias("method"), "absolute", "squared")
    )
    total_days = F.sum("station_days")
    return (
        error_sums.select("station_days", errors_by_method)
        .groupBy("method")
        .agg(
            total_days.alias("station_days"),
            try_divide(F.sum("absolute"), total_days).alias("mean_absolute_error"),
            sqrt(try_divide(F.sum("squared"), total_days)).alias("rmse"),
        )
    )


def _z_order_index() -> Column:
    """Return each point's Z-order (Morton) index, which largely preserves spatial locality."""
    axes = [
        f"cast(({axis} + 180) / 361 * {2**_CURVE_BITS} as bigint)"
        for axis in ("latitude", "longitude")
    ]
    # Parsing binary digits as base 4 inserts a zero between bits, so the two axes can be interleaved.
    lat_bits, lon_bits = (conv(F.bin(expr(axis)), 4, 10).cast("long") for axis in axes)
    return 2 * lat_bits + lon_bits


def _compute_neighbour_errors(
    temperatures: DataFrame, model: Variogram | None, count: int
) -> DataFrame:
    """Run ``compute_tile_errors`` on balanced spatial tiles, replicating neighbouring stations' series into each tile."""
    series, num_partitions = _build_station_series(temperatures)
    num_candidates = _CANDIDATE_MULTIPLIER * count + 1
    effective_model = model or _PURE_NUGGET_MODEL
    points = (
        series.select(_POINT_COLUMNS)
        .distinct()
        .repartitionByRange(num_partitions, _z_order_index(), "station")
    )
    points = materialize(points.withColumn("tile", spark_partition_id()))
    neighbours = F.filter(
        "matches", lambda match: match["station"] != col("station")
    ).alias("neighbours")
    is_complete = (size("matches") < num_candidates).alias("complete")
    core_stations = materialize(
        StationSearch(points, num_candidates)
        .with_matches(points)
        .select("tile", "station", neighbours, is_complete)
    )

    tile_neighbours = core_stations.select(
        "tile", explode("neighbours.station").alias("station")
    ).distinct()
    halo_stations = tile_neighbours.join(
        force_shuffle_join(points), ["tile", "station"], "left_anti"
    )
    tile_stations = core_stations.unionByName(
        halo_stations, allowMissingColumns=True
    ).repartition(num_partitions, "station")
    tiles = (
        tile_stations.join(force_shuffle_join(series), "station")
        .repartitionById(num_partitions, "tile")
        .groupBy("tile", "period")
    )
    schema = (
        "station string, latitude double, longitude double, station_days bigint, absolute array<double>, "
        "squared array<double>, open_days array<int>, open_readings array<double>"
    )
    return tiles.applyInArrow(
        lambda tile: validation.compute_tile_errors(tile, effective_model, count),
        schema,
    )


def _compute_search_errors(
    targets: DataFrame, temperatures: DataFrame, model: Variogram | None, count: int
) -> DataFrame:
    """Compute the errors of ``METHODS`` for each target station-day by searching all stations that reported that day."""
    matched = StationSearch(temperatures, count + 1, within="obs_day").with_matches(
        targets
    )
    neighbours = F.slice(
        F.filter("matches", lambda match: match["station"] != col("origin")), 1, count
    )

    stations = [get("matches", index) for index in range(count)]
    weights = [
        coalesce(1 / (station["distance"] ** 2 + MIN_SQUARED_MILES), lit(0.0))
        for station in stations
    ]
    weighted_temps = (
        coalesce(weight * station["mid_temp"], lit(0.0))
        for weight, station in zip(weights, stations)
    )
    estimates = _with_estimate(matched.withColumn("matches", neighbours), model).select(
        "observed",
        stations[0]["mid_temp"].alias("nearest"),
        try_divide(sum(weighted_temps), sum(weights)).alias("inverse_distance"),
        col("estimate.temperature").alias("kriging"),
    )
    errors = [col(method) - col("observed") for method in METHODS]
    return estimates.select(
        col("nearest").isNotNull().cast("bigint").alias("station_days"),
        array(*map(F.abs, errors)).alias("absolute"),
        array(*(error * error for error in errors)).alias("squared"),
    )


def _with_estimate(matched: DataFrame, model: Variogram | None) -> DataFrame:
    effective_model = model or _PURE_NUGGET_MODEL

    @arrow_udf("temperature double, uncertainty double")
    def krige_batch(matches: pa.Array) -> pa.Array:
        match_counts = matches.value_lengths().to_numpy()
        stations = matches.flatten()
        field_names = ("station_latitude", "station_longitude", "distance", "mid_temp")
        columns = (stations.field(name).to_numpy() for name in field_names)
        results = [
            pa.array(values, mask=match_counts == 0)
            for values in variogram.krige(effective_model, match_counts, *columns)
        ]
        return pa.StructArray.from_arrays(results, ["temperature", "uncertainty"])

    return matched.withColumn("estimate", krige_batch("matches"))
