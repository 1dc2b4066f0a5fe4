"""Models trained on the daily history, for use when no station reading is available."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    covar_pop,
    date_add,
    datediff,
    exp,
    greatest,
    lead,
    least,
    lit,
    log1p,
    signum,
    sin,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    year,
)

from nearsky.functions.geo import unit_vector
from nearsky.functions.measures import PLAUSIBLE_RANGES, is_plausible
from nearsky.operators.clustering import k_means, nearest_centre
from nearsky.operators.history import station_day_window
from nearsky.operators.joins import force_shuffle_join
from nearsky.operators.network import get_station_points
from nearsky.operators.places import PLACE_POINT
from nearsky.operators.records import STATION_DAY_KEY
from nearsky.operators.report import assign
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.workspace import materialize

# Require about half a year of observations before modelling a station's climate.
MIN_DAYS = 180

_DAYS_PER_YEAR = 365.25
# Minimal L2 regularisation to keep the fit solvable when features are constant or collinear.
_RIDGE_PENALTY = 0.01


def _seasonal_features(origin: date = DEFAULT_SETTINGS.first_day) -> list[Column]:
    """Encode the time of year of ``obs_day`` as cyclical cosine and sine features."""
    angle = 2 * math.pi * datediff("obs_day", lit(origin)) / _DAYS_PER_YEAR
    return [cos(angle), sin(angle)]


def fit_seasonal_temperature(
    daily: DataFrame, origin: date, min_days: int = MIN_DAYS
) -> DataFrame:
    """Fit ``base_temp + cos_coef * cos(w) + sin_coef * sin(w)`` to each station's temperatures by least squares.

    ``w`` is the annual phase angle, measured from ``origin``. Covariances are computed in a single
    aggregation, and the normal equations are then solved in closed form.
    """
    terms = daily.filter(col("mid_temp").isNotNull()).select(
        "station", *_seasonal_features(origin), "mid_temp"
    )
    # c = cosine, s = sine, t = temperature. Two-letter names are the corresponding covariances.
    covariance_pairs = ["cc", "cs", "ss", "ct", "st", "tt"]
    moments = (
        terms.toDF("station", "c", "s", "t")
        .groupBy("station")
        .agg(
            count("*").alias("day_count"),
            *(avg(term).alias(term) for term in "cst"),
            *(covar_pop(*pair).alias(pair) for pair in covariance_pairs),
        )
    )
    cc, cs, ss, ct, st, tt = map(col, covariance_pairs)
    determinant = cc * ss - cs * cs
    cos_coef = try_divide(ct * ss - st * cs, determinant)
    sin_coef = try_divide(st * cc - ct * cs, determinant)
    return moments.filter(col("day_count") >= min_days).select(
        "station",
        "day_count",
        (col("t") - cos_coef * col("c") - sin_coef * col("s")).alias("base_temp"),
        cos_coef.alias("cos_coef"),
        sin_coef.alias("sin_coef"),
        sqrt(greatest(tt - cos_coef * ct - sin_coef * st, lit(0.0))).alias("rmse"),
    )


def cluster_climate_zones(
    daily: DataFrame, num_zones: int, seed: int, min_days: int = MIN_DAYS
) -> DataFrame:
    """Build each station's climate profile and assign a ``zone_no`` by k-means on the standardised profiles."""
    features = {
        "mean_temperature": avg("mid_temp"),
        "temperature_spread": stddev_pop("mid_temp"),
        "mean_humidity": avg("humidity_9am"),
        "rainy_share": avg((col("conditions") == "Rainy").cast("double")),
    }
    profiles = materialize(
        daily.dropna(subset=["mid_temp", "humidity_9am"])
        .groupBy("station")
        .agg(
            *(feature.alias(name) for name, feature in features.items()),
            count("*").alias("days"),
        )
        .filter(col("days") >= min_days)
    )
    feature_stats = profiles.agg(
        *(struct(avg(name), stddev_pop(name)) for name in features)
    ).first()
    # Treat a feature as constant if its standard deviation is only floating-point noise.
    standardised = [
        (
            (col(name) - mean) / stddev
            if stddev and stddev > 1e-12 * max(abs(mean), 1)
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(features, feature_stats)
    ]
    points = profiles.withColumn("vector", array(*standardised))
    centres = k_means(
        points.groupBy("vector").agg(count("*").alias("weight")), num_zones, seed
    )
    return points.select(
        "station", *features, (nearest_centre("vector", centres) + 1).alias("zone_no")
    )


def _null_if_implausible(measure: str) -> Column:
    """Replace implausible values of ``measure`` with null so that models treat them as missing."""
    return when(is_plausible(measure), col(measure))


def _piecewise_linear_features(value: Column, knots: Sequence[float]) -> list[Column]:
    """Return a missing-value indicator and hinge features that let a linear model change slope at ``knots``."""
    zero = lit(0.0)
    hinges = [greatest(value - knot, zero) for knot in knots]
    return [value.isNull().cast("double"), least(value - knots[0], zero), *hinges]


def _with_day_features(
    daily: DataFrame, passthrough_cols: Sequence[str], use_sunshine: bool
) -> DataFrame:
    """Return ``passthrough_cols`` plus same-day and seasonal ``features``. Inputs are materialized for cheap reuse."""
    # Maps each input name to its expression and the knots at which its slope may change.
    feature_specs = {
        "_range": (
            _null_if_implausible("max_temp") - _null_if_implausible("min_temp"),
            [6, 10, 14],
        ),
        "_warmth": (_null_if_implausible("max_temp"), [25]),
        "_rain": (log1p(_null_if_implausible("rainfall")), [0.2, 1]),
        "_flag": (col("rain_flag").cast("double"), [0]),
        "_gust": (_null_if_implausible("wind_gust_speed"), [40]),
        "_humidity": (_null_if_implausible("humidity_9am"), [50, 75]),
        "_pressure": (_null_if_implausible("pressure_9am"), [1010, 1020]),
    }
    if use_sunshine:
        feature_specs["_sunshine"] = (_null_if_implausible("sunshine"), [4, 9])
    cleaned = materialize(
        daily.select(
            *passthrough_cols,
            *(value.alias(name) for name, (value, _) in feature_specs.items()),
        )
    )
    features = [
        feature
        for name, (_, knots) in feature_specs.items()
        for feature in _piecewise_linear_features(col(name), knots)
    ]
    return cleaned.select(
        *passthrough_cols, array(*features, *_seasonal_features()).alias("features")
    )


def _fit_and_score(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    inference_df: DataFrame,
) -> DataFrame:
    """Fit on ``label`` and ``features``, then add a linear ``score`` to ``inference_df``. Return no rows if ``train_df`` is empty."""
    if train_df.isEmpty():
        return inference_df.withColumn("score", lit(0.0)).limit(0)
    features = col("features")
    model = estimator.fit(
        train_df.select(
            col("label").cast("double"), array_to_vector(features).alias("features")
        )
    )
    terms = (
        features[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return inference_df.withColumn("score", sum(terms, lit(model.intercept)))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(float(lower))), lit(float(upper)))


def predict_sunshine(daily: DataFrame, holdout_start: date) -> DataFrame:
    """Predict sunshine from a day's other readings, for days where it is missing and for all holdout days."""
    day_features = _with_day_features(
        daily, [*STATION_DAY_KEY, "sunshine"], use_sunshine=False
    )
    is_holdout = col("obs_day") >= holdout_start
    train_df = day_features.filter(
        ~is_holdout & is_plausible("sunshine")
    ).withColumnRenamed("sunshine", "label")
    inference_df = day_features.filter(is_holdout | col("sunshine").isNull())
    scored = _fit_and_score(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
        train_df,
        inference_df,
    )
    predicted_hours = _clamp(col("score"), *PLAUSIBLE_RANGES["sunshine"])
    return scored.select(
        *STATION_DAY_KEY, "sunshine", predicted_hours.alias("predicted")
    )


def predict_rain(daily: DataFrame, holdout_start: date) -> DataFrame:
    """Predict the probability of next-day rain for each holdout day, with the actual outcome in ``rained`` if known.

    The training set ends one day early to avoid label leakage from the holdout period.
    """
    has_next_day = lead("obs_day").over(station_day_window()) == date_add("obs_day", 1)
    labelled = daily.withColumn(
        "rained", when(has_next_day, lead("rain_flag").over(station_day_window()))
    )
    day_features = _with_day_features(
        labelled, [*STATION_DAY_KEY, "rained"], use_sunshine=True
    )

    is_training_row = (col("obs_day") < holdout_start - timedelta(days=1)) & col(
        "rained"
    ).isNotNull()
    train_df = day_features.filter(is_training_row).withColumnRenamed("rained", "label")
    estimator = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, maxIter=15
    )
    scored = _fit_and_score(
        estimator, train_df, day_features.filter(col("obs_day") >= holdout_start)
    )
    return scored.select(
        *STATION_DAY_KEY, "rained", (1 / (1 + exp(-col("score")))).alias("rain_chance")
    )


def _position_features(training_points: DataFrame) -> Column:
    """Build location and seasonal features for the temperature model.

    Temperature falls towards the poles, while seasonality grows with latitude and is reversed between
    hemispheres. Coordinates are clamped to the range of ``training_points`` to avoid extrapolating
    a trend learned on one continent to the others.
    """
    x, y, _ = unit_vector(col("latitude"), col("longitude"))
    axes = [x, y, F.abs("latitude") / 90]
    bounds = training_points.agg(
        *(struct(F.min(axis), F.max(axis)) for axis in axes)
    ).first()
    x, y, equator_distance = (
        _clamp(axis, lower or 0, upper or 0)
        for axis, (lower, upper) in zip(axes, bounds)
    )
    seasonal_terms = [
        signum("latitude") * harmonic * scale
        for harmonic in _seasonal_features()
        for scale in (1, equator_distance)
    ]
    return array(
        equator_distance, equator_distance * equator_distance, x, y, *seasonal_terms
    )


def predict_place_temperature(
    places: DataFrame,
    stations: DataFrame,
    daily: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict each place's temperature on its assigned day from location and season.

    ``borrowed`` holds the assigned station's reading. ``settings.year`` is excluded from training,
    so ``predicted`` can be evaluated against ``borrowed`` without leakage.
    """
    temperatures = materialize(
        daily.filter(col("mid_temp").isNotNull()).select(*STATION_DAY_KEY, "mid_temp")
    )
    plausible_range = PLAUSIBLE_RANGES["max_temp"]
    is_holdout = year("obs_day") == settings.year
    training_points = materialize(
        temperatures.filter(~is_holdout).join(get_station_points(stations), "station")
    )
    features = _position_features(training_points)
    train_df = training_points.select(
        _clamp(col("mid_temp"), *plausible_range).alias("label"),
        features.alias("features"),
    )
    inference_df = (
        assign(places.select(PLACE_POINT), stations, settings)
        .join(
            force_shuffle_join(temperatures.filter(is_holdout)), STATION_DAY_KEY, "left"
        )
        .withColumn("features", features)
    )
    scored = _fit_and_score(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
        train_df,
        inference_df,
    )
    predicted_temp = _clamp(col("score"), *plausible_range)
    return scored.select(
        "place_id",
        "obs_day",
        col("mid_temp").alias("borrowed"),
        predicted_temp.alias("predicted"),
    )
