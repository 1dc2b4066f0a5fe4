"""Jobs that fit models to the history. Prediction jobs use a holdout period, so their output shows their accuracy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearsky.operators import kriging, models, records, simulation
from nearsky.operators.places import PLACE_POINT, with_random_day
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources.tables import Tables
from nearsky.workspace import stage

HELD_OUT_FROM = date(2017, 1, 1)
KRIGING_STATIONS = 8
SIMULATED_YEAR = 2018


def _load_daily_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    return records.daily_history(
        Tables(spark, data_dir).history(), settings, by_station=True
    )


def _stage_temperatures(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    stations = Tables(spark, data_dir)["stations"]
    return stage(
        kriging.get_station_temperatures(
            _load_daily_history(spark, data_dir, settings), stations
        ),
        "temperatures",
    )


def fit_seasonal_temperature(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit each station's annual temperature curve, which is a better fallback than a constant."""
    return models.fit_seasonal_temperature(
        _load_daily_history(spark, data_dir, settings), origin=settings.first_day
    )


def cluster_station_climates(
    spark: SparkSession,
    data_dir: str,
    *,
    zones: int = 4,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster stations into climate zones to identify substitute stations regardless of distance."""
    return models.cluster_climate_zones(
        _load_daily_history(spark, data_dir, settings), zones, settings.seed
    )


def learn_missing_sunshine(
    spark: SparkSession, data_dir: str, *, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict sunshine from a day's other readings, so that stations without the sensor need not default to Clear Sky."""
    return models.predict_sunshine(_load_daily_history(spark, data_dir), held_out_from)


def predict_rain_tomorrow(
    spark: SparkSession, data_dir: str, *, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the probability of next-day rain, to extend plausible weather one day past a station's records."""
    return models.predict_rain(_load_daily_history(spark, data_dir), held_out_from)


def learn_place_temperature(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict temperature from position and season, so that places without a matching station record still get a value."""
    tables = Tables(spark, data_dir)
    return models.predict_place_temperature(
        tables["places"],
        tables["stations"],
        _load_daily_history(spark, data_dir),
        settings,
    )


def krige_place_temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = KRIGING_STATIONS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate each place's temperature and its uncertainty on the sampled day by kriging from the nearest stations.

    The weights and the uncertainty come from a variogram fitted to the full history.
    """
    temperatures = _stage_temperatures(spark, data_dir, settings)
    model = kriging.fit_variogram(kriging.empirical_variogram(temperatures))
    target_points = with_random_day(
        Tables(spark, data_dir)["places"].select(PLACE_POINT), settings
    )
    year_temperatures = temperatures.filter(
        col("obs_day").between(settings.first_day, settings.last_day)
    )
    return kriging.krige(target_points, year_temperatures, model, count).drop(
        "latitude", "longitude"
    )


def temperature_variogram(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the empirical variogram of same-day temperatures, showing the range over which a station is representative."""
    return kriging.empirical_variogram(_stage_temperatures(spark, data_dir, settings))


def compare_borrowing_methods(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = KRIGING_STATIONS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare nearest-station, inverse distance weighting and kriging estimates by leave-one-out cross-validation."""
    temperatures = _stage_temperatures(spark, data_dir, settings)
    model = kriging.fit_variogram(kriging.empirical_variogram(temperatures))
    return kriging.leave_one_out_errors(temperatures, model, count)


def simulate_station_year(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = SIMULATED_YEAR,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Simulate a year of daily weather for each station, preserving its seasonality and condition transition probabilities."""
    return simulation.simulate_year(
        _load_daily_history(spark, data_dir, settings), year, settings
    )
