"""Tests for approximations and models: error bounds against exact results, and accuracy on held-out data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from nearsky.kernels import variogram
from nearsky.kernels.sphere import chord_length, unit_vectors
from nearsky.operators import kriging
from nearsky.plans import history, models, quality
from tests.support import (
    add_input_files,
    make_dataframe,
    get_fixture_dir,
    great_circle_miles,
    run_sql,
    values,
)

NEW_YEAR = date(2017, 1, 1)
STATION_DAY_KEY = ["station", "obs_day"]


@pytest.fixture(params=["given", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_fixture_dir("sf0.01")


def table(df):
    return df.toArrow().to_pandas()


def load_daily_history(data_dir):
    return run_sql(data_dir, "daily_history").to_pandas()


def keys(pdf):
    return sorted(zip(pdf.station, pdf.obs_day))


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    readings = (
        run_sql(data_dir, "measure_values")
        .to_pandas()
        .dropna(subset=["obs_day", "reading"])
    )
    groups = dict(
        iter(
            readings.groupby(
                ["measure", pd.to_datetime(readings.obs_day).dt.month]
            ).reading
        )
    )
    estimates = history.approx_measure_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == [
        (*group, pct) for group in groups for pct in (1, 25, 50, 75, 99)
    ]
    for measure, month_no, pct, value_count, estimate in estimates:
        group = groups[measure, month_no]
        assert value_count == len(group)
        assert (group == estimate).any()
        assert (group < estimate).mean() <= pct / 100 + 0.001
        assert (group <= estimate).mean() >= pct / 100 - 0.001


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in zip(*run_sql(data_dir, "exact_report_variety").to_pydict().values())
    }
    approx = {
        row[:2]: row[2:]
        for row in quality.approx_report_variety(spark, data_dir).collect()
    }
    assert approx.keys() == exact.keys()
    for group, (line_count, *estimates) in approx.items():
        assert line_count == exact[group][0]
        assert estimates == pytest.approx(exact[group][1:], rel=0.05, abs=2)


def test_seasonal_fit_matches_least_squares_solution(spark, data_dir):
    expected = {}
    for station, days in (
        load_daily_history(data_dir).dropna(subset="mid_temp").groupby("station")
    ):
        if len(days) >= 180:
            angle = (
                2
                * np.pi
                * np.array([(day - date(2016, 1, 1)).days for day in days.obs_day])
                / 365.25
            )
            design_matrix = np.column_stack(
                [np.ones(len(days)), np.cos(angle), np.sin(angle)]
            )
            coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
                design_matrix, days.mid_temp
            )
            expected[station] = pytest.approx(
                (len(days), *coefficients, np.sqrt(residual_sum_squares / len(days))),
                abs=1e-9,
            )
    assert expected
    assert {
        row.station: row[1:]
        for row in models.fit_seasonal_temperature(spark, data_dir).collect()
    } == expected


def test_climate_clusters_converge_with_low_inertia(spark, data_dir):
    zones = (
        table(models.cluster_station_climates(spark, data_dir))
        .set_index("station")
        .sort_index()
    )
    days = load_daily_history(data_dir).dropna(subset=["mid_temp", "humidity_9am"])
    by_station = days.assign(rainy=days.conditions == "Rainy").groupby("station")
    temperature = by_station.mid_temp
    features = [
        temperature.mean(),
        temperature.std(ddof=0),
        by_station.humidity_9am.mean(),
        by_station.rainy.mean(),
    ]
    profiles = pd.concat(features, axis=1)[by_station.size() >= 180].to_numpy()
    np.testing.assert_allclose(zones.drop(columns="zone_no"), profiles)

    assert set(zones.zone_no) == {1, 2, 3, 4}
    scaled = (profiles - profiles.mean(axis=0)) / profiles.std(axis=0)
    centroids = np.array(
        [scaled[zones.zone_no == zone].mean(axis=0) for zone in (1, 2, 3, 4)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    inertia = squared_distances[np.arange(len(zones)), zones.zone_no - 1].sum()
    assert inertia <= 0.7 * (scaled**2).sum()
    assert squared_distances.min(axis=1).sum() >= 0.99 * inertia


def test_stations_with_identical_climates_share_a_cluster(spark, tmp_path):
    days = [str(date(2016, 1, 1) + timedelta(days=offset)) for offset in range(200)]
    rows = [
        (day, station, "10.1", "20.3", None, None, None, "61.7")
        for station in "ABCDE"
        for day in days
    ]
    data_dir = add_input_files(
        tmp_path, observations=[(record_id, *row) for record_id, row in enumerate(rows)]
    )
    assert (
        values(models.cluster_station_climates(spark, data_dir), "zone_no") == [1] * 5
    )


def test_sunshine_is_predicted_for_all_missing_or_held_out_readings(spark, awkward_dir):
    predictions = table(models.learn_missing_sunshine(spark, awkward_dir))
    days = load_daily_history(awkward_dir)
    assert keys(predictions) == keys(
        days[days.sunshine.isna() | (days.obs_day >= NEW_YEAR)]
    )
    assert predictions.predicted.between(0, 24).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sunshine_model_beats_mean_baseline_on_held_out_days(spark, scale):
    predictions = table(models.learn_missing_sunshine(spark, get_fixture_dir(scale)))
    days = load_daily_history(get_fixture_dir(scale))
    train_mean = days.sunshine[
        days.sunshine.between(0, 24) & (days.obs_day < NEW_YEAR)
    ].mean()
    labelled = predictions[predictions.sunshine.between(0, 24)]
    assert (labelled.predicted - labelled.sunshine).abs().mean() <= 0.7 * (
        train_mean - labelled.sunshine
    ).abs().mean()


def with_next_day_rain(days):
    rain_flags = dict(zip(zip(days.station, days.obs_day), days.rain_today))
    next_day_flags = (
        rain_flags.get((station, day + timedelta(days=1)))
        for station, day in zip(days.station, days.obs_day)
    )
    return days.assign(
        rained=[{"Yes": True, "No": False}.get(flag) for flag in next_day_flags]
    )


def test_rain_labels_come_from_next_calendar_day(spark, awkward_dir):
    predictions_df = models.predict_rain_tomorrow(spark, awkward_dir)
    days = with_next_day_rain(load_daily_history(awkward_dir))
    held_out = days[days.obs_day >= NEW_YEAR]
    assert values(predictions_df, *STATION_DAY_KEY, "rained") == sorted(
        zip(held_out.station, held_out.obs_day, held_out.rained)
    )
    assert table(predictions_df).rain_chance.between(0, 1).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_rain_model_meets_auc_and_brier_score_targets_on_held_out_days(spark, scale):
    days = with_next_day_rain(load_daily_history(get_fixture_dir(scale))).dropna(
        subset="rained"
    )
    base_rate = days.rained[days.obs_day < date(2016, 12, 31)].mean()
    predictions = table(
        models.predict_rain_tomorrow(spark, get_fixture_dir(scale))
    ).dropna(subset="rained")
    rained = predictions.rained.astype(bool)
    roc_auc = (
        predictions.rain_chance.rank()[rained].mean() - (rained.sum() + 1) / 2
    ) / (~rained).sum()
    assert roc_auc >= 0.7
    assert ((predictions.rain_chance - rained) ** 2).mean() < (
        (base_rate - rained) ** 2
    ).mean()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_place_temperature_model_beats_mean_baseline_in_held_out_year(spark, scale):
    data_dir = get_fixture_dir(scale)
    predictions = table(models.learn_place_temperature(spark, data_dir)).sort_values(
        "place_id"
    )
    days = load_daily_history(data_dir)
    assigned = (
        run_sql(data_dir, "assigned_places")
        .to_pandas()
        .merge(days, "left", STATION_DAY_KEY)
        .sort_values("place_id")
    )
    np.testing.assert_array_equal(
        predictions[["place_id", "borrowed"]], assigned[["place_id", "mid_temp"]]
    )
    assert np.isfinite(predictions.predicted).all()

    has_usable_station = days.station.isin(
        run_sql(data_dir, "usable_stations")["station"].to_pylist()
    )
    train_mean = days.mid_temp[
        has_usable_station & (pd.to_datetime(days.obs_day).dt.year != 2016)
    ].mean()
    assert (predictions.predicted - predictions.borrowed).abs().mean() <= 0.8 * (
        train_mean - predictions.borrowed
    ).abs().mean()


def test_held_out_readings_do_not_leak_into_training(spark, tmp_path):
    observations = [
        {"obs_date": "2015-06-01", "min_temp": "10", "max_temp": "20", "sunshine": "3"},
        {"obs_date": "2015-06-02", "rain_today": "No"},
        {"obs_date": "2016-12-31", "min_temp": "40", "max_temp": "50"},
        {"obs_date": "2017-01-01", "sunshine": "13", "rain_today": "Yes"},
        {"obs_date": "2017-01-02", "sunshine": "12", "rain_today": "Yes"},
    ]
    data_dir = add_input_files(
        tmp_path,
        places=[(1, "Town", "VA", -20, 130)],
        stations=[("Alder", -30, 140)],
        observations=[
            {"record_id": record_id, "station": "Alder", **row}
            for record_id, row in enumerate(observations)
        ],
    )
    assert set(values(models.learn_missing_sunshine(spark, data_dir), "predicted")) == {
        3
    }
    assert values(models.predict_rain_tomorrow(spark, data_dir), "rain_chance") == [
        0,
        0,
    ]
    assert values(models.learn_place_temperature(spark, data_dir), "predicted") == [15]


def test_variogram_fit_recovers_known_parameters():
    true_model = variogram.Variogram(nugget=0.5, slope=0.02, exponent=1.2)
    miles = 2.0 ** np.arange(12)
    assert variogram.fit(
        miles, true_model.at(chord_length(miles)), np.full(12, 100)
    ) == pytest.approx(true_model)


def test_kriging_is_accurate_and_calibrated_on_held_out_stations(spark):
    rng = np.random.default_rng(5)
    latitude = rng.uniform(-40, -20, 300)
    longitude = rng.uniform(120, 150, 300)
    position = unit_vectors(latitude, longitude)
    covariance = 30 * np.exp(
        -np.linalg.norm(position[:, None] - position, axis=2) / 0.4
    ) + 0.2 * np.eye(300)
    fields = 20 + rng.multivariate_normal(np.zeros(300), covariance, size=40)
    rows = [
        (
            f"S{index:03}",
            date(2016, 1, 1) + timedelta(days=offset),
            reading,
            latitude[index],
            longitude[index],
        )
        for offset, field in enumerate(fields)
        for index, reading in enumerate(field)
    ]
    readings_df = make_dataframe(
        spark,
        "station string, obs_day date, mid_temp double, latitude double, longitude double",
        rows,
    )
    train_df = readings_df.where("station < 'S200'")
    held_out_df = (
        readings_df.where("station >= 'S200'")
        .drop("station")
        .withColumnRenamed("mid_temp", "observed")
    )

    model = kriging.fit_variogram(kriging.empirical_variogram(train_df))
    kriged, nearest = (
        table(kriging.krige(held_out_df, train_df, model, neighbour_count))
        for neighbour_count in (8, 1)
    )
    error = kriged.temperature - kriged.observed
    assert len(kriged) == 4_000
    assert error.std() < 0.9 * (nearest.temperature - nearest.observed).std()
    assert 0.85 < (error / kriged.uncertainty).std() < 1.15
    assert kriged.uncertainty.corr(kriged.nearest_distance) > 0.8


def test_kriging_covers_all_valid_places_with_station_readings(spark, data_dir):
    estimates = table(models.krige_place_temperature(spark, data_dir))
    assert sorted(estimates.place_id) == sorted(
        run_sql(data_dir, "nearest_station_join")["place_id"].to_pylist()
    )
    interpolated = estimates[estimates.stations_used > 0]
    assert len(interpolated) > 0.9 * len(estimates)
    assert np.isfinite(interpolated.temperature).all()
    assert (interpolated.uncertainty > 0).all()
    assert estimates.temperature[estimates.stations_used == 0].isna().all()


def test_semivariance_grows_with_distance_and_kriging_beats_nearest_neighbour(spark):
    distance_bins = table(
        models.temperature_variogram(spark, get_fixture_dir("sf0.01"))
    )
    near = distance_bins[distance_bins.mean_distance < 50]
    far = distance_bins[distance_bins.mean_distance > 500]
    assert far.semivariance.mean() > 2 * near.semivariance.mean()
    scores = table(
        models.compare_borrowing_methods(spark, get_fixture_dir("sf0.01"))
    ).set_index("method")
    assert scores.rmse["kriging"] < scores.rmse["nearest"]


def test_leave_one_out_errors_exclude_target_station(spark):
    rows = [
        ("A", NEW_YEAR, 10, 0, 0),
        ("B", NEW_YEAR, 12, 0, 1),
        ("C", NEW_YEAR, 20, 0, 3),
    ]
    readings_df = make_dataframe(
        spark,
        "station string, obs_day date, mid_temp double, latitude double, longitude double",
        rows,
    )
    scores = dict(
        values(
            kriging.leave_one_out_errors(readings_df, None, count=2),
            "method",
            "mean_absolute_error",
        )
    )
    idw_estimates = [
        (12 + 20 / 9) / (1 + 1 / 9),
        (10 + 20 / 4) / (1 + 1 / 4),
        (10 / 9 + 12 / 4) / (1 / 9 + 1 / 4),
    ]
    idw_error = np.abs(np.subtract(idw_estimates, [10, 12, 20])).mean()
    expected = {
        "nearest": (2 + 2 + 8) / 3,
        "inverse_distance": idw_error,
        "kriging": (6 + 3 + 9) / 3,
    }
    assert scores == pytest.approx(expected)


@pytest.mark.parametrize("sparse_days", [0, 3])
def test_precomputed_neighbour_scores_match_per_day_search(
    spark, monkeypatch, sparse_days
):
    rng = np.random.default_rng(0)
    model = variogram.Variogram(0.5, 0.02, 1.2)
    neighbour_count = 3
    points = rng.uniform(-5, 5, (40, 2))
    stations_by_day = [
        rng.permutation(40)[:size] for size in [34] * 5 + [1, 2, 6][:sparse_days]
    ]
    rows, errors = [], []
    for offset, station_ids in enumerate(stations_by_day):
        day = date(2010 + offset, 1, 1)
        readings = rng.normal(20, 4, 40)
        for target in station_ids:
            rows.append((f"S{target}", day, readings[target], *points[target]))
            ranked = sorted(
                (great_circle_miles(points[target], points[other]), other)
                for other in station_ids
                if other != target
            )
            if ranked:
                miles, neighbours = map(np.array, zip(*ranked[:neighbour_count]))
                kriged = variogram.krige(
                    model,
                    np.array([len(neighbours)]),
                    *points[neighbours].T,
                    miles,
                    readings[neighbours],
                )
                estimates = [
                    readings[neighbours[0]],
                    np.average(readings[neighbours], weights=miles**-2),
                    kriged[0, 0],
                ]
                errors.append(np.subtract(estimates, readings[target]))

    grouping_keys = []
    original_search = kriging.StationSearch

    def search_spy(stations, count, within=None):
        grouping_keys.append(within)
        return original_search(stations, count, within)

    monkeypatch.setattr(kriging, "StationSearch", search_spy)
    readings_df = make_dataframe(
        spark,
        "station string, obs_day date, mid_temp double, latitude double, longitude double",
        rows,
    )
    scores = table(
        kriging.leave_one_out_errors(readings_df, model, neighbour_count)
    ).set_index("method")
    scores = scores.loc[["nearest", "inverse_distance", "kriging"]]
    assert scores.station_days.tolist() == [len(errors)] * 3
    np.testing.assert_allclose(
        scores.mean_absolute_error, np.abs(errors).mean(axis=0), rtol=1e-9
    )
    np.testing.assert_allclose(
        scores.rmse, np.sqrt(np.square(errors).mean(axis=0)), rtol=1e-9
    )
    assert ("obs_day" in grouping_keys) == bool(sparse_days)
