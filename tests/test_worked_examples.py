"""Small hand-computed test cases covering ties, nulls and duplicates, independent of the reference SQL.

Stations and places are on the equator where possible, so distances can be expressed in degrees.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from hashlib import md5

import pytest

from nearsky.plans import (
    borrowing,
    history,
    ingest,
    models,
    network,
    places,
    quality,
    steps,
)
from nearsky.sources.tables import SCHEMAS
from tests.support import add_input_files, values

MILES_PER_DEGREE = 3959 * math.pi / 180
RAW_COLUMNS = [field.split()[0] for field in SCHEMAS["observations"].split(", ")]


def approx_miles_for_degrees(degrees):
    return pytest.approx(degrees * MILES_PER_DEGREE, abs=1e-9)


def march_date(day):
    return date(2016, 3, day)


def seeded_uniform(key):
    return int(md5(f"42|{key}".encode()).hexdigest()[:8], 16) / 2**32


def drawn_day(place_id):
    return date(2016, 1, 1) + timedelta(
        int(1000 * seeded_uniform(f"date|{place_id}")) % 365
    )


def make_equator_places(*longitudes):
    return [
        (place_id, "Town", "VA", 0.0, longitude)
        for place_id, longitude in enumerate(longitudes, 1)
    ]


def make_raw_record(station, day, **readings):
    """Build a raw observation record. Each reading's keyword can be a column name or a prefix of one."""
    readings_by_column = {
        next(name for name in RAW_COLUMNS if name.startswith(prefix)): str(value)
        for prefix, value in readings.items()
    }
    return {"station": station, "obs_date": str(day), **readings_by_column}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows, assigning record IDs in input order."""

    def run_job(job, *records, **tables):
        observations = [
            {"record_id": record_id, **fields}
            for record_id, fields in enumerate(records, 1)
        ]
        return job(
            spark, add_input_files(tmp_path, observations=observations, **tables)
        )

    return run_job


def test_nearest_station_breaks_ties_by_name_and_runner_up_is_a_different_station(run):
    stations = [("B", 0, -1), ("A", 0, 1), ("A", 0, 9), ("A", 0, 10), (None, 0, 0)]
    result = run(
        steps.top1_per_place, places=make_equator_places(0, 12, None), stations=stations
    )
    assert values(result) == [
        (1, "A", approx_miles_for_degrees(1), "B", 0),
        (2, "A", approx_miles_for_degrees(2), "B", approx_miles_for_degrees(11)),
    ]


def test_pair_uses_nearest_coordinates_of_duplicate_station(run):
    result = run(
        steps.project_pairs,
        places=make_equator_places(7, 181),
        stations=[("A", 0, 1), ("A", 1, 8), ("B", None, 7)],
    )
    assert values(result) == [(1, "A", 0, 7, 1, 8)]


def test_code_lookup_returns_one_row_per_match_and_drops_unmatched_stations(run):
    codes = [("A", "AAA"), ("A", "AAA"), ("A", None), ("b", "BBB"), (None, "NUL")]
    stations = [("A", 0, 0), ("B", 0, 10)]
    result = run(
        steps.broadcast_code_lookup,
        places=make_equator_places(1, 9),
        stations=stations,
        station_codes=codes,
    )
    assert values(result) == [(1, "A", None), (1, "A", "AAA"), (1, "A", "AAA")]


def test_suggests_coordinate_repair_only_if_it_moves_distant_place_near_station(run):
    points = [(-31, 140), (140, -31), (32, 140), (-33, -140), (0, 0), (None, 140)]
    place_rows = [
        (place_id, "Town", "VA", *point) for place_id, point in enumerate(points, 1)
    ]
    result = run(
        places.suggest_point_repairs, places=place_rows, stations=[("A", -30, 140)]
    )
    assert values(
        result, "place_id", "repair", "latitude", "longitude", "distance"
    ) == [
        (2, "swap", -31, 140, approx_miles_for_degrees(1)),
        (3, "latitude_sign", -32, 140, approx_miles_for_degrees(2)),
        (4, "longitude_sign", -33, 140, approx_miles_for_degrees(3)),
    ]


def test_concatenated_key_collisions_are_case_sensitive_and_ignore_nulls(run):
    place_rows = [
        (5, "Ab", "C", 1, 1),
        (3, "A", "bC", 1, 1),
        (4, "Ab", "C", 2, 2),
        (1, "ab", "C", 1, 1),
    ]
    place_rows += [
        (6, "X", "Y", 91, 0),
        (7, "X", "Y", None, 0),
        (8, "X", None, 0, 0),
        (9, "X", None, 0, 0),
    ]
    assert values(run(places.place_key_collisions, places=place_rows)) == [
        ("AbC", 3, 2, 2, 3),
        ("XY", 2, 1, 0, 6),
    ]


def test_station_normal_is_monthly_mean_of_deduplicated_days_across_years(run):
    result = run(
        history.fill_from_station_normals,
        make_raw_record("A", march_date(1), pressure=900),
        make_raw_record("A", march_date(1), pressure=1000, min=10, max=20),
        make_raw_record("A", march_date(2), min=1),
        make_raw_record("A", date(2016, 4, 1)),
        make_raw_record("A", date(2017, 3, 1), pressure=1011),
    )
    assert values(result.drop("station")) == [
        (march_date(1), 15, 1000, 55, "observed", "observed", "default"),
        (march_date(2), 15, 1005.5, 55, "normal", "normal", "default"),
        (date(2016, 4, 1), 20, 1001, 55, "default", "default", "default"),
        (date(2017, 3, 1), 15, 1011, 55, "normal", "observed", "default"),
    ]


def test_readings_are_interpolated_independently_across_year_boundary(run):
    result = run(
        history.fill_from_adjacent_days,
        make_raw_record("A", date(2015, 12, 31), pressure=1000),
        make_raw_record("A", date(2016, 1, 2), pressure=5),
        make_raw_record("A", date(2016, 1, 2), humidity=70),
        make_raw_record("A", date(2016, 1, 4), pressure=1010),
    )
    daily_rows = [row[2:] for row in values(result)]
    assert daily_rows[:3] == [
        (False, 20, 1002.5, 70),
        (True, 20, 1005, 70),
        (False, 20, 1007.5, 70),
    ]
    assert daily_rows[3:] == [(True, 20, 1010, 70)] + [(False, 20, 1010, 70)] * 362


def test_pressure_is_imputed_from_nearest_station_using_only_observed_values(run):
    result = run(
        history.fill_pressure_from_nearest,
        *(make_raw_record(name, march_date(1)) for name in ("Gap", "Next", "Unlisted")),
        make_raw_record("West", march_date(1), pressure=990),
        make_raw_record("East", march_date(1), pressure=1020),
        make_raw_record("Gap", march_date(2)),
        stations=[("Gap", 0, 0), ("Next", 0, -1), ("West", 0, -3), ("East", 0, 3)],
    )
    assert values(result) == [
        ("Gap", march_date(1), "East", approx_miles_for_degrees(3), 1020),
        ("Gap", march_date(2), None, None, 1001),
        ("Next", march_date(1), "West", approx_miles_for_degrees(2), 990),
    ]


def test_interpolation_weights_only_three_nearest_stations_by_inverse_squared_distance(
    run,
):
    result = run(
        borrowing.interpolate_place_measures,
        *(
            make_raw_record("A", drawn_day(place_id), pressure=1000)
            for place_id in (1, 2)
        ),
        *(
            make_raw_record("B", drawn_day(place_id), pressure=1010, humidity=80)
            for place_id in (1, 2)
        ),
        make_raw_record("D", drawn_day(1), min=0, max=0),
        places=make_equator_places(0, 1, 2),
        stations=[("A", 0, 1), ("B", 0, 2), ("C", 0, 3), ("D", 0, 9)],
    )
    expected = [
        (1, 2, 20, pytest.approx(1002), 80),
        (2, 2, 20, 1000, 80),
        (3, 0, 20, 1001, 55),
    ]
    assert values(result.drop("obs_day")) == expected


def test_grid_points_use_nearest_reporting_station_and_break_ties_by_name(run):
    result = run(
        borrowing.grid_weather_map,
        make_raw_record("West", "2016-01-01", sunshine=1),
        make_raw_record("West", "2016-01-01", sunshine=12),
        make_raw_record("East", "2016-01-01", rain_today="Yes"),
        make_raw_record("Silent", "2016-01-02"),
        stations=[("West", -30, 119), ("East", -30, 121), ("Silent", -20, 140)],
    )
    counts_df = result.groupBy("station", "conditions").count()
    assert values(counts_df) == [
        ("East", "Rainy", 341 * 341),
        ("West", "Sunny", 341 * 70),
    ]


def test_week_series_uses_defaults_on_observed_days_and_nulls_on_missing_days(run):
    days = [drawn_day(1) + timedelta(offset) for offset in range(8)]
    records = [
        make_raw_record("A", days[0], humidity=10),
        make_raw_record("A", days[0]),
        make_raw_record("A", days[6], humidity=90),
    ]
    result = run(
        borrowing.place_week_series,
        *records,
        make_raw_record("A", days[7]),
        places=make_equator_places(0, None),
        stations=[("A", 0, 1)],
    )
    assert values(result.drop("place_id", "station")) == [
        (0, days[0], True, "Clear Sky", 20, 1001, 55),
        *(
            (offset, days[offset], False, None, None, None, None)
            for offset in range(1, 6)
        ),
        (6, days[6], True, "Humid", 20, 1001, 90),
    ]


def test_remote_places_breaks_ties_by_id_and_ranks_null_state_separately(run):
    place_rows = [*make_equator_places(*[5] * 11, 9, None), (20, None, None, 0.0, 1.0)]
    result = run(network.remote_places, places=place_rows, stations=[("A", 0, 0)])
    expected_va_rows = [
        ("VA", rank, place_id) for rank, place_id in enumerate([12, *range(1, 10)], 1)
    ]
    assert values(result, "state_code", "remote_rank", "place_id") == [
        (None, 1, 20),
        *expected_va_rows,
    ]


def test_neighbour_error_counts_only_days_when_both_stations_have_the_reading(run):
    result = run(
        quality.borrowing_error,
        *(
            make_raw_record("A", march_date(day), pressure=1000, humidity=50)
            for day in (1, 2, 3)
        ),
        make_raw_record("B", march_date(1), pressure=1),
        make_raw_record("B", march_date(1), pressure=1004),
        make_raw_record("B", march_date(2), pressure=998, humidity=90),
        stations=[("A", 0, 0), ("B", 0, 1), ("C", 0, 2)],
    )
    assert values(result) == [
        ("A", "B", approx_miles_for_degrees(1), 2, 1, None, 3, 40),
        ("B", "A", approx_miles_for_degrees(1), 2, 1, None, 3, 40),
        ("C", "B", approx_miles_for_degrees(1), 0, 0, None, None, None),
    ]


def test_condition_spell_ends_at_date_gap_or_corrected_label(run):
    rainy_records = [
        make_raw_record("A", march_date(day), rain_today="Yes")
        for day in (1, 2, 2, 4, 5, 6)
    ]
    result = run(
        history.condition_spells,
        *rainy_records,
        make_raw_record("A", march_date(5), sunshine=11),
        make_raw_record(None, march_date(3)),
    )
    assert values(result.drop("station")) == [
        (march_date(1), march_date(2), "Rainy", 2),
        (march_date(4), march_date(4), "Rainy", 1),
        (march_date(5), march_date(5), "Sunny", 1),
        (march_date(6), march_date(6), "Rainy", 1),
    ]


def test_rule_can_match_without_setting_label_and_thresholds_are_exclusive(run):
    result = run(
        quality.condition_rule_counts,
        *[make_raw_record(None, "never", rain_today="Yes", rainfall=21, sunshine=4)]
        * 2,
        make_raw_record(
            "A",
            march_date(1),
            rain_today="yes",
            rainfall=20,
            wind=50.9,
            humidity=86,
            sunshine=10,
        ),
        make_raw_record(
            "A", march_date(1), rain_today="No", wind=51, pressure=99, sunshine=5.1
        ),
    )
    assert values(result) == [
        (1, "Rainy", 2, 2, 1),
        (2, "Rainy", 2, 0, 1),
        (3, "Windy", 1, 1, 2),
        (4, "Windy", 1, 0, 3),
        (5, "Humid", 1, 1, 3),
        (6, "Cloudy", 2, 0, 0),
        (7, "Partial Cloudy", 1, 0, 0),
        (8, "Sunny", 0, 0, 0),
    ]


def test_monthly_climate_skips_missing_values_and_groups_by_year_and_month(run):
    result = run(
        history.station_monthly_climate,
        make_raw_record("A", march_date(1), rainfall=500),
        make_raw_record("A", march_date(1), min=10, max=20, rainfall=25),
        make_raw_record(
            "A", march_date(31), min=-99.9, rainfall=1, sunshine=11, pressure=1000
        ),
        make_raw_record("A", date(2017, 3, 5)),
    )
    assert values(result.drop("station")) == [
        (march_date(1), 2, 15, 1000, None, -99.9, 20, 26, 1, "Rainy"),
        (date(2017, 3, 1), 1, None, None, None, None, None, None, 0, "Clear Sky"),
    ]


def test_audit_assigns_first_matching_status_to_each_station(run):
    result = run(
        quality.station_list_audit,
        *(make_raw_record(name, "never") for name in ("a", "C", "D", "E", "E", None)),
        stations=[
            ("A", 91, 0),
            ("B", 0, 0),
            ("C", 0, 0),
            ("D", 0, 0),
            ("D", 0, 0),
            ("E", 0, 0),
        ],
        station_codes=[("B", "X"), ("D", "X"), ("D", None), ("E", "Y"), (None, "Y")],
    )
    assert values(result) == [
        ("A", 1, 0, 0, 0, 0, False, "no_point"),
        ("B", 1, 1, 0, 1, 1, True, "no_records"),
        ("C", 1, 0, 1, 1, 0, False, "no_code"),
        ("D", 2, 2, 1, 1, 1, True, "repeated"),
        ("E", 1, 1, 2, 1, 1, False, "ok"),
        ("a", 0, 0, 1, 0, 0, False, "unlisted"),
    ]


def test_missing_value_profile_counts_each_raw_value_in_exactly_one_category(run):
    raw_values = [" 2 ", "-1e1", "NA", "NA", "", " NA", "NaN", "1,5"]
    result = run(
        quality.missing_value_profile,
        make_raw_record(None, ""),
        *(make_raw_record(None, "", sunshine=value) for value in raw_values),
    )
    assert result.count() == 7
    assert values(result.filter("measure in ('sunshine', 'rainfall')")) == [
        (None, "rainfall", 9, 0, 0, 9, 0, None, None),
        (None, "sunshine", 9, 2, 2, 2, 3, -10, 2),
    ]


def test_plausibility_bounds_are_inclusive_and_record_can_fail_multiple_checks(run):
    result = run(
        quality.implausible_readings,
        make_raw_record(
            "A",
            march_date(1),
            min=60,
            max=60,
            humidity=100,
            pressure=850,
            sunshine="Infinity",
        ),
        make_raw_record(None, "never", min=61, max=0, rainfall=-0.1),
    )
    expected = [("min_above_max", 61), ("min_temp", 61), ("rainfall", -0.1)]
    assert values(result) == [
        (2, check, None, None, reading) for check, reading in expected
    ]


def test_infers_narrowest_column_type_that_fits_all_values(run):
    lines = [
        'whole,"real",day,marked,',
        "+1,1,2016-03-01,1,",
        f"-2,{'9' * 19},2016-03-02T10,NA",
        "",
        "3",
    ]
    csv_lines = [
        *(("a.csv", line_number, line) for line_number, line in enumerate(lines, 1)),
        ("headless.csv", 2, "1"),
    ]
    assert values(
        run(ingest.infer_column_types, csv_lines=csv_lines).drop("file_path")
    ) == [
        (1, "whole", "bigint", 3, 0),
        (2, "real", "double", 2, 0),
        (3, "day", "date", 2, 0),
        (4, "marked", "string", 2, 1),
        (5, None, "string", 0, 0),
    ]


def test_complete_report_falls_back_to_nearest_date_when_no_station_with_code_reported(
    run,
):
    day_before = drawn_day(2) - timedelta(1)
    day_after = drawn_day(2) + timedelta(1)
    result = run(
        borrowing.place_report_complete,
        make_raw_record("Far", drawn_day(1)),
        make_raw_record("Uncoded", drawn_day(2)),
        make_raw_record("Near", day_before),
        make_raw_record("Near", day_after),
        make_raw_record("Late", date(2017, 6, 1)),
        places=make_equator_places(0, 0, -50, None),
        stations=[
            ("Uncoded", 0, 0),
            ("Mute", 0, 0.5),
            ("Near", 0, 1),
            ("Near", 0, 2),
            ("Far", 0, 9),
            ("Late", 0, -50),
        ],
        station_codes=[
            ("Mute", "MUT"),
            ("Near", "NZZ"),
            ("Near", "NEA"),
            ("Far", "FAR"),
            ("Late", "LAT"),
        ],
    )
    report_rows = [
        (place_id, code, local_time[:10])
        for place_id, code, local_time in values(
            result, "place_id", "code", "local_time"
        )
    ]
    assert report_rows == [
        (1, "FAR", str(drawn_day(1))),
        (2, "NEA", str(day_before)),
        (3, "LAT", "2017-06-01"),
    ]


def test_complete_report_has_one_row_per_valid_place_in_edge_case_data(
    spark, awkward_dir
):
    place_ids = values(borrowing.place_report_complete(spark, awkward_dir), "place_id")
    assert len(place_ids) == len(set(place_ids)) == 533


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (models.temperature_variogram, ["semivariance", "pair_days"], [(2, 3)]),
        (
            models.compare_borrowing_methods,
            ["station_days", "rmse"],
            [(6, pytest.approx(2))] * 3,
        ),
    ],
)
def test_spatial_models_use_observations_outside_sampled_year(
    run, job, columns, expected
):
    station_temps = (("A", 10), ("B", 12))
    records = [
        make_raw_record(name, date(2017, 1, day), min=temp, max=temp)
        for name, temp in station_temps
        for day in (1, 2, 3)
    ]
    assert (
        values(run(job, *records, stations=[("A", 0, 0), ("B", 0, 1)]), *columns)
        == expected
    )


def test_simulation_follows_observed_transitions_and_falls_back_to_wider_sample_pool(
    run,
):
    source_days = [
        date(2016, 1, 1),
        date(2016, 1, 2),
        date(2016, 1, 3),
        date(2017, 2, 9),
    ]
    sunshine_hours = [12, 1, 12, 7]
    result = run(
        models.simulate_station_year,
        *(
            make_raw_record("A", day, sunshine=hours)
            for day, hours in zip(source_days, sunshine_hours)
        ),
    )
    simulated_rows = values(result, "sim_day", "source_day", "conditions")
    assert [day for day, _, _ in simulated_rows] == [
        date(2018, 1, 1) + timedelta(offset) for offset in range(365)
    ]
    assert (
        simulated_rows[0][1]
        == source_days[int(3 * seeded_uniform("simulate|A|2018-01-01"))]
    )
    assert [row[1] for row in simulated_rows[1:31]] == [
        source_days[1 if row[2] == "Sunny" else 2] for row in simulated_rows[:30]
    ]
    assert {row[1:] for row in simulated_rows[31:59]} == {
        (source_days[3], "Partial Cloudy")
    }
    assert all(
        source_day == source_days[int(4 * seeded_uniform(f"simulate|A|{day}"))]
        for day, source_day, _ in simulated_rows[59:]
    )
