"""Boundary-value tests for column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql.functions import col

from nearsky import Defaults, Settings, Thresholds
from nearsky.functions import draws, formatting, geo, measures, parsing
from nearsky.operators import records
from tests.support import make_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a helper that maps each case (a scalar or a tuple of same-typed values) to an expression's result."""

    def evaluate_cases(expression, data_type, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        input_df = make_dataframe(
            spark,
            ", ".join(f"c{index} {data_type}" for index in range(len(rows[0]))),
            rows,
        )
        return dict(
            zip(
                cases,
                (
                    row[0]
                    for row in input_df.select(
                        expression(*map(col, input_df.columns))
                    ).collect()
                ),
            )
        )

    return evaluate_cases


def test_parse_number_accepts_only_finite_decimal_strings(evaluate):
    valid = {
        "12": 12,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "3.": 3,
        "1e3": 1000,
        "2E-2": 0.02,
        "007": 7,
    }
    invalid = [
        None,
        "",
        " ",
        "NA",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "-1e999",
        "3,5",
        "1.2.3",
        "5d",
        "5f",
        "0x1p3",
    ]
    invalid += ["\t7", "7\n", "1 2", "--1", "e5", "1e", ".", "\N{FULLWIDTH DIGIT ONE}"]
    assert evaluate(parsing.parse_number, "string", [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parse_day_requires_valid_date_in_first_ten_characters(evaluate):
    valid = {
        f"2016-02-29{suffix}": date(2016, 2, 29)
        for suffix in ("", " 23:59:59", "T00:00:00-12:00", "9")
    }
    invalid = [
        None,
        "",
        "2015-02-29",
        "2016-13-01",
        "2016-2-9",
        "2016-2-9 1",
        "2016-02",
        " 2016-02-09",
        "09/02/2016",
    ]
    assert evaluate(parsing.parse_day, "string", [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_first_matching_rule_determines_label(spark):
    cases = [
        ({"rain_today": "Yes", "wind_gust_speed": "80", "sunshine": "12"}, 1, "Rainy"),
        ({"rain_today": "yes"}, None, "Clear Sky"),
        ({"rainfall": "20"}, None, "Clear Sky"),
        ({"rainfall": "20.1", "rain_today": "No"}, 2, "Rainy"),
        ({"wind_gust_speed": "50.9"}, None, "Clear Sky"),
        ({"wind_gust_speed": "51", "humidity_9am": "99"}, 3, "Windy"),
        ({"wind_gust_speed": "1e300"}, 3, "Windy"),
        ({"pressure_9am": "99.9"}, 4, "Windy"),
        ({"pressure_9am": "100"}, None, "Clear Sky"),
        ({"humidity_9am": "85"}, None, "Clear Sky"),
        ({"humidity_9am": "86", "sunshine": "1"}, 5, "Humid"),
        ({"sunshine": "4.9"}, 6, "Cloudy"),
        ({"sunshine": "5"}, None, "Clear Sky"),
        ({"sunshine": "5.1"}, 7, "Partial Cloudy"),
        ({"sunshine": "9.9"}, 7, "Partial Cloudy"),
        ({"sunshine": "10"}, None, "Clear Sky"),
        ({"sunshine": "10.1"}, 8, "Sunny"),
        ({}, None, "Clear Sky"),
    ]
    labelled_df = records.label(
        records.cast_measures(
            make_dataframe(spark, "observations", [case[0] for case in cases])
        )
    )
    assert labelled_df.select("rule_no", "conditions").collect() == [
        case[1:] for case in cases
    ]


def test_thresholds_and_defaults_are_configurable(spark):
    settings = Settings(
        thresholds=Thresholds(pressure=1000),
        defaults=Defaults(temperature=15, humidity=60),
    )
    labelled_df = records.label(
        records.cast_measures(
            make_dataframe(spark, "observations", [{"pressure_9am": "995"}])
        ),
        settings,
    )
    assert labelled_df.select(records.weather_columns(settings)).collect() == [
        ("Windy", 15, 995, 60)
    ]


def test_mid_temperature_rounds_exact_half_of_float32_sum(evaluate):
    def compute_expected(low, high):
        midpoint = Decimal(float(np.float32(low) + np.float32(high))) / 2
        return float(midpoint.quantize(Decimal("0.1"), ROUND_HALF_UP))

    grid = [
        (low / 10, high / 10)
        for low in range(-150, 350, 3)
        for high in range(-100, 500, 7)
    ]
    examples = [(10.0, 20.3), (10.0, 20.9), (-0.04, 0.0), (None, 25.0)]
    actual = evaluate(measures.mid_temperature, "double", grid + examples)
    assert all(actual[pair] == compute_expected(*pair) for pair in grid)
    assert (actual[10.0, 20.3], actual[10.0, 20.9], actual[None, 25.0]) == (
        15.1,
        15.4,
        None,
    )
    assert repr(actual[-0.04, 0.0]) == "0.0"


def test_great_circle_handles_antimeridian_and_poles(evaluate):
    expected_miles = {
        (0, 0, 0, 1): 69,
        (0, 179.5, 0, -179.5): 69,
        (0, 0, 0, 180): 12437,
        (12.3, 45.6, -12.3, -134.4): 12437,
    }
    expected_miles |= {(None, 0, 0, 0): None, (0, 0, 0, None): None}
    assert (
        evaluate(
            lambda *coords: geo.truncate_miles(geo.great_circle(*coords)),
            "double",
            expected_miles,
        )
        == expected_miles
    )
    coincident_points = [
        (-33.3, 151.1, -33.3, 151.1),
        (10, 180, 10, -180),
        (-90, 5, -90, 120),
    ]
    assert evaluate(geo.great_circle, "double", coincident_points) == dict.fromkeys(
        coincident_points, 0
    )


def test_valid_point_never_returns_null(spark):
    rows = [(90, -180), (90.1, 0), (0, 180.1), (None, 0), (0, math.nan), (-math.inf, 0)]
    results = (
        make_dataframe(spark, "latitude double, longitude double", rows)
        .select(geo.valid_point())
        .collect()
    )
    assert [row[0] for row in results] == [True, False, False, False, False, False]


def test_positions_are_rounded_half_away_from_zero_and_not_padded(evaluate):
    expected = {
        (-30.0004, 140.0996): "-30.0,140.1",
        (-27.005, 131.445): "-27.01,131.45",
        (-0.004, 1.005): "0.0,1.01",
    }

    def format_position(*point):
        return formatting.position_text(*map(formatting.round_coordinate, point))

    assert evaluate(format_position, "double", expected) == expected


def test_numbers_are_formatted_as_shortest_plain_decimal(evaluate):
    expected = {
        1010.0: "1010",
        1014.8: "1014.8",
        -0.0: "0",
        -0.5: "-0.5",
        1.25e-5: "0.0000125",
        1e7: "10000000",
    }
    expected |= {-123456789.125: "-123456789.125", 1e21: "1" + "0" * 21}
    assert evaluate(formatting.number_text, "double", expected) == expected
    expected_decimals = {20.0: "20.0", 0.0: "0.0", 1e8: "100000000.0"}
    assert (
        evaluate(formatting.decimal_text, "double", expected_decimals)
        == expected_decimals
    )


@pytest.mark.parametrize(
    "zone", ["Australia/Sydney", "Australia/Adelaide", "America/St_Johns", "UTC"]
)
def test_local_midnight_uses_dst_aware_utc_offset(evaluate, zone):
    days = [date(2016, 1, 1) + timedelta(days=offset) for offset in range(366)]
    expected = {
        day: datetime.combine(day, time(), ZoneInfo(zone)).isoformat(
            timespec="milliseconds"
        )
        for day in days
    }
    assert (
        evaluate(lambda day: formatting.format_local_midnight(day, zone), "date", days)
        == expected
    )


def test_classic_day_wraps_around_and_uniform_day_reaches_year_end(evaluate):
    expected_classic = {
        0.0: date(2016, 1, 1),
        0.3645: date(2016, 12, 30),
        0.3655: date(2016, 1, 1),
        0.9999: date(2016, 9, 26),
    }
    assert (
        evaluate(
            lambda draw: draws.classic_day(draw, Settings()), "double", expected_classic
        )
        == expected_classic
    )
    expected_uniform = {0.0: date(2015, 1, 1), 0.9999: date(2015, 12, 31)}
    assert (
        evaluate(
            lambda draw: draws.uniform_day(draw, Settings(year=2015)),
            "double",
            expected_uniform,
        )
        == expected_uniform
    )
