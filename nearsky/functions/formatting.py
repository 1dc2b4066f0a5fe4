"""String formatting for report fields, independent of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    floor,
    lit,
    lpad,
    rtrim,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    when,
)

POSITION_DECIMALS = 2

# Spark formats doubles in scientific notation outside this range. The pattern has enough digits for any double.
_PLAIN_RANGE = (0.001, 9_999_999)
_PLAIN_PATTERN = "0.0" + "#" * 339
_SECONDS_PER_DAY = 86_400


def round_coordinate(degrees: Column) -> Column:
    """Round a coordinate for reporting, half away from zero, based on its shortest decimal representation."""
    return F.round(degrees, POSITION_DECIMALS)


def position_text(latitude: Column, longitude: Column) -> Column:
    """Format a pair of already rounded coordinates, e.g. ``-27.0,131.45``."""
    return concat(latitude.cast("string"), lit(","), longitude.cast("string"))


def decimal_text(value: Column) -> Column:
    """Format as the shortest plain decimal with a point: ``20.0``, ``0.0001``. Overflow gives ``Infinity``/``NaN``."""
    fixed_point = call_function("format_number", value + 0.0, lit(_PLAIN_PATTERN))
    casts_without_exponent = F.abs(value).between(*_PLAIN_RANGE) | (
        F.abs(value) >= math.inf
    )
    return when(casts_without_exponent, value.cast("string")).otherwise(fixed_point)


def number_text(value: Column) -> Column:
    """Format as the shortest plain decimal, omitting the point for whole numbers: ``1019``, ``1014.8``."""
    return rtrim(rtrim(decimal_text(value), lit("0")), lit("."))


def format_local_midnight(day: Column, zone: str) -> Column:
    """Format midnight on ``day`` with the UTC offset in effect in ``zone``: ``2016-03-09T00:00:00.000+11:00``."""
    local_seconds = unix_date(day).cast("long") * _SECONDS_PER_DAY
    offset_seconds = local_seconds - unix_seconds(
        to_utc_timestamp(timestamp_seconds(local_seconds), zone)
    )
    offset_minutes = floor(F.abs(offset_seconds) / 60)
    return concat(
        day.cast("string"),
        when(offset_seconds < 0, "T00:00:00.000-").otherwise("T00:00:00.000+"),
        _pad_two_digits(floor(offset_minutes / 60)),
        lit(":"),
        _pad_two_digits(offset_minutes % 60),
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
