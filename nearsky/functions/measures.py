"""Observation measures and the three report readings derived from them."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint

from nearsky.settings import Defaults

# Physically plausible (min, max) range for each measure.
PLAUSIBLE_RANGES = {
    "min_temp": (-90, 60),
    "max_temp": (-90, 60),
    "rainfall": (0, 2000),
    "sunshine": (0, 24),
    "wind_gust_speed": (0, 500),
    "humidity_9am": (0, 100),
    "pressure_9am": (850, 1100),
}
MEASURES = tuple(PLAUSIBLE_RANGES)

# Maps each report reading to its source column in a labelled record.
READINGS = {
    "temperature": "mid_temp",
    "pressure": "pressure_9am",
    "humidity": "humidity_9am",
}


def mid_temperature(lowest: Column, highest: Column) -> Column:
    """Average the daily min and max, rounding half away from zero to one decimal; null if either is null.

    The report specifies a 32-bit sum, so 10.0 and 20.3 give 15.1. Multiplying that sum by five is
    exact in 64 bits. A factor one ULP above five pushes only exact ties across the rounding
    boundary, so ``rint`` can replace the much slower ``round``.
    """
    total = (lowest.cast("float") + highest.cast("float")).cast("double")
    return rint(total * math.nextafter(5.0, math.inf)) / 10 + 0.0


def coalesce_with_default(value: Column, reading: str, defaults: Defaults) -> Column:
    """Fill nulls in ``value`` with the reading's default and alias the result as ``reading``."""
    return coalesce(value, lit(float(getattr(defaults, reading)))).alias(reading)


def readings_with_defaults(defaults: Defaults) -> list[Column]:
    """Return the temperature, pressure and humidity of a labelled record, filling nulls with defaults."""
    return [
        coalesce_with_default(col(source), reading, defaults)
        for reading, source in READINGS.items()
    ]


def is_plausible(measure: str) -> Column:
    """Return whether a measure is within its plausible range, or null if it is missing."""
    return col(measure).between(*PLAUSIBLE_RANGES[measure])
