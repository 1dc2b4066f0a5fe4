"""Column expressions for geographic coordinates and great-circle distances."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from nearsky.kernels.sphere import EARTH_RADIUS_MILES


@cache
def valid_point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Return whether both coordinates are in range. Null and NaN inputs give false, never null."""
    return coalesce(
        col(latitude).between(-90, 90) & col(longitude).between(-180, 180), lit(False)
    )


def canonical_longitude(latitude: Column, longitude: Column) -> Column:
    """Normalise longitude so each position has one representation: 0 at the poles, and 180 instead of -180."""
    return (
        when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )


def _cos_latitude(latitude: Column) -> Column:
    """Compute cos(latitude) as the sine of the colatitude, so it is exactly 0 at the poles."""
    return sin(radians(90 - F.abs(latitude)))


def haversine(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the haversine of the central angle: exactly 0 for identical points and 1 for antipodal points."""
    delta_lon = F.abs(longitude - other_longitude)
    sin_half_dlat = sin(radians(latitude - other_latitude) / 2)
    sin_half_dlon = sin(radians(least(delta_lon, 360 - delta_lon)) / 2)
    return F.pow(sin_half_dlat, 2) + _cos_latitude(latitude) * _cos_latitude(
        other_latitude
    ) * F.pow(sin_half_dlon, 2)


def arc_length(haversine: Column, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Convert a haversine to a distance. Values just above 1 due to rounding error are clamped to 1."""
    return (
        2 * radius * asin(sqrt(when(haversine.between(1, 2), 1.0).otherwise(haversine)))
    )


def great_circle(
    latitude: Column,
    longitude: Column,
    other_latitude: Column,
    other_longitude: Column,
    radius: float = EARTH_RADIUS_MILES,
) -> Column:
    """Return the great-circle distance between two points, in miles by default, or null if any coordinate is null."""
    return arc_length(
        haversine(latitude, longitude, other_latitude, other_longitude), radius
    )


def truncate_miles(distance: Column) -> Column:
    """Truncate a distance to whole miles."""
    return floor(distance).cast("int")


def unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    """Return the x, y and z coordinates of a point on the unit sphere."""
    cos_lat = _cos_latitude(latitude)
    lon_radians = radians(longitude)
    return [
        cos_lat * cos(lon_radians),
        cos_lat * sin(lon_radians),
        sin(radians(latitude)),
    ]
