"""Spherical geometry on arrays of coordinates in degrees."""

from __future__ import annotations

import numpy as np

EARTH_RADIUS_MILES = 3959.0


def cos_latitude(latitude: np.ndarray) -> np.ndarray:
    """Compute cos(latitude) as the sine of the colatitude, so it is exactly 0 at the poles."""
    return np.sin(np.radians(90 - np.abs(latitude)))


def unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Convert coordinates to unit vectors, with x, y and z along a new last axis."""
    cos_lat = cos_latitude(latitude)
    lon_radians = np.radians(longitude)
    return np.stack(
        [
            cos_lat * np.cos(lon_radians),
            cos_lat * np.sin(lon_radians),
            np.sin(np.radians(latitude)),
        ],
        axis=-1,
    )


def vectors_to_lat_lon(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert vectors of any magnitude to latitudes and longitudes."""
    x, y, z = np.moveaxis(vectors, -1, 0)
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))


def haversine_miles(
    delta_lat: np.ndarray, delta_lon: np.ndarray, cos_product: np.ndarray
) -> np.ndarray:
    """Compute great-circle miles from coordinate differences in degrees and the product of the latitude cosines.

    Using differences gives mirrored points identical distances, which preserves exact ties.
    """
    abs_delta_lon = np.abs(delta_lon)
    sin_half_dlat = np.sin(np.radians(np.abs(delta_lat)) / 2)
    sin_half_dlon = np.sin(
        np.radians(np.minimum(abs_delta_lon, 360 - abs_delta_lon)) / 2
    )
    return (
        2
        * EARTH_RADIUS_MILES
        * np.arcsin(
            np.sqrt(np.minimum(sin_half_dlat**2 + cos_product * sin_half_dlon**2, 1))
        )
    )


def chord_length(miles: np.ndarray) -> np.ndarray:
    """Convert great-circle miles to chord length on the unit sphere, capped at 2 beyond the antipode."""
    return 2 * np.sin(np.minimum(miles / EARTH_RADIUS_MILES, np.pi) / 2)
