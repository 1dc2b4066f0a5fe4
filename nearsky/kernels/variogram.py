"""Power variogram fitting and ordinary kriging from a few stations per location (Cressie, 1993)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from nearsky.kernels.sphere import EARTH_RADIUS_MILES, chord_length, unit_vectors

_EXPONENTS = np.linspace(0.1, 1.9, 37)
# Keep the nugget positive so that co-located stations do not make the kriging system singular.
_MIN_NUGGET = 1e-6


class Variogram(NamedTuple):
    """Half the expected squared difference of two readings: ``nugget + slope * miles ** exponent``.

    Distances are chord lengths in miles, which keeps the model valid on a sphere.
    """

    nugget: float
    slope: float
    exponent: float

    def at(self, unit_chord: np.ndarray) -> np.ndarray:
        return (
            self.nugget
            + self.slope * (EARTH_RADIUS_MILES * unit_chord) ** self.exponent
        )


def fit(
    miles: np.ndarray, semivariance: np.ndarray, pair_counts: np.ndarray
) -> Variogram:
    """Fit a variogram by minimising the relative error over distance bins, weighted by pair count."""
    weight = np.sqrt(pair_counts) / np.maximum(
        semivariance,
        max(np.average(semivariance, weights=pair_counts) / 10, _MIN_NUGGET),
    )
    candidates = [
        Variogram(
            max(np.average(semivariance, weights=weight**2), _MIN_NUGGET), 0.0, 1.0
        )
    ]
    for exponent in _EXPONENTS:
        power_term = Variogram(0.0, 1.0, exponent).at(chord_length(miles))
        for fit_nugget in (1, 0):
            design = np.column_stack([fit_nugget * weight, power_term * weight])
            nugget, slope = np.linalg.lstsq(design, semivariance * weight, rcond=None)[
                0
            ]
            if nugget >= 0 and slope >= 0:
                candidates.append(Variogram(max(nugget, _MIN_NUGGET), slope, exponent))
    best = min(
        candidates,
        key=lambda model: np.sum(
            (weight * (model.at(chord_length(miles)) - semivariance)) ** 2
        ),
    )
    return Variogram(*map(float, best))


def krige(
    model: Variogram, station_counts: np.ndarray, *columns: np.ndarray
) -> np.ndarray:
    """Return a two-row array with the kriging estimate and its standard deviation for each location.

    ``columns`` hold station latitude, longitude, miles and reading, with ``station_counts`` consecutive rows per location.
    """
    offsets = np.cumsum(station_counts) - station_counts
    results = np.zeros((2, len(station_counts)))
    for count in np.unique(station_counts[station_counts > 0]):
        row_indices = offsets[station_counts == count, None] + np.arange(count)
        *geometry, readings = (values[row_indices] for values in columns)
        weights, stddev = solve_kriging_weights(model, *geometry)
        results[:, station_counts == count] = (weights * readings).sum(axis=1), stddev
    return results


def solve_kriging_weights(
    model: Variogram, latitude: np.ndarray, longitude: np.ndarray, miles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the station weights and kriging standard deviation for each location, given one row of stations each."""
    n_locations, n_stations = miles.shape
    position = unit_vectors(latitude, longitude)
    system = np.ones((n_locations, n_stations + 1, n_stations + 1))
    system[:, :n_stations, :n_stations] = model.at(
        np.linalg.norm(position[:, :, None] - position[:, None], axis=-1)
    )
    system[:, np.arange(n_stations + 1), np.arange(n_stations + 1)] = 0
    rhs = np.column_stack([model.at(chord_length(miles)), np.ones(n_locations)])
    weights = np.linalg.solve(system, rhs[:, :, None])[:, :, 0]
    return weights[:, :n_stations], np.sqrt(np.maximum((weights * rhs).sum(axis=1), 0))
