"""Leave-one-out cross-validation for one tile, estimating each station's daily readings from its neighbours."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearsky.kernels import variogram
from nearsky.kernels.variogram import Variogram

METHODS = ("nearest", "inverse_distance", "kriging")
# Gives a station at zero distance a dominant but finite weight.
MIN_SQUARED_MILES = 1e-12

_RESULT_SCHEMA = pa.schema(
    {
        "station_days": pa.int64(),
        "absolute": pa.list_(pa.float64()),
        "squared": pa.list_(pa.float64()),
        "open_days": pa.list_(pa.int32()),
        "open_readings": pa.list_(pa.float64()),
    }
)


def compute_tile_errors(series: pa.Table, model: Variogram, k: int) -> pa.Table:
    """Return error sums, in ``METHODS`` order, and unresolved days for each station that has ``neighbours``.

    ``series`` has one row per station. A day is unresolved, and returned in ``open_days``, if fewer than
    ``k`` neighbours have a reading and the neighbour list is not ``complete``.
    """
    days, values, neighbours = (
        series[name].combine_chunks() for name in ("days", "readings", "neighbours")
    )
    unique_days, day_idx = np.unique(days.flatten().to_numpy(), return_inverse=True)
    readings = np.full((len(series), len(unique_days)), np.nan)
    readings[days.value_parent_indices().to_numpy(), day_idx] = (
        values.flatten().to_numpy(zero_copy_only=False)
    )

    flat_neighbours = neighbours.flatten()
    offsets = np.r_[0, np.cumsum(neighbours.value_lengths().fill_null(0).to_numpy())]
    neighbour_rows = (
        pc.index_in(
            flat_neighbours.field("station"), series["station"].combine_chunks()
        )
        .fill_null(-1)
        .to_numpy()
    )
    sites = np.stack(
        [
            flat_neighbours.field(name).to_numpy()
            for name in ("station_latitude", "station_longitude", "distance")
        ]
    )
    target_rows = np.flatnonzero(neighbours.is_valid().to_numpy(zero_copy_only=False))
    results = []
    for row in target_rows:
        neighbour_idx = offsets[row] + np.flatnonzero(
            neighbour_rows[offsets[row] : offsets[row + 1]] >= 0
        )
        observed_idx = np.flatnonzero(~np.isnan(readings[row]))
        observed = readings[row, observed_idx]
        neighbour_readings = readings[neighbour_rows[neighbour_idx]].T[observed_idx]
        reading_counts = (~np.isnan(neighbour_readings)).sum(axis=1)
        is_complete = series["complete"][row].as_py()
        can_estimate = reading_counts >= (1 if is_complete else k)
        is_unresolved = reading_counts < (0 if is_complete else k)
        errors = (
            _estimate_by_method(
                neighbour_readings[can_estimate], sites[:, neighbour_idx], model, k
            )
            - observed[can_estimate]
        )
        sums = (
            int(can_estimate.sum()),
            np.abs(errors).sum(axis=1),
            (errors * errors).sum(axis=1),
        )
        results.append(
            dict(
                zip(
                    _RESULT_SCHEMA.names,
                    [
                        *sums,
                        unique_days[observed_idx[is_unresolved]],
                        observed[is_unresolved],
                    ],
                )
            )
        )
    points = series.select(["station", "latitude", "longitude"]).take(target_rows)
    columns = [*points.columns, *pa.Table.from_pylist(results, _RESULT_SCHEMA).columns]
    return pa.table(columns, [*points.column_names, *_RESULT_SCHEMA.names])


def _estimate_by_method(
    neighbour_readings: np.ndarray, sites: np.ndarray, model: Variogram, k: int
) -> np.ndarray:
    """Return one row of estimates per method, using the first ``k`` available neighbour readings for each day.

    Weights depend only on which stations are used, so they are solved once per distinct set of stations.
    """
    estimates = np.zeros((len(METHODS), len(neighbour_readings)))
    selected = ~np.isnan(neighbour_readings)
    selected &= selected.cumsum(axis=1, dtype=np.int32) <= k
    selected_counts = selected.sum(axis=1)
    for size in np.unique(selected_counts):
        day_idx = np.flatnonzero(selected_counts == size)
        bitmasks = np.ascontiguousarray(np.packbits(selected[day_idx], axis=1))
        _, first_idx, inverse_idx = np.unique(
            bitmasks.view(f"S{bitmasks.shape[1]}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        neighbour_idx = np.nonzero(selected[day_idx[first_idx]])[1].reshape(-1, size)
        latitude, longitude, miles = sites[:, neighbour_idx]
        kriging_weights, _ = variogram.solve_kriging_weights(
            model, latitude, longitude, miles
        )
        idw_weights = 1 / (miles * miles + MIN_SQUARED_MILES)
        idw_weights /= idw_weights.sum(axis=1, keepdims=True)
        values = neighbour_readings[day_idx[:, None], neighbour_idx[inverse_idx]]
        estimates[:, day_idx] = values[:, 0], *(
            np.einsum("ds,ds->d", values, weights[inverse_idx])
            for weights in (idw_weights, kriging_weights)
        )
    return estimates
