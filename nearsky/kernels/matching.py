"""Adapters between Arrow batches and the k-d tree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearsky.kernels import kdtree

LAYER = "_layer"
POINT_POSITION = ("_latitude", "_longitude", LAYER)
STATION_POSITION = ("station_latitude", "station_longitude", LAYER)


def points_from_columns(*columns: pa.Array | pa.ChunkedArray) -> kdtree.Points:
    """Points from the columns of their latitude, longitude and layer. A null coordinate becomes NaN."""
    return kdtree.Points(*(column.to_numpy(zero_copy_only=False) for column in columns))


def index(stations: pa.Table, k: int) -> kdtree.Tree | None:
    """Build a k-d tree from a table of stations, or return None if the table is empty."""
    if not stations.num_rows:
        return None
    names = stations["station"].combine_chunks().dictionary_encode()
    name_ranks = pc.rank(names.dictionary).to_numpy().astype(np.int64)
    positions = points_from_columns(*stations.select(STATION_POSITION).columns)
    return kdtree.build(positions, name_ranks[names.indices.to_numpy()], k)


def find_nearest(
    tree: kdtree.Tree | None, points: kdtree.Points, k: int, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``kdtree.search``, but search duplicate points only once and skip points with a missing latitude."""
    rows = np.zeros((len(points.latitude), k), np.int64)
    miles = np.full(rows.shape, np.inf)
    valid_idx = np.flatnonzero(~np.isnan(points.latitude))
    if tree is not None and valid_idx.size:
        valid_idx = valid_idx[np.lexsort(points.take(valid_idx))]
        is_first = kdtree.is_run_start(*points.take(valid_idx))
        nearest, distances = kdtree.search(
            tree, points.take(valid_idx[is_first]), k, slack
        )
        inverse_idx = np.cumsum(is_first) - 1
        rows[valid_idx], miles[valid_idx] = nearest[inverse_idx], distances[inverse_idx]
    return rows, miles


def build_match_lists(
    stations: pa.Table, rows: np.ndarray, miles: np.ndarray
) -> pa.ListArray:
    """Convert ``find_nearest`` output to one list of structs per point, holding the distance and station columns."""
    is_match = np.isfinite(miles)
    matches = (
        stations.drop_columns(LAYER)
        .take(rows[is_match])
        .add_column(0, "distance", pa.array(miles[is_match]))
    )
    structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in matches.columns], matches.column_names
    )
    return to_list_array(structs, is_match.sum(axis=1))


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )
