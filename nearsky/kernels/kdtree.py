"""A k-d tree over one task's stations, with vectorised nearest-neighbour search for batches of points.

Nodes use binary heap indexing: the root is 1 and node ``n`` has children ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from nearsky.kernels.sphere import (
    chord_length,
    cos_latitude,
    haversine_miles,
    unit_vectors,
)

_LEAF_SIZE = 8
# Each layer gets its own sphere, offset far enough along the x axis that searches never cross layers.
_LAYER_SPACING = 8.0
# Pruning tolerance (about two inches), so rounding error never causes a bounding box to be skipped.
_MARGIN = 1e-8


class Points(NamedTuple):
    """Positions on the sphere. Points only match stations in the same layer, such as the same day."""

    latitude: np.ndarray
    longitude: np.ndarray
    layer: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Points:
        return Points(*(values[indices] for values in self))

    def in_space(self) -> np.ndarray:
        positions = unit_vectors(self.latitude, self.longitude)
        positions[:, 0] += _LAYER_SPACING * self.layer
        return positions


class Tree(NamedTuple):
    """An array-backed k-d tree, with stations stored in tie-breaking order."""

    source_row: np.ndarray
    name: np.ndarray
    # One row each for latitude, longitude, cos(latitude) and layer.
    coordinates: np.ndarray
    # One column of station indices per leaf.
    members: np.ndarray
    # Per node: the bounding box's min and max corners, and the name id shared by all its stations (or -1).
    boxes: np.ndarray
    sole_name: np.ndarray


def split(positions: np.ndarray, leaves: int) -> np.ndarray:
    """Bisect points along their widest axis until there are ``leaves`` equal-length rows of point indices."""
    members = np.resize(
        np.arange(len(positions)), (1, leaves * -(-len(positions) // leaves))
    )
    while len(members) < leaves:
        half = members.shape[1] // 2
        # A small sample of each node's points is enough to estimate its widest axis.
        samples = positions.take(members[:, :: max(1, half // 8)].T, axis=0)
        values = positions.take(
            3 * members + np.ptp(samples, axis=0).argmax(axis=1)[:, None]
        )
        members = np.take_along_axis(
            members, np.argpartition(values, half, axis=1), axis=1
        ).reshape(-1, half)
    return members


def build_bounding_boxes(leaf_min: np.ndarray, leaf_max: np.ndarray) -> np.ndarray:
    """Compute every node's bounding box from the min and max corners of the leaves."""
    return np.stack(
        [
            _reduce_bottom_up(leaf_min, np.minimum),
            _reduce_bottom_up(leaf_max, np.maximum),
        ]
    )


def _reduce_bottom_up(leaf_values: np.ndarray, combine) -> np.ndarray:
    levels = [leaf_values]
    while len(levels[0]) > 1:
        levels.insert(0, combine(levels[0][0::2], levels[0][1::2]))
    return np.concatenate([levels[0], *levels])


def _distance_to_box(
    boxes: np.ndarray, node: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the Euclidean distance from each position to its node's bounding box."""
    deltas = np.maximum(
        np.maximum(
            boxes[0].take(node, axis=0) - positions,
            positions - boxes[1].take(node, axis=0),
        ),
        0,
    )
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


def build(stations: Points, name_ids: np.ndarray, k: int) -> Tree:
    """Index one or more stations for ``k``-nearest searches. ``name_ids`` encodes station names in sort order."""
    rows = _prune_colocated_stations(stations, name_ids, k)
    rows = rows[np.argsort(name_ids[rows], kind="stable")]
    stations = stations.take(rows)
    name_ids = name_ids[rows]
    positions = stations.in_space()
    members = split(
        positions, leaves=1 << ((len(rows) - 1) // _LEAF_SIZE).bit_length()
    ).T.copy()
    min_id = _reduce_bottom_up(name_ids[members].min(axis=0), np.minimum)
    max_id = _reduce_bottom_up(name_ids[members].max(axis=0), np.maximum)
    return Tree(
        source_row=rows,
        name=name_ids,
        coordinates=np.stack(
            [
                stations.latitude,
                stations.longitude,
                cos_latitude(stations.latitude),
                stations.layer,
            ]
        ),
        members=members,
        boxes=build_bounding_boxes(
            positions[members].min(axis=0), positions[members].max(axis=0)
        ),
        sole_name=np.where(min_id == max_id, min_id, -1),
    )


def _prune_colocated_stations(
    stations: Points, name_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of the ``k`` lowest name ids at each position; the rest always lose the tie-break."""
    order = np.lexsort(
        (name_ids, stations.longitude, stations.latitude, stations.layer)
    )
    is_new_position = is_run_start(*stations.take(order))
    is_new_name = is_new_position | is_run_start(name_ids[order])
    global_rank = np.cumsum(is_new_name)
    rank_in_position = global_rank - np.maximum.accumulate(
        np.where(is_new_position, global_rank, 0)
    )
    return order[is_new_name & (rank_in_position < k)]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    return np.r_[
        True, np.any([values[1:] != values[:-1] for values in columns], axis=0)
    ]


def search(
    tree: Tree, points: Points, k: int, slack: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source row indices and miles of the ``k`` nearest distinct stations, one row per point.

    Distances are padded with infinity if there are fewer than ``k`` station names. A ``slack`` above 1
    prunes nodes that cannot improve a result by that factor. Each point traverses the tree depth first
    with its own stack, and each iteration advances all active points by one step.
    """
    positions = points.in_space()
    coordinates = np.stack(
        [points.latitude, points.longitude, cos_latitude(points.latitude), points.layer]
    )
    num_points = len(positions)
    num_leaves = tree.members.shape[1]
    nearest = np.zeros((k, num_points), np.int64)
    miles = np.full((k, num_points), np.inf)
    radius = chord_length(miles) + _MARGIN

    depth = num_leaves.bit_length()
    stack_node = np.ones(num_points * depth, np.int64)
    stack_dist = np.zeros(num_points * depth)
    active = np.arange(num_points)
    top = active.copy()
    while active.size:
        node, box_dist = stack_node[top], stack_dist[top]
        should_visit = box_dist <= radius[-1][active]
        for rank in range(k - 1):
            # Prune a node whose only station name is already matched, unless it could hold a closer match.
            should_visit &= (
                tree.sole_name[node] != tree.name[nearest[rank][active]]
            ) | (box_dist <= radius[rank][active])

        at_leaf = np.flatnonzero(should_visit & (node >= num_leaves))
        point_idx = active[at_leaf]
        leaf_stations = tree.members.take(node[at_leaf] - num_leaves, axis=1)
        candidates = np.vstack([nearest.take(point_idx, axis=1), leaf_stations])
        distances = np.vstack(
            [
                miles.take(point_idx, axis=1),
                _distance_miles(
                    tree, leaf_stations, coordinates.take(point_idx, axis=1)
                ),
            ]
        )
        nearest[:, point_idx], miles[:, point_idx] = _nearest_distinct_stations(
            tree, candidates, distances, k
        )
        radius[:, point_idx] = (
            chord_length(miles.take(point_idx, axis=1) / slack) + _MARGIN
        )

        at_internal = np.flatnonzero(should_visit & (node < num_leaves))
        left = 2 * node[at_internal]
        queries = positions.take(active[at_internal], axis=0)
        slot = top[at_internal]
        left_dist = _distance_to_box(tree.boxes, left, queries)
        right_dist = _distance_to_box(tree.boxes, left + 1, queries)
        near_child = left + (right_dist < left_dist)
        stack_node[slot], stack_dist[slot] = near_child ^ 1, np.maximum(
            left_dist, right_dist
        )
        stack_node[slot + num_points], stack_dist[slot + num_points] = (
            near_child,
            np.minimum(left_dist, right_dist),
        )
        top[at_internal] += 2 * num_points

        top -= num_points
        active, top = active[top >= 0], top[top >= 0]
    return tree.source_row[nearest.T], miles.T


def _distance_miles(
    tree: Tree, station_idx: np.ndarray, points: np.ndarray
) -> np.ndarray:
    latitude, longitude, cos_lat, layer = tree.coordinates.take(station_idx, axis=1)
    miles = haversine_miles(
        latitude - points[0], longitude - points[1], cos_lat * points[2]
    )
    return np.where(layer == points[3], miles, np.inf)


def _nearest_distinct_stations(
    tree: Tree, candidates: np.ndarray, miles: np.ndarray, k: int
) -> tuple[list, list]:
    """Return the ``k`` nearest candidates in each column, deduplicated by name, and their distances in miles."""
    name_ids = tree.name[candidates]
    nearest = []
    distances = []
    for _ in range(k):
        distances.append(miles.min(axis=0))
        nearest.append(
            np.where(miles == distances[-1], candidates, len(tree.name)).min(axis=0)
        )
        miles = np.where(name_ids == tree.name[nearest[-1]], np.inf, miles)
    return nearest, distances


def descend_to_leaf(boxes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the leaf index each position reaches by greedily descending to the nearer child."""
    num_leaves = boxes.shape[1] // 2
    node = np.ones(len(positions), np.int64)
    for _ in range(num_leaves.bit_length() - 1):
        node = 2 * node + (
            _distance_to_box(boxes, 2 * node + 1, positions)
            < _distance_to_box(boxes, 2 * node, positions)
        )
    return node - num_leaves


def leaves_within(
    boxes: np.ndarray, positions: np.ndarray, miles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point, leaf) index pairs where the leaf's box is within the point's ``miles``, ordered by point."""
    num_leaves = boxes.shape[1] // 2
    radius = chord_length(miles) + _MARGIN
    point_idx = np.arange(len(positions))
    node = np.ones(len(positions), np.int64)
    for _ in range(num_leaves.bit_length() - 1):
        point_idx = np.repeat(point_idx, 2)
        node = (2 * node[:, None] + [0, 1]).ravel()
        in_range = (
            _distance_to_box(boxes, node, positions.take(point_idx, axis=0))
            <= radius[point_idx]
        )
        point_idx = point_idx[in_range]
        node = node[in_range]
    return point_idx, node - num_leaves
