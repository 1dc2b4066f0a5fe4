"""Batches of convex spherical polygons, stored as padded rows of unit vectors in counter-clockwise order."""

from __future__ import annotations

import numpy as np

from nearsky.kernels.sphere import EARTH_RADIUS_MILES

_BOUNDARY_TOLERANCE = 1e-12


def voronoi_cells(
    sites: np.ndarray, neighbours: np.ndarray, neighbour_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each site's Voronoi cell from its neighbours. A site with no neighbours covers the whole sphere.

    Args:
        sites: One unit vector per cell.
        neighbours: Unit vectors of the neighbouring sites, concatenated in cell order.
        neighbour_counts: Number of neighbours per cell.

    Returns:
        The vertices concatenated in cell order, the vertex count per cell, and the areas in square miles.
    """
    vertex_counts = np.zeros(len(sites), np.int32)
    areas = np.full(len(sites), 4 * np.pi)
    if not len(neighbours):
        return np.empty((0, 3)), vertex_counts, areas * EARTH_RADIUS_MILES**2

    site_idx = np.repeat(np.arange(len(sites)), neighbour_counts)
    normals = sites[site_idx] - neighbours
    midpoints = (sites[site_idx] + neighbours) / 2
    # For sites inches apart, rounding error shifts the bisector past one of them. Realign it with the midpoint.
    normals -= _dot(normals, midpoints)[:, None] * midpoints
    normals = _normalise(normals)[np.lexsort((_dot(normals, normals), site_idx))]

    bounded, nearest, counts = np.unique(
        site_idx, return_index=True, return_counts=True
    )
    rings = _hemispheres(normals[nearest])
    sizes = np.full(len(bounded), 4)
    for step in range(1, counts.max()):
        rings = np.pad(rings[:, : sizes.max()], ((0, 0), (0, 2), (0, 0)))
        active = np.flatnonzero(counts > step)
        _clip(rings, sizes, active, normals[nearest[active] + step])

    is_vertex = np.arange(rings.shape[1]) < sizes[:, None]
    # The vertices of a full hemisphere sum to zero, so its centre falls back to its pole.
    centres = _normalise(
        (rings * is_vertex[..., None]).sum(axis=1)
        + _BOUNDARY_TOLERANCE * normals[nearest]
    )
    vertex_counts[bounded], areas[bounded] = sizes, (
        _triangle_areas(centres, rings, sizes) * is_vertex
    ).sum(axis=1)
    return rings[is_vertex], vertex_counts, areas * EARTH_RADIUS_MILES**2


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=-1)


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(float).tiny
    )


def _gather_by_row(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return values[np.arange(len(values))[:, None], indices]


def _hemispheres(poles: np.ndarray) -> np.ndarray:
    basis_u = _normalise(np.cross(poles, np.eye(3)[np.abs(poles).argmin(axis=1)]))
    basis_v = np.cross(poles, basis_u)
    return np.stack([basis_u, basis_v, -basis_u, -basis_v], axis=1)


def _clip(
    rings: np.ndarray, sizes: np.ndarray, rows: np.ndarray, normals: np.ndarray
) -> None:
    """Clip each polygon selected by ``rows``, in place, to the hemisphere defined by its inward normal."""
    vertex_idx = np.arange(rings.shape[1])
    signed_dist = _dot(rings[rows], normals[:, None])
    outside = (signed_dist < -_BOUNDARY_TOLERANCE) & (vertex_idx < sizes[rows, None])
    rows, normals, signed_dist, outside = (
        values[outside.any(axis=1)] for values in (rows, normals, signed_dist, outside)
    )

    # The inside vertices are contiguous. Rotate each ring so that they come first.
    size = sizes[rows, None]
    start = (_gather_by_row(outside, (vertex_idx - 1) % size) & ~outside).argmax(
        axis=1, keepdims=True
    )
    ring, signed_dist = (
        _gather_by_row(values, (start + vertex_idx) % size)
        for values in (rings[rows], signed_dist)
    )
    num_inside = size - outside.sum(axis=1, keepdims=True)

    def intersect_edge(
        in_idx: np.ndarray, out_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        in_dist = _gather_by_row(signed_dist, in_idx)[..., None]
        out_dist = _gather_by_row(signed_dist, out_idx)[..., None]
        point = _normalise(
            in_dist * _gather_by_row(ring, out_idx)
            - out_dist * _gather_by_row(ring, in_idx)
        )
        return (
            np.where(
                in_dist > _BOUNDARY_TOLERANCE, point, _gather_by_row(ring, in_idx)
            ),
            in_dist[..., 0] > _BOUNDARY_TOLERANCE,
        )

    (entry_point, has_entry), (exit_point, has_exit) = intersect_edge(
        np.zeros_like(size), size - 1
    ), intersect_edge(num_inside - 1, num_inside)
    # A 180-degree edge has an ambiguous direction, so split long edges at their midpoint.
    midpoint = _normalise(np.cross(normals[:, None], exit_point - entry_point))
    keep_mask = np.hstack(
        [
            has_entry,
            vertex_idx < num_inside,
            has_exit,
            _dot(entry_point, exit_point) < 0,
        ]
    )
    order = np.argsort(~keep_mask, axis=1, kind="stable")[:, : len(vertex_idx)]
    rings[rows], sizes[rows] = _gather_by_row(
        np.hstack([entry_point, ring, exit_point, midpoint]), order
    ), keep_mask.sum(axis=1)


def _triangle_areas(
    centres: np.ndarray, rings: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the area of the triangle formed by an interior point and each edge (Van Oosterom and Strackee, 1983)."""
    centres = centres[:, None]
    next_vertices = _gather_by_row(
        rings, (np.arange(rings.shape[1]) + 1) % sizes[:, None]
    )
    triple_product = _dot(np.cross(rings - centres, next_vertices - centres), centres)
    return 2 * np.arctan2(
        triple_product,
        1
        + _dot(rings, centres)
        + _dot(next_vertices, centres)
        + _dot(rings, next_vertices),
    )
