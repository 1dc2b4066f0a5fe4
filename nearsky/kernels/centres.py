"""Batch assignment of vectors to a small set of cluster centroids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def assign(
    vectors: pa.ListArray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the squared distance to it."""
    components = vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    squared_distances = sum(
        (values[:, None] - centroids[:, axis]) ** 2
        for axis, values in enumerate(components)
    )
    return squared_distances.argmin(axis=1).astype(np.int32), squared_distances.min(
        axis=1
    )
