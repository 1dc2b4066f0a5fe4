"""Exact maximum inner product search over a block of integer vectors, using a pivot table for pruning."""

from __future__ import annotations

import numpy as np

_INT64_LIMIT = np.nextafter(2.0**63, 0)
# Bounds are widened by this fraction of the squared norms, which far exceeds their rounding error.
_TOLERANCE = 1e-9
_CANDIDATES_PER_STEP = 256


def pad_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Right-pad the vectors with zeros to ``dim`` dimensions."""
    return np.pad(vectors, ((0, 0), (0, dim - vectors.shape[1])))


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors - point.astype(np.float64), axis=1)


def build_pivot_table(
    vectors: np.ndarray, num_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select pivots by farthest-first traversal and return their row indices and distances to all rows."""
    pivots, distances = [], []
    min_distances = np.full(len(vectors), np.inf)
    for _ in range(min(num_pivots, len(vectors))):
        pivots.append(min_distances.argmax())
        distances.append(_distances(vectors, vectors[pivots[-1]]))
        min_distances = np.minimum(min_distances, distances[-1])
    return np.array(pivots), np.array(distances)


def _compute_scores(
    vectors: np.ndarray, query: np.ndarray, may_overflow: bool
) -> np.ndarray:
    exact = vectors @ query
    if not may_overflow:
        return exact
    approx = vectors @ query.astype(np.float64)
    limits = np.iinfo(np.int64)
    return np.select(
        [approx > _INT64_LIMIT, approx < -_INT64_LIMIT], [limits.max, limits.min], exact
    )


class PivotBlock:
    """A block of candidates with its precomputed pivot table."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        pivots: np.ndarray,
        pivot_distances: np.ndarray,
    ):
        self._ids = ids
        self._vectors = vectors
        self._pivots = vectors[pivots]
        self._table = pivot_distances
        self._squares = np.square(vectors, dtype=np.float64).sum(axis=1)

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores, excluding ``query_id``, and the number of rows scored.

        By the triangle inequality, each pivot gives a lower bound ``|d(query, pivot) - d(row, pivot)|``
        on a row's distance. The largest gives an upper bound on its score, ``(|query|^2 + |row|^2 - d^2) / 2``.
        Rows are scored in descending order of upper bound until none can reach the ``k``-th best score.
        """
        diffs = self._table - _distances(self._pivots, query)[:, None]
        lower_bounds = np.abs(diffs, out=diffs).max(axis=0)
        squared_norm_sums = self._squares + np.square(query, dtype=np.float64).sum()
        upper_bounds = (squared_norm_sums * (1 + _TOLERANCE) - lower_bounds**2) / 2
        order = np.argsort(-upper_bounds)
        order = order[self._ids[order] != query_id]
        may_overflow = squared_norm_sums.max() > _INT64_LIMIT

        ids = self._ids[:0]
        scores = np.empty(0, np.int64)
        num_scored = 0
        while num_scored < len(order) and (
            len(ids) < k or upper_bounds[order[num_scored]] >= scores[-1]
        ):
            rows = order[num_scored : num_scored + _CANDIDATES_PER_STEP]
            num_scored += len(rows)
            batch_scores = _compute_scores(self._vectors[rows], query, may_overflow)
            if len(ids) == k:
                rows = rows[batch_scores >= scores[-1]]
                batch_scores = batch_scores[batch_scores >= scores[-1]]
            ids = np.concatenate([ids, self._ids[rows]])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores, num_scored
