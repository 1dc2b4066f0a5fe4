"""K-means clustering with cost-based convergence and reseeding of empty clusters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, desc

from nearsky.kernels.centres import assign
from nearsky.workspace import materialize

# Clustering has converged when another iteration would reduce the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 0.002
_COST_EPSILON = 1e-28
_MAX_ITERATIONS = 500


def nearest_centre(vector_col: str, centres: np.ndarray) -> Column:
    """Return the zero-based index of the nearest centre for each vector."""
    return _assign_clusters(vector_col, centres)["cluster"]


def k_means(
    points: DataFrame, num_clusters: int, seed: int, on_sphere: bool = False
) -> np.ndarray:
    """Return ``num_clusters`` cluster centres, one per row, or one per point if there are fewer points.

    ``points`` must have distinct ``vector`` arrays and a ``weight`` column. With ``on_sphere``, vectors
    and centres have unit length. MLlib provides the initial centres, but it can leave clusters empty
    and stops based on centre movement, so further iterations run until the cost converges.
    """
    points = materialize(points.select("vector", col("weight").cast("double")))
    first_points = points.take(num_clusters + 1)
    if len(first_points) <= num_clusters:
        return np.array(sorted(point.vector for point in first_points))

    if num_clusters == 1:
        centres = np.array([first_points[0].vector])
    else:
        features = points.withColumn("features", array_to_vector(col("vector")))
        centres = np.array(
            KMeans(weightCol="weight", k=num_clusters, seed=seed, maxIter=10)
            .fit(features)
            .clusterCenters()
        )
    centres = _project_to_sphere(centres) if on_sphere else centres

    for _ in range(_MAX_ITERATIONS):
        centres, converged = _update_centres(points, centres, num_clusters, on_sphere)
        if converged:
            return centres[np.lexsort(centres.T[::-1])]
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} steps")


def _assign_clusters(vector_col: str, centres: np.ndarray) -> Column:
    @arrow_udf("cluster int, squared double")
    def assign_to_centres(vectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            assign(vectors, centres), ["cluster", "squared"]
        )

    return assign_to_centres(vector_col)


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    """Normalise to unit length. A zero vector is equidistant from the whole sphere, so its direction is arbitrary."""
    vectors = np.where(vectors.any(axis=1, keepdims=True), vectors, 1.0)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _update_centres(
    points: DataFrame, centres: np.ndarray, num_clusters: int, on_sphere: bool
) -> tuple[np.ndarray, bool]:
    """Run one iteration and return (updated centres, False), or (current centres, True) on convergence."""
    assigned = points.withColumn("nearest", _assign_clusters("vector", centres)).select(
        "vector", "weight", "nearest.*"
    )
    weight = col("weight")
    mean = array(
        *(
            F.sum(col("vector")[axis] * weight) / F.sum(weight)
            for axis in range(centres.shape[1])
        )
    )
    cluster_stats = (
        assigned.groupBy("cluster")
        .agg(F.sum(weight), F.sum(col("squared") * weight), mean)
        .collect()
    )
    non_empty_ids, weights, costs, means = map(np.array, zip(*sorted(cluster_stats)))

    if len(non_empty_ids) < num_clusters:
        farthest_points = assigned.orderBy(desc("squared"), "vector").take(
            num_clusters - len(non_empty_ids)
        )
        replacement_centres = [
            point.vector for point in farthest_points if point.squared > 0
        ]
        if replacement_centres:
            return np.vstack([centres[non_empty_ids], replacement_centres]), False

    new_centres = _project_to_sphere(means) if on_sphere else means
    cost_reduction = weights @ (
        ((centres[non_empty_ids] - means) ** 2).sum(axis=1)
        - ((new_centres - means) ** 2).sum(axis=1)
    )
    converged = (
        cost_reduction
        <= CONVERGENCE_TOLERANCE * costs.sum() + _COST_EPSILON * weights.sum()
    )
    return (centres[non_empty_ids], True) if converged else (new_centres, False)
