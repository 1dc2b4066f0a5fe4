"""Exact top-k inner product search, using pivot tables to prune candidates before scoring.

Vectors are integers, so scores and ties do not depend on summation order. Each pair of query block
and candidate block is processed in one bounded task, and the per-block top-k results are merged.
Pruning effectiveness depends on the data: most candidates are pruned if the vectors are clustered or
have low intrinsic dimensionality, and hardly any if they are uniformly distributed in many dimensions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from nearsky.llm.kernels import pivots
from nearsky.operators.ranking import top_per_group
from nearsky.workspace import materialize

NUM_PIVOTS = 32
BLOCK_ROWS = 4096
BLOCK_QUERIES = 4096


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``embedding`` element-wise with ``floor(scale * x)``, returning ``vec_id`` and an integer ``vector``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    Components that overflow 64 bits are clamped. Other columns are ignored.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda value: F.abs(value) < math.inf)
    vector = transform(components, lambda value: floor(value * scale))
    valid_embeddings = embeddings.filter(is_finite & col("vec_id").isNotNull())
    return valid_embeddings.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def _assign_block(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


class PivotIndex:
    """A materialized, reusable index of ``vectors`` (vec_id, vector), partitioned into blocks with one pivot table each.

    Args:
        vectors: Candidate vectors, as returned by ``quantise``. Rows are deduplicated.
        pivot_count: Number of pivots per block.
        block_rows: Average number of candidates per block. The hash includes the id, so equal vectors do not cause skew.
    """

    def __init__(
        self,
        vectors: DataFrame,
        pivot_count: int = NUM_PIVOTS,
        block_rows: int = BLOCK_ROWS,
    ):
        def build_block(rows: pa.Table) -> pa.Table:
            matrix = _to_matrix(rows["vector"])
            pivot_indices, distances = pivots.build_pivot_table(matrix, pivot_count)
            arrays = {
                "ids": rows["vec_id"].to_numpy(),
                "vectors": matrix,
                "pivots": pivot_indices,
                "distances": distances,
            }
            return pa.table(
                {
                    "block": rows["block"][:1],
                    **{name: [array.ravel()] for name, array in arrays.items()},
                }
            )

        self._count = max(1, math.ceil(vectors.count() / block_rows))
        partitioned = (
            vectors.select("vec_id", "vector")
            .distinct()
            .withColumn("block", _assign_block(self._count))
        )
        schema = "block int, ids array<bigint>, vectors array<bigint>, pivots array<bigint>, distances array<double>"
        self._blocks = materialize(
            partitioned.groupBy("block").applyInArrow(build_block, schema)
        )

    def search(
        self, queries: DataFrame, k: int = 10, block_queries: int = BLOCK_QUERIES
    ) -> DataFrame:
        """Return up to ``k`` highest inner products per query, as ``query_id``, ``rank``, ``vec_id``, ``score``.

        A query never matches its own id, and ties are broken by the smaller id. Queries are deduplicated.
        Shorter vectors are zero-padded, and scores that overflow 64 bits are clamped.
        """
        if k < 1:
            raise ValueError("k must be at least 1")

        def search_block(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            results = [np.empty((3, 0), np.int64)]
            if len(query_batch) and len(block):
                ids, vectors, pivot_indices, distances = (
                    block[name][0].values.to_numpy()
                    for name in ("ids", "vectors", "pivots", "distances")
                )
                vectors = vectors.reshape(len(ids), -1)
                query_vectors = _to_matrix(query_batch["vector"])
                dim = max(vectors.shape[1], query_vectors.shape[1])
                index = pivots.PivotBlock(
                    ids,
                    pivots.pad_vectors(vectors, dim),
                    pivot_indices,
                    distances.reshape(-1, len(ids)),
                )
                for query_id, query_vector in zip(
                    query_batch["vec_id"].to_pylist(),
                    pivots.pad_vectors(query_vectors, dim),
                ):
                    top_ids, scores, _ = index.search(query_id, query_vector, k)
                    results.append(
                        np.stack([np.full(len(top_ids), query_id), top_ids, scores])
                    )
            return pa.table(
                list(np.concatenate(results, axis=1)),
                names=["query_id", "vec_id", "score"],
            )

        num_batches = max(1, math.ceil(queries.count() / block_queries))
        query_batches = (
            queries.select("vec_id", "vector")
            .distinct()
            .withColumn("batch", _assign_block(num_batches))
        )
        query_batches = query_batches.withColumn(
            "block", _explode_block_ids(self._count)
        ).groupBy("batch", "block")
        blocks = self._blocks.withColumn(
            "batch", _explode_block_ids(num_batches)
        ).groupBy("batch", "block")
        block_results = query_batches.cogroup(blocks).applyInArrow(
            search_block, "query_id bigint, vec_id bigint, score bigint"
        )
        top_k = top_per_group(
            block_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")
