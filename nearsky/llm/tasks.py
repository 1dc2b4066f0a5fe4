"""Utilities for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, count, floor, log2, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearsky.llm.kernels import text
from nearsky.llm.kernels.memory import release_memory
from nearsky.llm.kernels.optimiser import Weights

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LAST_LIMIT_SETTING = "nearsky.lastBatchLimit"


class WorkerCache:
    """Lazily compute ``build(*args)`` once per Python worker and cache the result for later tasks.

    The arguments are broadcast, so their size must be bounded.
    """

    def __init__(self, spark: SparkSession, build: Callable[..., Any], *args: Any):
        self._cell = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((build, args))}
        )

    def get(self) -> Any:
        cache = self._cell.value
        if "built" not in cache:
            release_memory()
            build, args = pickle.loads(cache["recipe"])
            cache["built"] = build(*args)
        return cache["built"]


def limit_arrow_batch_bytes(spark: SparkSession, limit: int) -> None:
    """Cap Arrow batches for subsequent jobs at ``limit`` bytes, or at the session's configured limit if smaller.

    Several copies of a batch are held in memory, off-heap and in the worker. A limit set by an earlier
    call is not treated as the session's configured limit, so one job's limit never overrides another's.
    """
    current_limit = spark.conf.get(_BATCH_SETTING)
    last_applied, _, original_limit = spark.conf.get(_LAST_LIMIT_SETTING, "").partition(
        " "
    )
    session_limit = original_limit if current_limit == last_applied else current_limit
    number, unit = re.search(r"(\d+)([kmgtp]?)", session_limit.lower()).groups()
    limit = min(limit, int(number) * 1024 ** "bkmgtp".index(unit or "b"))
    spark.conf.set(_BATCH_SETTING, limit)
    spark.conf.set(_LAST_LIMIT_SETTING, f"{limit} {session_limit}")


@contextmanager
def batches_up_to(spark: SparkSession, limit: int) -> Iterator[None]:
    """Apply ``limit_arrow_batch_bytes`` to jobs run in this context, and restore the session config on exit."""
    previous_conf = {
        key: spark.conf.get(key, None) for key in (_BATCH_SETTING, _LAST_LIMIT_SETTING)
    }
    limit_arrow_batch_bytes(spark, limit)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_udf(
    cached_func: WorkerCache, return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a cached function that maps an array of texts to an array of small results.

    The function is called on a few megabytes at a time, so its memory use does not depend on Spark's batch size.
    """

    def apply(values):
        func = cached_func.get()
        return pa.concat_arrays(
            [
                func(values[chunk])
                for chunk in text.slices_by_size(text.byte_lengths(values))
            ]
        )

    return arrow_udf(apply, return_type)


def with_binary_columns(
    df: DataFrame, cached_func: WorkerCache, source: Column, output_cols: Sequence[str]
) -> DataFrame:
    """Add or replace the binary ``output_cols`` using a function that maps a ``source`` array to one array per column.

    Use this for results as large as the input texts: they are streamed out of Python one chunk at a time, whereas
    ``make_arrow_udf`` buffers the whole batch. The trade-off is that all other columns pass through Python.
    """
    input_df = df.withColumn(output_cols[0], source).drop(*output_cols[1:])
    source_index = input_df.columns.index(output_cols[0])
    schema = StructType(list(df.drop(*output_cols).schema))
    for name in output_cols:
        schema.add(name, "binary")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text.slices_by_size(text.byte_lengths(batch[source_index])):
                columns = [
                    *batch[chunk].remove_column(source_index).columns,
                    *cached_func.get()(batch[source_index][chunk]),
                ]
                yield pa.record_batch(columns, names=schema.names)

    return input_df.mapInArrow(apply, schema)


def fit_on_sample(
    sample: DataFrame, fit: Callable[[pa.Table], Weights], max_bytes: int
) -> Weights:
    """Run ``fit`` in a single task on a bounded sample and return the fitted weights.

    Whole rows are taken in a deterministic pseudo-random order until their total ``text`` size reaches ``max_bytes``.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, total_bytes = [], 0
        for batch in batches:
            offsets = total_bytes + text.lengths_to_offsets(
                text.byte_lengths(batch["text"])
            )
            buffer.append(batch.filter(offsets[:-1] < max_bytes))
            total_bytes = offsets[-1]
        if buffer:
            yield pa.record_batch(
                {"weights": [pickle.dumps(fit(pa.Table.from_batches(buffer)))]}
            )
        buffer.clear()
        release_memory()

    shuffled = sample.repartition(1).sortWithinPartitions(xxhash64(*sample.columns))
    results = shuffled.mapInArrow(fit_partition, "weights binary").collect()
    return (
        pickle.loads(results[0].weights)
        if results
        else fit(to_arrow_schema(sample.schema).empty_table())
    )


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the rows of a materialized table whose ``count`` meets a threshold chosen to return at most ``limit`` rows.

    The threshold comes from a histogram, because sorting would send ``limit`` rows from every partition to one task.
    """
    count_bin = floor(8 * log2("count"))
    histogram = sorted(
        counts.groupBy(count_bin).agg(count("*")).collect(), reverse=True
    )
    running_totals = accumulate(num_rows for _, num_rows in histogram)
    return counts.where(
        count_bin.isin(
            [
                bin_id
                for (bin_id, _), total in zip(histogram, running_totals)
                if total <= limit
            ]
        )
    ).toArrow()


def bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return the number of ``bucket_size`` buckets needed for ``total_size``, with at least one per shuffle partition."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / bucket_size),
    )


def pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack numeric rows into one row per bucket, with each column as raw bytes, to reduce shuffle cost."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    counts = np.bincount(bucket_ids.astype(np.int64))
    nonempty_buckets = np.flatnonzero(counts)
    offsets = text.lengths_to_offsets(counts[nonempty_buckets])
    packed = {
        name: text.from_buffers(offsets * values.itemsize, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": pa.array(nonempty_buckets, pa.int32()), **packed})


def unpack_column(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """Unpack a binary column produced by ``pack_by_bucket`` into a flat array of ``dtype``."""
    return np.concatenate(
        [
            np.empty(0, np.uint8),
            *(text.to_buffers(chunk)[1] for chunk in table[name].chunks),
        ]
    ).view(dtype)
