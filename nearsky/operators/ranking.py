"""Ranking and exact medians within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from nearsky.operators.joins import join_lookup
from nearsky.workspace import materialize


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Each task keeps only ``limit`` rows per group before the shuffle, so large groups add no shuffle cost.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, group_by: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")


def number_within_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group and the ``group_size``.

    A window would send each group to a single task. Instead, a global sort spreads the groups across
    balanced partitions, and only per-partition counts pass through a window. ``order_by`` should end
    in a unique column so that ties can also be split across partitions.
    """
    partition_metadata = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*group_by, *order_by).withColumns(partition_metadata)
    )
    group_window = Window.partitionBy(*group_by)
    partition_stats = sorted_df.groupBy(*group_by, "_slice").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    offsets = partition_stats.select(
        *group_by,
        "_slice",
        (F.sum("_rows").over(group_window.orderBy("_slice")) - 1 - col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    position = (col("_serial") + col("_shift")).alias("position")
    return join_lookup(sorted_df, offsets, [*group_by, "_slice"]).select(
        *df.columns, position, "group_size"
    )


def median_of_numbered(value_col: str) -> Column:
    """Return an exact median aggregate for rows that ``number_within_groups`` ordered by ``value_col``."""
    is_median_row = F.abs(2 * col("position") + 1 - col("group_size")) <= 1
    return avg(when(is_median_row, col(value_col)))
