"""Resumable report export that commits each month separately, so an interruption loses only in-progress months."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc

from nearsky.sources import files
from nearsky.sources.report_files import FIELDS, write_report
from nearsky.workspace import stage

MANIFEST_SCHEMA = (
    "month_start date, line_count bigint, place_count bigint, station_count bigint"
)
_MAX_CONCURRENT_MONTHS = 4


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of completed months for the export at ``path``."""
    return files.read_parquet_if_present(spark, f"{path}/manifest", MANIFEST_SCHEMA)


def export_by_month(lines: DataFrame, path: str) -> DataFrame:
    """Export the months missing from the manifest to ``<path>/lines/<yyyy-MM>`` and return the updated manifest.

    ``lines`` must contain the report's text fields, ``obs_day``, ``place_id`` and ``station``. It is computed
    once and staged, partitioned by month. A month is added to the manifest only after it is fully written.
    Existing output for a pending month is overwritten.
    """
    spark = lines.sparkSession
    completed_months = [
        entry.month_start for entry in read_manifest(spark, path).collect()
    ]
    pending_df = lines.withColumn("month_start", trunc("obs_day", "month")).filter(
        ~col("month_start").isin(completed_months)
    )

    staged_df = stage(pending_df, "monthly-export", "month_start")
    counts_per_place_df = staged_df.groupBy(
        "month_start", "station", "place_id"
    ).count()
    manifest_entries_df = counts_per_place_df.groupBy("month_start").agg(
        F.sum("count").alias("line_count"),
        count("*").alias("place_count"),
        count_distinct("station").alias("station_count"),
    )

    @inheritable_thread_target(spark)
    def write_month(entry: Row) -> Row:
        month_df = staged_df.filter(col("month_start") == entry.month_start)
        write_report(month_df.select(FIELDS), f"{path}/lines/{entry.month_start:%Y-%m}")
        return entry

    with ThreadPoolExecutor(_MAX_CONCURRENT_MONTHS) as pool:
        for entry in pool.map(write_month, sorted(manifest_entries_df.collect())):
            entry_df = spark.createDataFrame(
                pa.Table.from_pylist([entry.asDict()]), MANIFEST_SCHEMA
            )
            entry_df.write.mode("append").parquet(f"{path}/manifest")
    return read_manifest(spark, path)
