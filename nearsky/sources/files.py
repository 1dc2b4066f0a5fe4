"""Helpers for output directories, marker files and optional tables on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_SPARK_METADATA_PATTERNS = (
    "_SUCCESS",
    "_temporary",
    "__magic*",
    ".spark-staging-*",
    ".*.crc",
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count the files and directories directly under ``folder``, or return 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def entry_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of the entries directly under ``folder`` that match the glob ``pattern``."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, glob_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or ()]


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename the Spark output files in ``folder``, replacing the suffix ``old`` with ``new``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        file_path = status.getPath().toString()
        if file_path.endswith(old) and not fs.rename(
            status.getPath(),
            _resolve_hadoop_path(spark, file_path.removesuffix(old) + new)[1],
        ):
            raise OSError(f"could not rename {file_path}")


def get_overwrite_writer(
    rows: DataFrame, path: str, file_format: str, partition_by: str | None = None
) -> DataFrameWriter:
    """A writer, ready to ``save``, that replaces earlier output at ``path``. Nothing else in the package overwrites.

    Raises:
        FileExistsError: ``path`` holds anything but output of this kind. Overwriting would delete
            it, and a mistyped path must not cost anyone their data.
    """
    spark = rows.sparkSession
    escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
    output_patterns = [
        f"{partition_by}=*" if partition_by else f"part-*.{file_format}",
        *_SPARK_METADATA_PATTERNS,
    ]
    fs, output_glob = _resolve_hadoop_path(
        spark, escaped_path + "/{" + ",".join(output_patterns) + "}"
    )
    if count_entries(spark, path) > len(fs.globStatus(output_glob) or ()):
        raise FileExistsError(
            f"{path} holds more than earlier {file_format} output, so it is not replaced"
        )
    writer = rows.write.format(file_format).mode("overwrite").option("path", path)
    return writer.partitionBy(partition_by) if partition_by else writer


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    get_overwrite_writer(rows, path, "parquet").save()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It cannot be partially written, so it reliably signals a completed step."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else empty_dataframe(spark, schema)
    )
