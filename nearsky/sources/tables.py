"""Readers for the input tables, with explicit schemas."""

from __future__ import annotations

import re
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from nearsky.functions.measures import MEASURES

_RAW_RECORD_SCHEMA = ", ".join(
    f"{name} string" for name in ("obs_date", "station", *MEASURES, "rain_today")
)
_STATIONS_SCHEMA = "station string, latitude double, longitude double"

SCHEMAS = {
    "places": "place_id bigint, place_name string, state_code string, latitude double, longitude double, elevation int",
    "stations": _STATIONS_SCHEMA,
    "stations_revised": _STATIONS_SCHEMA,
    "station_codes": "station string, code string",
    "observations": f"record_id bigint, {_RAW_RECORD_SCHEMA}",
    "observation_feed": f"message_id bigint, received_at timestamp, {_RAW_RECORD_SCHEMA}",
    "csv_lines": "file_path string, line_no bigint, line_text string",
}
REPORT_INPUTS = ("places", "stations", "observations", "station_codes")

# About two million observations. The data is so compressible that a default-size split decompresses to gigabytes.
HISTORY_SPLIT_BYTES = 16 * 1024**2
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def read_parquet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` using the schema of input table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _session_with_split_limit(spark: SparkSession, max_bytes: int) -> SparkSession:
    """Create a session with the configuration of ``spark`` and file splits capped at ``max_bytes``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level configs cannot be set at runtime, and both sessions already share them.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    size, unit = re.search(
        r"(\d+)([kmgtp]?)", spark.conf.get(_SPLIT_SETTING).lower()
    ).groups()
    session.conf.set(
        _SPLIT_SETTING, min(max_bytes, int(size) * 1024 ** "bkmgtp".index(unit or "b"))
    )
    return session


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a file stream reader that accepts files regardless of modification time.

    By default, Spark silently skips files more than a week older than the latest one, such as a copied backlog.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "100000000d")


@dataclass(frozen=True)
class Tables:
    """A directory of input tables, each stored as a file or subdirectory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_parquet(self.spark, name, f"{self.folder}/{name}.parquet")

    def history(self) -> DataFrame:
        """Read observations in small splits to limit per-task buffering in jobs that shuffle the full table.

        Split size comes from the session that created the scan, so a separate session leaves the caller's
        configuration unchanged. The union with an empty DataFrame binds the result to the caller's session.
        """
        observations_df = Tables(
            _session_with_split_limit(self.spark, HISTORY_SPLIT_BYTES), self.folder
        )["observations"]
        return (
            self.spark.createDataFrame([], observations_df.schema)
            .limit(0)
            .union(observations_df)
        )

    def report_inputs(self) -> list[DataFrame]:
        """Return places, stations, observations and station codes, in the order the report functions expect."""
        return [self[name] for name in REPORT_INPUTS]

    def stream(self, name: str, files_per_batch: int = 1_000) -> DataFrame:
        """Read the table as a stream of existing and newly added files."""
        reader = file_stream_reader(self.spark, SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file stream source accepts a single file only when the path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
