"""Read and write report files: pipe-delimited text without a header."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    split,
    unix_date,
    unix_seconds,
    when,
)

from nearsky.functions.conditions import LABELS
from nearsky.functions.measures import READINGS
from nearsky.functions.parsing import parse_day
from nearsky.sources import files

FIELDS = [
    "code",
    "lat_lon",
    "local_time",
    "conditions",
    "temperature",
    "pressure",
    "humidity",
]
SEPARATOR = "|"

# Fields are quoted only when necessary, embedded quotes are doubled, and whitespace is preserved.
_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MIDNIGHT_PATTERN = r"\A.{10}T00:00:00\.000[+-][0-9]{2}:[0-9]{2}\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


class CorruptReportError(ValueError):
    """Raised when report files have malformed lines or an unexpected line count."""


def write_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write text fields as report files, replacing earlier output.

    ``single_file`` sends the finished lines through one task, so it is meant for sampled reports.
    """
    files.get_overwrite_writer(
        df.repartition(1) if single_file else df, path, "csv"
    ).options(**_CSV_OPTIONS).save()


def read_report(
    spark: SparkSession, path: str, expected_lines: int | None = None
) -> DataFrame:
    """Read and validate report files, returning typed columns.

    Raises:
        CorruptReportError: A line cannot be parsed, or the line count differs from ``expected_lines``.
    """
    schema = ", ".join(f"{name} string" for name in [*FIELDS, "surplus"])
    raw_df = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)

    coordinates = split("lat_lon", ",", 2)
    day = parse_day(col("local_time"))
    midnight = when(
        col("local_time").rlike(_MIDNIGHT_PATTERN), col("local_time")
    ).try_cast("timestamp")
    parsed_columns = {
        "latitude": get(coordinates, 0).try_cast("double"),
        "longitude": get(coordinates, 1).try_cast("double"),
        "obs_day": day,
        "midnight_at": midnight,
        "conditions": when(col("conditions").isin(*LABELS), col("conditions")),
        **{reading: col(reading).try_cast("double") for reading in READINGS},
        "temperature_filled": col("temperature").rlike(_INTEGER_PATTERN),
    }
    parsed_df = raw_df.withColumns(parsed_columns)

    is_valid = reduce(
        and_,
        (col(name).isNotNull() for name in parsed_columns),
        col("surplus").isNull(),
    )
    line_count, malformed_count = parsed_df.agg(count("*"), count_if(~is_valid)).first()
    if malformed_count:
        raise CorruptReportError(
            f"{malformed_count} of the {line_count} lines in {path} do not parse"
        )
    if expected_lines not in (None, line_count):
        raise CorruptReportError(
            f"{path} holds {line_count} lines, not {expected_lines}"
        )

    offset_minutes = (
        unix_date("obs_day").cast("long") * 1440 - unix_seconds("midnight_at") / 60
    )
    return parsed_df.select(
        "code",
        "latitude",
        "longitude",
        "obs_day",
        offset_minutes.cast("int").alias("offset_minutes"),
        "midnight_at",
        "conditions",
        *READINGS,
        "temperature_filled",
    )
