"""Parsers for raw CSV deliveries of the four input tables.

Files in a delivery have different schemas and contain malformed lines. Spark's CSV reader would map
columns by position or guess at repairs, so a delivery is instead loaded as a DataFrame of lines
(``file_path``, ``line_no``, ``line_text``), each joined to the column layout from its file's header.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    every,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from nearsky.functions.evaluation import with_pushdown_barrier
from nearsky.functions.geo import valid_point
from nearsky.functions.parsing import (
    MISSING_MARKER,
    field_text,
    parse_day,
    parse_number,
    split_fields,
)
from nearsky.operators import records
from nearsky.operators.joins import broadcast_if_small, join_lookup
from nearsky.operators.places import with_place_key
from nearsky.operators.ranking import number_within_groups
from nearsky.workspace import materialize

LINE_COLUMNS = ["file_path", "line_no", "line_text"]

# Maps each input table to its subdirectory in a delivery.
FOLDERS = {
    "places": "places",
    "stations": "stations",
    "observations": "observations",
    "station_codes": "codes",
}

# Mappings from target column name to source CSV header.
OBSERVATION_HEADERS = {
    "obs_date": "Date",
    "station": "Location",
    "min_temp": "MinTemp",
    "max_temp": "MaxTemp",
    "rainfall": "Rainfall",
    "sunshine": "Sunshine",
    "wind_gust_speed": "WindGustSpeed",
    "humidity_9am": "Humidity9am",
    "pressure_9am": "Pressure9am",
    "rain_today": "RainToday",
}
STATION_HEADERS = {"station": "City", "latitude": "latitude", "longitude": "longitude"}
CODE_HEADERS = {"station": "Location_Name", "code": "IATA_ICAO_CODE"}
# Place files are parsed by column position; their headers are ignored.
PLACE_COLUMNS = ("place_name", "state_code", "latitude", "longitude")

_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a DataFrame of numbered lines.

    Large files are read in parallel blocks. Lines get consecutive IDs within each block, which are
    converted to file line numbers using cumulative block counts. The lines are materialized first
    because a second read could split the files differently if the cluster had been resized.
    """
    row_id = monotonically_increasing_id().alias("serial")
    raw = spark.read.text(path).select(
        "_metadata.file_path", "_metadata.file_block_start", row_id, "value"
    )
    lines = materialize(raw.withColumnRenamed("value", "line_text"))
    block_key = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    block_stats = lines.groupBy(block_key).agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    offsets = block_stats.select(
        *block_key, (cumulative_lines - col("last")).alias("shift")
    )
    numbered = join_lookup(lines, broadcast_if_small(offsets), block_key).withColumn(
        "line_no", col("serial") + col("shift")
    )
    return numbered.select(LINE_COLUMNS)


def filter_input_lines(delivery: DataFrame, table_name: str) -> DataFrame:
    """Filter a delivery to the lines belonging to ``table_name``."""
    return delivery.filter(col("file_path").startswith(f"{FOLDERS[table_name]}/"))


def _parse_headers(lines: DataFrame) -> DataFrame:
    text = regexp_replace("line_text", "\\A\N{BYTE ORDER MARK}", "")
    return lines.filter((col("line_no") == 1) & (text != "")).select(
        "file_path", split_fields(text).alias("header")
    )


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    data_lines = lines.filter((col("line_no") > 1) & (col("line_text") != ""))
    return data_lines.withColumn(
        "fields", with_pushdown_barrier(split_fields(col("line_text")))
    )


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return the column index of each known header per file, using the first case-insensitive match."""
    lower_case = translate("line_text", string.ascii_uppercase, string.ascii_lowercase)
    known_headers = [
        *OBSERVATION_HEADERS.values(),
        *STATION_HEADERS.values(),
        *CODE_HEADERS.values(),
    ]
    indexes = {
        name: (array_position("header", name.lower()) - 1).cast("int")
        for name in known_headers
    }
    return broadcast_if_small(
        _parse_headers(lines.withColumn("line_text", lower_case))
        .withColumns(indexes)
        .drop("header")
    )


def map_columns_by_header(
    lines: DataFrame, headers: Mapping[str, str], layouts: DataFrame | None = None
) -> DataFrame:
    """Extract string columns by header name, null if absent. ``layouts`` can be reused across a delivery's inputs."""
    fields = [
        field_text(get("fields", name)).alias(column)
        for column, name in headers.items()
    ]
    return (
        _parse_data_lines(lines)
        .join(layouts or infer_file_layouts(lines), "file_path", "left")
        .select(*LINE_COLUMNS, *fields)
    )


def _with_typed_point(df: DataFrame) -> DataFrame:
    for name in ("latitude", "longitude"):
        df = df.withColumn(name, with_pushdown_barrier(parse_number(col(name))))
    return df


def scan_observations(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Parse history files into typed records, flagging rows with a station and a date as ``accepted``."""
    raw = map_columns_by_header(lines, OBSERVATION_HEADERS, layouts)
    return records.clean_records(raw).withColumn("accepted", records.has_station_day())


def scan_places(lines: DataFrame) -> DataFrame:
    """Parse places from the first four fields, flagging rows with a key and valid coordinates as ``accepted``."""
    fields = [
        field_text(get("fields", index)).alias(column)
        for index, column in enumerate(PLACE_COLUMNS)
    ]
    places = with_place_key(
        _with_typed_point(_parse_data_lines(lines).select(*LINE_COLUMNS, *fields))
    )
    return places.withColumn("accepted", col("place_key").isNotNull() & valid_point())


def scan_stations(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Parse stations, flagging rows with a name and valid coordinates as ``accepted``."""
    stations = _with_typed_point(map_columns_by_header(lines, STATION_HEADERS, layouts))
    return stations.withColumn("accepted", col("station").isNotNull() & valid_point())


def scan_station_codes(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Parse airport codes, flagging rows with a station as ``accepted`` even if the code is missing."""
    return map_columns_by_header(lines, CODE_HEADERS, layouts).withColumn(
        "accepted", col("station").isNotNull()
    )


def parse_places_with_ids(lines: DataFrame) -> DataFrame:
    """Parse every data line into a place with an ID, keeping invalid rows because any row can be sampled.

    ``place_id`` is a 1-based row number across all files, ordered by path and line number, so the
    sample for a given seed depends on the order of the files but not on their exact names.
    """
    numbered = number_within_groups(scan_places(lines), [], ["file_path", "line_no"])
    return numbered.select((col("position") + 1).alias("place_id"), *PLACE_COLUMNS)


def parse_input_table(
    table_name: str, lines: DataFrame, layouts: DataFrame | None = None
) -> DataFrame:
    """Parse the usable lines of ``table_name`` into the columns required by the reports.

    Places have no ID here; see ``parse_places_with_ids``. Observations remain raw strings, matching
    their table schema, and ``record_id`` combines the file name and line number.
    """
    if table_name == "observations":
        record_id = concat_ws(
            ":", substring_index("file_path", "/", -1), "line_no"
        ).alias("record_id")
        return map_columns_by_header(lines, OBSERVATION_HEADERS, layouts).select(
            record_id, *OBSERVATION_HEADERS
        )
    if table_name == "places":
        return scan_places(lines).filter("accepted").select(*PLACE_COLUMNS)
    scan = {"stations": scan_stations, "station_codes": scan_station_codes}[table_name]
    return scan(lines, layouts).filter("accepted").drop(*LINE_COLUMNS, "accepted")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column per file, with counts of non-empty values and missing-value markers."""
    column_key = ["file_path", "index"]
    text = col("text")
    values = (
        _parse_data_lines(lines)
        .select("file_path", posexplode("fields").alias("index", "text"))
        .filter(text != "")
    )
    # Skip dates: they contain only characters valid in numbers, so each would trigger a costly parser exception.
    is_number = parse_number(when(~col("is_day"), text)).isNotNull()
    by_column = values.withColumn("is_day", parse_day(text).isNotNull()).groupBy(
        column_key
    )
    column_stats = by_column.agg(
        count("*").alias("filled"),
        count_if(text == MISSING_MARKER).alias("na_values"),
        every(text.rlike(_INTEGER_PATTERN)).alias("bigint"),
        every(is_number).alias("double"),
        every("is_day").alias("date"),
    )
    headers = _parse_headers(lines).select(
        "file_path", posexplode("header").alias("index", "text")
    )
    inferred_type = coalesce(
        *(when(col(dtype), dtype) for dtype in ("bigint", "double", "date")),
        lit("string"),
    )
    return (
        headers.join(column_stats, column_key, "left")
        .fillna(0, ["filled", "na_values"])
        .select(
            "file_path",
            (col("index") + 1).alias("column_no"),
            field_text(text).alias("column_name"),
            inferred_type.alias("inferred_type"),
            "filled",
            "na_values",
        )
    )
