"""Jobs that load raw inputs into typed tables. Invalid rows are quarantined with their raw text, never dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from nearsky.operators import records
from nearsky.operators.records import RECORD_VALUE_COLUMNS, STATION_DAY_KEY
from nearsky.sources import deliveries
from nearsky.sources.files import replace_table
from nearsky.sources.tables import Tables
from nearsky.workspace import materialize, new_staging_path

_LINEAGE_COLUMNS = ["file_path", "line_no"]


def _load_input_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return deliveries.filter_input_lines(Tables(spark, data_dir)["csv_lines"], name)


def _quarantine_rejected(
    parsed: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Materialize the parsed lines once, write the invalid ones to ``rejected``, and return all typed rows."""
    raw_if_rejected = when(~col("accepted"), col("line_text")).alias("line_text")
    rows = materialize(
        parsed.select(*_LINEAGE_COLUMNS, *columns, "accepted", raw_if_rejected)
    )
    replace_table(
        rows.filter(~col("accepted")).select(deliveries.LINE_COLUMNS),
        f"{output_dir}/rejected",
    )
    return rows.drop("line_text")


def _load(
    parsed: DataFrame, columns: Sequence[str], table_name: str, output: str | None
) -> DataFrame:
    output_dir = output or new_staging_path(parsed.sparkSession, table_name)
    rows = _quarantine_rejected(parsed, columns, output_dir)
    replace_table(
        rows.filter("accepted").drop("accepted"), f"{output_dir}/{table_name}"
    )
    return rows


def scan_observations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load history files with different schemas into one typed table, quarantining lines without a station or day."""
    parsed = deliveries.scan_observations(
        _load_input_lines(spark, data_dir, "observations")
    )
    return _load(
        parsed, [*STATION_DAY_KEY, *RECORD_VALUE_COLUMNS], "observations", output
    )


def scan_places(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load place files by column position into a typed table, quarantining lines without a key or valid coordinates."""
    parsed = deliveries.scan_places(_load_input_lines(spark, data_dir, "places"))
    return _load(
        parsed,
        ["place_name", "state_code", "place_key", "latitude", "longitude"],
        "places",
        output,
    )


def scan_stations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load only the station files into a typed table, quarantining lines without a name or valid coordinates."""
    parsed = deliveries.scan_stations(_load_input_lines(spark, data_dir, "stations"))
    return _load(parsed, ["station", "latitude", "longitude"], "stations", output)


def scan_station_codes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load only the airport code files into a table, quarantining lines without a station."""
    parsed = deliveries.scan_station_codes(
        _load_input_lines(spark, data_dir, "station_codes")
    )
    return _load(parsed, ["station", "code"], "station_codes", output)


def scan_station_lists(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load both the station files and the airport code files into separate tables, quarantining invalid lines."""
    output_dir = output or new_staging_path(spark, "station-lists")
    stations = deliveries.scan_stations(_load_input_lines(spark, data_dir, "stations"))
    codes = deliveries.scan_station_codes(
        _load_input_lines(spark, data_dir, "station_codes")
    )
    combined = stations.withColumn("list_name", lit("stations")).unionByName(
        codes.withColumn("list_name", lit("codes")), allowMissingColumns=True
    )
    rows = _quarantine_rejected(
        combined, ["list_name", "station", "latitude", "longitude", "code"], output_dir
    )

    accepted = rows.filter("accepted")
    is_station = col("list_name") == "stations"
    replace_table(
        accepted.filter(is_station).select(
            *_LINEAGE_COLUMNS, "station", "latitude", "longitude"
        ),
        f"{output_dir}/stations",
    )
    replace_table(
        accepted.filter(~is_station).select(*_LINEAGE_COLUMNS, "station", "code"),
        f"{output_dir}/station_codes",
    )
    return rows


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's schema from all its lines, showing where a sentinel value makes a numeric column a string."""
    return deliveries.infer_column_types(Tables(spark, data_dir)["csv_lines"])


def clean_observations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Convert the raw history to a typed table, quarantining records without a station or day."""
    output_dir = output or new_staging_path(spark, "observations")
    columns = ["record_id", *STATION_DAY_KEY, *RECORD_VALUE_COLUMNS]
    raw = Tables(spark, data_dir)["observations"]
    is_valid = records.has_station_day()
    accepted = replace_table(
        records.clean_records(raw).filter(is_valid).select(columns),
        f"{output_dir}/observations",
    )
    rejected = replace_table(
        records.with_day(raw).filter(~is_valid).select(raw.columns),
        f"{output_dir}/rejected",
    )
    return accepted.unionByName(
        records.clean_records(rejected).select(columns)
    ).withColumn("accepted", is_valid)
