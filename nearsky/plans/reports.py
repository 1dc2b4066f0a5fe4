"""Jobs that build and export the place report and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count

from nearsky.operators import records, report
from nearsky.operators.joins import broadcast_if_small, force_shuffle_join
from nearsky.operators.places import PLACE_POINT
from nearsky.operators.records import (
    RECORD_VALUE_COLUMNS,
    STATION_DAY_KEY,
    WEATHER_COLUMNS,
)
from nearsky.operators.sampling import check_sample_size
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources import deliveries
from nearsky.sources.monthly_export import export_by_month
from nearsky.sources.report_files import FIELDS, SEPARATOR, read_report, write_report
from nearsky.sources.tables import REPORT_INPUTS, Tables
from nearsky.workspace import materialize, new_staging_path

# Default and maximum sample sizes for the main job, and the default for its interactive variant.
SAMPLE_SIZE = 400
SAMPLE_LIMIT = 440
INTERACTIVE_SAMPLE_SIZE = 200


def place_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    size: int = SAMPLE_SIZE,
    limit: int = SAMPLE_LIMIT,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Assign a plausible weather record to each sampled place and write a single pipe-delimited file.

    Each place is joined to its nearest station's record for a random day. Places are deduplicated by
    key. A place is dropped if its station lacks that record or an airport code, and duplicate records
    or codes produce duplicate rows. A ``size`` above ``limit`` is rejected before any data is read.
    """
    check_sample_size(size, limit)
    report_df = report.build_sampled_report(
        *Tables(spark, data_dir).report_inputs(), size, settings
    )
    formatted = materialize(report.format_report(report_df, settings))
    write_report(
        formatted, output or new_staging_path(spark, "report"), single_file=True
    )
    return formatted


def place_report_multi_file(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    size: int = INTERACTIVE_SAMPLE_SIZE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the report for a sample of any size as a directory of part files and return its lines as text."""
    report_df = report.build_sampled_report(
        *Tables(spark, data_dir).report_inputs(), size, settings
    )
    formatted = materialize(report.format_report(report_df, settings))
    write_report(formatted, output or new_staging_path(spark, "report"))
    return formatted.fillna("", "code").select(
        concat_ws(SEPARATOR, *FIELDS).alias("report_line")
    )


def place_report_all(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the report for all places, without sampling or deduplication, and return the typed rows."""
    columns = [
        "place_id",
        "record_id",
        "station",
        "code",
        "latitude",
        "longitude",
        "obs_day",
        *WEATHER_COLUMNS,
    ]
    report_df = report.full_report(*Tables(spark, data_dir).report_inputs(), settings)
    write_report(
        report.format_report(report_df, settings),
        output or new_staging_path(spark, "report"),
    )
    return report_df.select(columns)


def place_report_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the report for every place key in a raw CSV delivery and return the formatted rows."""
    delivery = Tables(spark, data_dir)["csv_lines"]
    layouts = deliveries.infer_file_layouts(delivery)
    places, stations, observations, codes = (
        deliveries.parse_input_table(
            name, deliveries.filter_input_lines(delivery, name), layouts
        )
        for name in REPORT_INPUTS
    )
    report_df = report.keyed_report(
        places, materialize(stations), observations, codes, settings
    )
    formatted = materialize(
        report.format_report(report_df, settings, keep=["place_key"])
    )
    write_report(formatted.select(FIELDS), output or new_staging_path(spark, "report"))
    return formatted


def station_day_join(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each place to the raw records for its assigned station and day, to trace the report's lineage."""
    tables = Tables(spark, data_dir)
    assigned = report.assign(
        tables["places"].select(PLACE_POINT), tables["stations"], settings
    )
    raw = records.filter_valid_station_days(
        records.filter_sampled_year(tables["observations"], settings)
    )
    joined = force_shuffle_join(raw).join(
        broadcast_if_small(assigned.select("place_id", *STATION_DAY_KEY)),
        STATION_DAY_KEY,
    )
    return joined.select(
        "place_id", "record_id", *STATION_DAY_KEY, *RECORD_VALUE_COLUMNS
    )


def export_coded_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the full station history with airport codes, using the report's formatting."""
    tables = Tables(spark, data_dir)
    history = report.prepare_report_records(
        records.filter_valid_station_days(tables["observations"]), settings
    )
    history_with_codes = report.with_codes(history, tables["station_codes"])
    formatted = history_with_codes.select(
        "record_id", "code", *report.record_text(settings)
    )
    write_report(
        formatted.drop("record_id"), output or new_staging_path(spark, "coded-history")
    )
    return formatted


def resumable_report_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the full report by month, so that an interrupted run can resume, and return the manifest.

    To resume, rerun with the same tables, settings and ``output``.
    """
    report_df = report.full_report(*Tables(spark, data_dir).report_inputs(), settings)
    formatted = report.format_report(
        report_df, settings, keep=["place_id", *STATION_DAY_KEY]
    )
    return export_by_month(formatted, output or new_staging_path(spark, "report"))


def read_back_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the full report and read it back as a consumer would, failing on missing or malformed lines."""
    path = output or new_staging_path(spark, "report")
    write_metrics = Observation()
    formatted = report.format_report(
        report.full_report(*Tables(spark, data_dir).report_inputs(), settings), settings
    )
    write_report(formatted.observe(write_metrics, count("*").alias("lines")), path)
    return read_report(spark, path, expected_lines=write_metrics.get["lines"])
