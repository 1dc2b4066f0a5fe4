"""Individual report steps run over full tables, returning inputs alongside outputs to debug unexpected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, get, inline, lit

from nearsky.functions import draws, formatting, geo
from nearsky.functions.conditions import DEFAULT_LABEL, RULES
from nearsky.functions.evaluation import with_pushdown_barrier
from nearsky.functions.measures import MEASURES, READINGS, coalesce_with_default
from nearsky.functions.parsing import parse_number
from nearsky.kernels.sphere import EARTH_RADIUS_MILES
from nearsky.operators import records, report
from nearsky.operators.joins import broadcast_if_small
from nearsky.operators.nearest import StationSearch, join_nearest_station
from nearsky.operators.places import PLACE_POINT, with_random_day, with_place_key
from nearsky.plans import reports
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources.report_files import write_report
from nearsky.sources.tables import Tables
from nearsky.workspace import new_staging_path

_COORDINATE_COLUMNS = [
    "place_latitude",
    "place_longitude",
    "station_latitude",
    "station_longitude",
]


def _labelled(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return records.label(
        records.cast_measures(Tables(spark, data_dir)["observations"]), settings
    )


def _unpivot_raw_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["observations"].unpivot(
        "record_id", list(MEASURES), "measure", "raw_text"
    )


def _filled(
    spark: SparkSession, data_dir: str, settings: Settings, reading: str, *inputs: str
) -> DataFrame:
    imputed_value = coalesce_with_default(
        col(READINGS[reading]), reading, settings.defaults
    )
    return _labelled(spark, data_dir, settings).select(
        "record_id", *inputs, imputed_value
    )


def project_place_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's coordinates and the key derived from its name and state."""
    keyed = with_place_key(Tables(spark, data_dir)["places"])
    return keyed.select(
        "place_id", "place_name", "state_code", "place_key", "latitude", "longitude"
    )


def project_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of each place and its nearest station, as line endpoints for mapping."""
    tables = Tables(spark, data_dir)
    matched = join_nearest_station(
        tables["places"].select(PLACE_POINT), tables["stations"]
    )
    renamed = matched.withColumnsRenamed(
        {"latitude": "place_latitude", "longitude": "place_longitude"}
    )
    return renamed.select("place_id", "station", *_COORDINATE_COLUMNS)


def great_circle_distance(
    spark: SparkSession, data_dir: str, *, radius: float = EARTH_RADIUS_MILES
) -> DataFrame:
    """Compute each place's great-circle distance to its nearest station; use a radius of 6371 for kilometres."""
    return project_pairs(spark, data_dir).withColumn(
        "distance", geo.great_circle(*map(col, _COORDINATE_COLUMNS), radius)
    )


def truncate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places by distance to their nearest station, truncated to whole miles."""
    miles = geo.truncate_miles(col("distance")).alias("miles")
    return (
        great_circle_distance(spark, data_dir)
        .groupBy(miles)
        .agg(count("*").alias("place_count"))
    )


def top1_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's nearest station and its margin in miles over the second nearest."""
    tables = Tables(spark, data_dir)
    ranked = StationSearch(tables["stations"], count=2).with_matches(
        tables["places"].select(PLACE_POINT)
    )
    top_matches = ranked.select(
        "place_id", get("matches", 1).alias("second"), inline(F.slice("matches", 1, 1))
    )
    margin = (col("second.distance") - col("distance")).alias("lead_miles")
    return top_matches.select(
        "place_id",
        "station",
        "distance",
        col("second.station").alias("runner_up"),
        margin,
    )


def uniform_random_column(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each place's seeded random number in [0, 1)."""
    random_value = draws.day_sampling_fraction(col("place_id"), settings)
    return Tables(spark, data_dir)["places"].select(
        "place_id", random_value.alias("draw")
    )


def date_offset(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count places per sampled day, to show how far date sampling is skewed towards the start of the year."""
    by_day = with_random_day(Tables(spark, data_dir)["places"], settings).groupBy(
        "obs_day"
    )
    offset = datediff("obs_day", lit(settings.first_day)).alias("offset_days")
    return by_day.agg(count("*").alias("place_count")).select(
        offset, "obs_day", "place_count"
    )


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw date string and parsed date (null if unparseable)."""
    return records.with_day(Tables(spark, data_dir)["observations"]).select(
        "record_id", "obs_date", "obs_day"
    )


def lenient_numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's distinct raw values with their counts and parsed numbers (null if unparseable)."""
    value_counts = (
        _unpivot_raw_measures(spark, data_dir)
        .groupBy("measure", "raw_text")
        .agg(count("*").alias("records"))
    )
    return value_counts.withColumn("reading", parse_number(col("raw_text")))


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw value treated as missing, with its record ID."""
    return _unpivot_raw_measures(spark, data_dir).filter(
        parse_number(col("raw_text")).isNull()
    )


def threshold_predicates(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate every condition rule on each record, returning null where the reading is missing."""
    predicates = [
        rule.holds(settings.thresholds).alias(f"rule_{number}")
        for number, rule in enumerate(RULES, 1)
    ]
    return _labelled(spark, data_dir, settings).select("record_id", *predicates)


def default_condition(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the records that match no rule and default to Clear Sky, with their sunshine readings."""
    labelled = _labelled(spark, data_dir, settings).withColumn(
        "conditions", with_pushdown_barrier(col("conditions"))
    )
    return labelled.filter(col("conditions") == DEFAULT_LABEL).select(
        "record_id", "station", "sunshine", "conditions"
    )


def average_temperature(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each record's minimum, maximum and reported temperature."""
    return _filled(spark, data_dir, settings, "temperature", "min_temp", "max_temp")


def impute_pressure(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each record's pressure before and after imputation."""
    return _filled(spark, data_dir, settings, "pressure", "pressure_9am")


def impute_humidity(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each record's humidity before and after imputation."""
    return _filled(spark, data_dir, settings, "humidity", "humidity_9am")


def broadcast_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the airport codes of each place's nearest station, broadcasting the lookup table if it is small."""
    codes = broadcast_if_small(Tables(spark, data_dir)["station_codes"])
    return report.with_codes(project_pairs(spark, data_dir), codes).select(
        "place_id", "station", "code"
    )


def round_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid place coordinates alongside the rounded values used in the report."""
    rounded = {
        f"rounded_{name}": formatting.round_coordinate(col(name))
        for name in ("latitude", "longitude")
    }
    return (
        Tables(spark, data_dir)["places"]
        .filter(geo.valid_point())
        .select(PLACE_POINT)
        .withColumns(rounded)
    )


def format_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid place's formatted position, for tracing report lines back to places."""
    position = formatting.position_text(
        col("rounded_latitude"), col("rounded_longitude")
    )
    return round_values(spark, data_dir).select("place_id", position.alias("lat_lon"))


def format_timestamp(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each place's sampled day and its formatted local midnight timestamp."""
    local_time = formatting.format_local_midnight(col("obs_day"), settings.zone)
    places_with_day = with_random_day(Tables(spark, data_dir)["places"], settings)
    return places_with_day.select("place_id", "obs_day", local_time.alias("local_time"))


def project_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the full report's seven output fields with place and record IDs, without writing the report."""
    report_df = report.full_report(*Tables(spark, data_dir).report_inputs(), settings)
    return report.format_report(report_df, settings, keep=["place_id", "record_id"])


def write_delimited(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the full report and return the raw lines of the output files."""
    path = output or new_staging_path(spark, "report")
    write_report(
        project_report(spark, data_dir, settings=settings).drop(
            "place_id", "record_id"
        ),
        path,
    )
    return spark.read.text(path).toDF("report_line")


def write_single_file(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the sampled report to a single file and return its raw lines."""
    path = output or new_staging_path(spark, "report")
    reports.place_report(spark, data_dir, output=path, settings=settings)
    return spark.read.text(path).toDF("report_line")
