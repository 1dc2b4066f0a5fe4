"""Parse raw observations into typed, labelled records and deduplicate them by station and day."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from nearsky.functions.conditions import first_rule, rule_label
from nearsky.functions.evaluation import with_pushdown_barrier
from nearsky.functions.measures import (
    MEASURES,
    READINGS,
    readings_with_defaults,
    mid_temperature,
)
from nearsky.functions.parsing import parse_day, parse_flag, parse_number
from nearsky.operators.ranking import first_per_group
from nearsky.settings import DEFAULT_SETTINGS, Settings

STATION_DAY_KEY = ["station", "obs_day"]
RECORD_VALUE_COLUMNS = [*MEASURES, "rain_today"]
WEATHER_COLUMNS = ["conditions", *READINGS]

# Target number of records per partition when shuffling the history.
RECORDS_PER_TASK = 400_000
# A station above this threshold must have duplicates: this many daily records would span 137 years.
_BUSY_STATION_RECORDS = 50_000


def filter_date_range(raw: DataFrame, first: date, last: date) -> DataFrame:
    """Drop raw records that cannot fall within the inclusive date range.

    ISO dates sort lexicographically, so the filter needs no parsing and is pushed down to the file scan.
    """
    date_text = col("obs_date")
    return raw.filter(
        (date_text >= first.isoformat())
        & (date_text < (last + timedelta(days=1)).isoformat())
    )


def filter_sampled_year(raw: DataFrame, settings: Settings) -> DataFrame:
    """Drop raw records outside the date range that days are sampled from."""
    return filter_date_range(raw, settings.first_day, settings.last_day)


def with_day(raw: DataFrame) -> DataFrame:
    """Add ``obs_day``, which is null where ``obs_date`` cannot be parsed."""
    return raw.withColumn("obs_day", parse_day(col("obs_date")))


def has_station_day() -> Column:
    """Return a predicate that is true when both ``station`` and ``obs_day`` are non-null."""
    return col("station").isNotNull() & col("obs_day").isNotNull()


def filter_valid_station_days(raw: DataFrame) -> DataFrame:
    """Add ``obs_day`` and keep raw records with a non-null station and day."""
    return raw.withColumn(
        "obs_day", with_pushdown_barrier(parse_day(col("obs_date")))
    ).filter(has_station_day())


def cast_measures(raw: DataFrame) -> DataFrame:
    """Cast the measures to numbers, normalizing all missing values to null."""
    return raw.withColumns({name: _number(name) for name in MEASURES})


@cache
def _number(measure: str) -> Column:
    return parse_number(col(measure))


def clean_records(raw: DataFrame) -> DataFrame:
    """Cast the measures and add a nullable ``obs_day``, without dropping any records."""
    return cast_measures(with_day(raw))


def label(records: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``rain_flag``, ``mid_temp``, ``rule_no`` and ``conditions`` to typed records."""
    derived_cols = {
        "rain_flag": parse_flag(col("rain_today")),
        "mid_temp": mid_temperature(col("min_temp"), col("max_temp")),
    }
    classified = records.withColumns(derived_cols).withColumn(
        "rule_no", first_rule(settings.thresholds)
    )
    return classified.withColumn("conditions", rule_label(col("rule_no")))


def weather_columns(settings: Settings) -> list[Column]:
    """Return the ``WEATHER_COLUMNS`` of a labelled record, filling missing readings with defaults."""
    return [col("conditions"), *readings_with_defaults(settings.defaults)]


def imputation_flags() -> list[Column]:
    """Return one flag per reading of a labelled record, true when the reading is imputed with its default."""
    return [
        col(source).isNull().alias(f"{reading}_filled")
        for reading, source in READINGS.items()
    ]


def estimate_partition_count(rows: DataFrame, record_count: int) -> int:
    """Return the number of partitions needed for ``record_count`` records, with at least one per core."""
    return max(
        math.ceil(record_count / RECORDS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _ready_to_shuffle(
    observations: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    collapse: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int]:
    """Return the parsed records, with skewed stations already deduplicated, and the target partition count.

    Most station-days have one record. Deduplicating them all before the shuffle would save little
    and force every task to buffer or spill its entire input.
    """
    counts = observations.groupBy("station").count()
    skewed_station = when(col("count") > _BUSY_STATION_RECORDS, col("station"))
    total, skewed_stations = counts.agg(
        F.sum("count"), collect_list(skewed_station)
    ).first()
    num_partitions = estimate_partition_count(observations, total or 0)
    if not skewed_stations:
        return parse(observations), num_partitions
    is_skewed = col("station").isin(skewed_stations)
    return (
        parse(observations.filter(~is_skewed)).unionByName(
            collapse(parse(observations.filter(is_skewed)))
        ),
        num_partitions,
    )


def get_latest_records(observations: DataFrame) -> DataFrame:
    """Return the latest typed record per station and day, with the count before deduplication as ``records``.

    All values come from the last delivered record. The output is range-partitioned by month and station
    into partitions of bounded size, so it can be written by month without repartitioning.
    """

    def parse(raw: DataFrame) -> DataFrame:
        record_struct = struct("record_id", *RECORD_VALUE_COLUMNS).alias("latest")
        month = trunc("obs_day", "month")
        return cast_measures(filter_valid_station_days(raw)).select(
            month.alias("month"),
            *STATION_DAY_KEY,
            record_struct,
            lit(1).alias("records"),
        )

    def deduplicate(records: DataFrame) -> DataFrame:
        latest = max_by("latest", "latest.record_id").alias("latest")
        return records.groupBy("month", *STATION_DAY_KEY).agg(
            latest, F.sum("records").alias("records")
        )

    records, num_partitions = _ready_to_shuffle(observations, parse, deduplicate)
    return deduplicate(
        records.repartitionByRange(num_partitions, "month", "station")
    ).select(*STATION_DAY_KEY, "latest.*", "records")


def daily_history(
    observations: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    by_station: bool = False,
) -> DataFrame:
    """Return the latest record per station and day, labelled and without raw text columns.

    Unlike ``get_latest_records``, each column is aggregated separately, so Spark can prune unused columns
    before parsing and shuffling. Partitions are bounded in size and keyed for joins on station and day.
    With ``by_station`` they are keyed by station alone, so per-station windows and aggregations need no
    further shuffle.
    """
    value_cols = [*MEASURES, "rain_flag", "mid_temp", "rule_no"]

    def parse(raw: DataFrame) -> DataFrame:
        return label(cast_measures(filter_valid_station_days(raw)), settings).select(
            *STATION_DAY_KEY, "record_id", *value_cols
        )

    def deduplicate(records: DataFrame) -> DataFrame:
        return records.groupBy(*STATION_DAY_KEY).agg(
            F.max("record_id").alias("record_id"),
            *(max_by(name, "record_id").alias(name) for name in value_cols),
        )

    records, num_partitions = _ready_to_shuffle(observations, parse, deduplicate)
    latest = deduplicate(
        records.repartition(
            num_partitions, *(["station"] if by_station else STATION_DAY_KEY)
        )
    )
    return latest.withColumn("conditions", rule_label(col("rule_no")))


def select_daily_weather(daily: DataFrame, settings: Settings) -> DataFrame:
    """Select the station-day key and ``WEATHER_COLUMNS`` from labelled daily records."""
    return daily.select(*STATION_DAY_KEY, *weather_columns(settings))


def parse_valid_messages(feed: DataFrame) -> DataFrame:
    """Parse feed messages, keeping those with a non-null station and day."""
    return cast_measures(filter_valid_station_days(feed)).select(
        *STATION_DAY_KEY, "message_id", "received_at", *RECORD_VALUE_COLUMNS
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the last message received per station and day, breaking ties by highest ``message_id``."""
    return first_per_group(
        messages, STATION_DAY_KEY, [desc("received_at"), desc("message_id")]
    )
