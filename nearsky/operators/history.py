"""Summaries of station history.

Window functions here run over one row per station and day, so window partition size is bounded
by the number of days, regardless of how many duplicate records a station has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    element_at,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    month,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from nearsky.functions.conditions import LABELS
from nearsky.functions.measures import MEASURES, READINGS
from nearsky.operators import records
from nearsky.settings import Settings

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000


def station_day_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by day."""
    return Window.partitionBy("station").orderBy("obs_day")


def forward_fill_year(daily: DataFrame, settings: Settings) -> DataFrame:
    """Forward-fill records to produce one row per station and ``calendar_day`` of the year.

    Days before a station's first record are backfilled from that record.
    """
    is_first = lag("obs_day").over(station_day_window()).isNull()
    next_day = lead("obs_day").over(station_day_window())
    bounds = {
        "_from": greatest(when(~is_first, col("obs_day")), lit(settings.first_day)),
        "_to": least(date_sub(next_day, 1), lit(settings.last_day)),
    }
    intervals = daily.withColumns(bounds).filter(col("_from") <= col("_to"))
    exploded = intervals.withColumn(
        "_offset", explode(sequence(lit(0), datediff("_to", "_from")))
    )
    return exploded.select(
        *daily.columns, date_add("_from", "_offset").alias("calendar_day")
    )


def distinct_station_days(observations: DataFrame) -> DataFrame:
    """Return the distinct station-days that have a record. Days are packed into 64-bit bitmaps to reduce shuffle size."""
    epoch_day = unix_date("obs_day")
    day_bit = call_function("shiftleft", lit(1).cast("long"), epoch_day.bitwiseAND(63))
    bucket_start = epoch_day.bitwiseAND(~63).alias("start")
    bitmaps = (
        records.filter_valid_station_days(observations)
        .groupBy("station", bucket_start)
        .agg(bit_or(day_bit).alias("bits"))
    )
    return (
        bitmaps.repartition("station")
        .withColumn("offset", explode(sequence(lit(0), lit(63))))
        .filter(bit_get("bits", "offset") == 1)
        .select(
            "station",
            date_from_unix_date(col("start") + col("offset")).alias("obs_day"),
        )
    )


def find_gaps(observations: DataFrame) -> DataFrame:
    """Return the ranges of missing days between each station's consecutive records."""
    return (
        distinct_station_days(observations)
        .withColumn("next_day", lead("obs_day").over(station_day_window()))
        .select(
            "station",
            date_add("obs_day", 1).alias("gap_start"),
            date_sub("next_day", 1).alias("gap_end"),
            (datediff("next_day", "obs_day") - 1).alias("gap_days"),
        )
        .filter(col("gap_days") > 0)
    )


def find_label_runs(daily: DataFrame) -> DataFrame:
    """Return every maximal run of consecutive days on which a station has the same label."""
    # Gaps and islands: the day minus its row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("station", "conditions").orderBy("obs_day")
    )
    return (
        daily.withColumn("run", unix_date("obs_day") - row_number)
        .groupBy("station", "conditions", "run")
        .agg(
            F.min("obs_day").alias("spell_start"),
            F.max("obs_day").alias("spell_end"),
            count("*").cast("int").alias("spell_days"),
        )
        .select("station", "spell_start", "spell_end", "conditions", "spell_days")
    )


def monthly_climate(daily: DataFrame) -> DataFrame:
    """Aggregate means, extremes, rainfall and the most frequent label by station and month, without applying defaults."""
    label_counts = {label: count_if(col("conditions") == label) for label in LABELS}
    counts_array = array(*label_counts.values())
    modal_label = element_at(
        lit(list(LABELS)),
        array_position(counts_array, array_max(counts_array)).cast("int"),
    )
    return daily.groupBy("station", trunc("obs_day", "month").alias("month_start")).agg(
        count("*").alias("day_count"),
        *(avg(column).alias(f"mean_{reading}") for reading, column in READINGS.items()),
        F.min("min_temp").alias("lowest_temp"),
        F.max("max_temp").alias("highest_temp"),
        F.sum("rainfall").alias("total_rainfall"),
        label_counts["Rainy"].alias("rainy_days"),
        modal_label.alias("usual_conditions"),
    )


def measure_quantiles(observations: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of each measure by calendar month, using sketches that merge across tasks."""
    dated_records = records.clean_records(observations).dropna(subset="obs_day")
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            percentile_approx(measure, fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for measure in MEASURES
    ]
    return (
        dated_records.groupBy(month("obs_day").alias("month_no"))
        .agg(array(*summaries).alias("summaries"))
        .select("month_no", inline("summaries"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .select(
            "measure",
            "month_no",
            get(lit(list(percentiles)), "index").alias("pct"),
            "value_count",
            "estimate",
        )
    )
