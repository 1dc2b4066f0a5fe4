"""Simulate a year of weather per station by resampling its history with a Markov chain over conditions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    date_sub,
    explode,
    flatten,
    floor,
    get,
    inline_outer,
    lag,
    lit,
    map_from_entries,
    right,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from nearsky.functions.conditions import LABELS
from nearsky.functions.draws import uniform
from nearsky.functions.evaluation import with_pushdown_barrier
from nearsky.operators.history import station_day_window
from nearsky.operators.records import WEATHER_COLUMNS, select_daily_weather
from nearsky.settings import DEFAULT_SETTINGS, Settings

_ALL_DAYS_POOL = "all"


def _label_digit(conditions: Column) -> Column:
    return array_position(lit(list(LABELS)), conditions).cast("string")


def _pool_names(day: Column, previous_digit: Column) -> list[Column]:
    """Return sampling pool names in fallback order: month and previous label, month only, then all days."""
    month = F.month(day).cast("string")
    return [concat(month, lit(" after "), previous_digit), month, lit(_ALL_DAYS_POOL)]


def _build_sampling_pools(station_days: DataFrame) -> DataFrame:
    """Collect each station's sorted ``days`` and a ``pools`` map from pool name to indices into ``days``.

    The size of both is bounded by the number of calendar days in the history.
    """
    is_consecutive = lag("obs_day").over(station_day_window()) == date_sub("obs_day", 1)
    previous_digit = when(
        is_consecutive, lag(_label_digit(col("conditions"))).over(station_day_window())
    )
    pool_names = array_compact(array(*_pool_names(col("obs_day"), col("previous"))))
    indexed_days = station_days.withColumns(
        {
            "previous": previous_digit,
            "place": row_number().over(station_day_window()) - 1,
        }
    )
    pool_members = indexed_days.withColumn("pool", explode(pool_names))
    day_record = when(
        col("pool") == _ALL_DAYS_POOL,
        struct(col("obs_day").alias("source_day"), *WEATHER_COLUMNS),
    )
    by_pool = pool_members.groupBy("station", "pool").agg(
        sort_array(collect_list("place")).alias("places"),
        sort_array(collect_list(day_record)).alias("days"),
    )
    pools = map_from_entries(collect_list(struct("pool", "places"))).alias("pools")
    return by_pool.groupBy("station").agg(
        pools, flatten(collect_list("days")).alias("days")
    )


def simulate_year(
    daily: DataFrame, year: int, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sample weather for every station and ``sim_day`` of ``year`` from a ``source_day`` in that station's history.

    The source day is sampled from days in the same calendar month whose previous day had the last
    simulated conditions. If there are none, sampling falls back to the whole month, then to all days.
    Each station's year is a single fold over one row, so stations are simulated independently.
    """

    def build_step(day: Column) -> Column:
        key = concat("station", lit("|"), day.cast("string"))
        return struct(
            day.alias("day"), uniform(key, settings.seed, "simulate").alias("draw")
        )

    def sample_source_day(step: Column, previous_digit: Column) -> Column:
        pool = coalesce(
            *(
                try_element_at("pools", name)
                for name in _pool_names(step["day"], previous_digit)
            )
        )
        return get("days", get(pool, floor(step["draw"] * size(pool)).cast("int")))

    def extend_chain(chain: Column, step: Column) -> Column:
        return concat(
            chain,
            _label_digit(sample_source_day(step, right(chain, lit(1)))["conditions"]),
        )

    def build_simulated_day(step: Column, index: Column) -> Column:
        return sample_source_day(step, substring("chain", index + 1, 1)).withField(
            "sim_day", step["day"]
        )

    # The chain has one label digit per day. It starts with a sentinel that matches no label, for the day before January 1.
    steps = transform(
        sequence(lit(date(year, 1, 1)), lit(date(year, 12, 31))), build_step
    )
    return (
        _build_sampling_pools(select_daily_weather(daily, settings))
        .withColumn("steps", steps)
        .withColumn(
            "chain", with_pushdown_barrier(aggregate("steps", lit("0"), extend_chain))
        )
        .select("station", inline_outer(transform("steps", build_simulated_day)))
        .select("station", "sim_day", "source_day", *WEATHER_COLUMNS)
    )
