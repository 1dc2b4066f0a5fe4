"""Compute incremental updates to stored results from late-arriving records or a new station list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, struct, when

from nearsky.functions.geo import valid_point
from nearsky.operators import records
from nearsky.operators.joins import (
    fits_broadcast,
    force_shuffle_join,
    split_by_bloom_filter,
)
from nearsky.operators.nearest import join_nearest_station
from nearsky.operators.places import PLACE_POINT
from nearsky.operators.ranking import first_per_group
from nearsky.operators.records import (
    RECORD_VALUE_COLUMNS,
    STATION_DAY_KEY,
    WEATHER_COLUMNS,
)
from nearsky.operators.report import assign
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.workspace import materialize

VERSION_COLUMNS = ["received_at", "message_id"]


def _null_version_columns() -> list[Column]:
    return [
        lit(None).cast("timestamp").alias("received_at"),
        lit(None).cast("bigint").alias("message_id"),
    ]


def newer_than_stored(
    stored: DataFrame,
    arrived: DataFrame,
    key: Sequence[str] = STATION_DAY_KEY,
    version: Sequence[str] = VERSION_COLUMNS,
) -> DataFrame:
    """Return the latest incoming row per key if it is new or newer than the stored row.

    ``was_stored`` flags keys that already exist. Upserting only these rows is idempotent and safe for
    out-of-order feeds. Only stored rows that may match an incoming key are shuffled.
    """
    latest = materialize(
        first_per_group(arrived, key, [desc(name) for name in version])
    )
    stored_versions = stored.select(*key, struct(*version).alias("stored"))
    if fits_broadcast(latest.select(*key)):
        stored_versions = stored_versions.join(
            broadcast(latest.select(*key)), list(key), "left_semi"
        )
    else:
        stored_versions, _ = split_by_bloom_filter(
            stored_versions,
            latest.select(*key).to(stored_versions.select(*key).schema.toNullable()),
        )
    # Nulls sort first, so any message is newer than a stored row with null version columns.
    is_newer = col("stored").isNull() | (struct(*version) > col("stored"))
    joined = latest.join(force_shuffle_join(stored_versions), list(key), "left")
    return joined.filter(is_newer).select(
        *arrived.columns, col("stored").isNotNull().alias("was_stored")
    )


def as_stored_history(latest: DataFrame) -> DataFrame:
    """Convert the latest station-day records to the stored history schema, with null version columns."""
    return latest.select(
        *STATION_DAY_KEY,
        *RECORD_VALUE_COLUMNS,
        *_null_version_columns(),
        lit("kept").alias("merge_action"),
    )


def history_changes(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the rows to upsert into the stored history from valid messages."""
    merge_action = when(col("was_stored"), "updated").otherwise("inserted")
    return (
        newer_than_stored(stored, messages)
        .withColumn("merge_action", merge_action)
        .select(stored.columns)
    )


def build_place_records(
    places: DataFrame,
    stations: DataFrame,
    daily: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Left join each assigned place to its station-day weather, which is null if there is no record yet.

    Unmatched places are kept so that a refresh can skip the station search and the history scan.
    """
    assigned = assign(places.select(PLACE_POINT), stations, settings)
    with_weather = assigned.join(
        force_shuffle_join(records.select_daily_weather(daily, settings)),
        STATION_DAY_KEY,
        "left",
    )
    return with_weather.select(
        "place_id", *STATION_DAY_KEY, *WEATHER_COLUMNS, *_null_version_columns()
    )


def get_place_record_updates(
    stored: DataFrame, feed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the new and old values of stored place records that have a newer message in the feed.

    ``change_kind`` is null if the weather is unchanged. These rows must still be written to advance
    the stored version, so that an older, late-arriving message cannot overwrite them.
    """
    latest_messages = records.get_latest_messages(
        records.parse_valid_messages(records.filter_sampled_year(feed, settings))
    )
    updates = records.label(latest_messages, settings).select(
        *STATION_DAY_KEY, *records.weather_columns(settings), *VERSION_COLUMNS
    )
    old = col("old")
    change_kind = when(old["conditions"].isNull(), "added").when(
        ~old.eqNullSafe(struct(*WEATHER_COLUMNS)), "changed"
    )
    return (
        stored.select(
            "place_id",
            *STATION_DAY_KEY,
            struct(*WEATHER_COLUMNS).alias("old"),
            struct(*VERSION_COLUMNS).alias("version"),
        )
        .join(updates, STATION_DAY_KEY)
        .filter(struct(*VERSION_COLUMNS) > col("version"))
        .select(
            "place_id",
            *STATION_DAY_KEY,
            change_kind.alias("change_kind"),
            *WEATHER_COLUMNS,
            old["conditions"].alias("old_conditions"),
            old["temperature"].alias("old_temperature"),
            *VERSION_COLUMNS,
        )
    )


def build_assignments(places: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the nearest station and distance for each place with valid coordinates; both are null if no station is usable."""
    points = places.filter(valid_point()).select(PLACE_POINT)
    return join_nearest_station(points, stations, "left").select(
        *PLACE_POINT, "station", "distance"
    )


def get_changed_assignments(stored: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the assignments changed by a new station list, with their new values, ``old_station`` and ``old_distance``.

    Rerunning the search takes one pass over the table, which is cheaper than joining it to a diff of the station lists.
    """
    previous = stored.withColumnsRenamed(
        {"station": "old_station", "distance": "old_distance"}
    )
    is_unchanged = col("station").eqNullSafe(col("old_station")) & col(
        "distance"
    ).eqNullSafe(col("old_distance"))
    return (
        join_nearest_station(previous, stations, "left")
        .filter(~is_unchanged)
        .select(*stored.columns, "old_station", "old_distance")
    )
