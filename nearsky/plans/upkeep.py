"""Incremental update jobs for stored tables.

Each job creates its table at ``output`` on the first run and updates it on later runs. All jobs are
safe to rerun after an interruption. Read the tables with ``sources.stored.read_stored_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearsky.operators import records, upkeep
from nearsky.operators.records import STATION_DAY_KEY
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources.stored import StoredTable, month_partition
from nearsky.sources.tables import Tables
from nearsky.workspace import materialize, new_staging_path


def upsert_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert late, corrected and new feed records into the stored daily history and return the updated table."""
    tables = Tables(spark, data_dir)
    initial = upkeep.as_stored_history(records.get_latest_records(tables.history()))
    path = output or new_staging_path(spark, "history")
    history = StoredTable.open(
        path, initial, STATION_DAY_KEY, month_partition("obs_day"), laid_out=True
    )
    history.merge(
        records.parse_valid_messages(tables["observation_feed"]), upkeep.history_changes
    )
    return history.read().drop("received_at")


def refresh_place_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh stored place records from the feed and return the places whose weather was added or changed."""
    tables = Tables(spark, data_dir)
    daily = records.daily_history(
        records.filter_sampled_year(tables.history(), settings), settings
    )
    initial = upkeep.build_place_records(
        tables["places"], tables["stations"], daily, settings
    )
    target = StoredTable.open(
        output or new_staging_path(spark, "place-records"),
        initial,
        ["place_id"],
        month_partition("obs_day"),
    )

    changes = materialize(
        upkeep.get_place_record_updates(
            target.read(), tables["observation_feed"], settings
        )
    )
    target.upsert(changes)
    return changes.dropna(subset="change_kind").drop(*upkeep.VERSION_COLUMNS)


def reassign_places(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update stored assignments from the revised station list and return the places whose station changed."""
    tables = Tables(spark, data_dir)
    initial = upkeep.build_assignments(tables["places"], tables["stations"])
    target = StoredTable.open(
        output or new_staging_path(spark, "assignments"), initial, ["place_id"]
    )

    changes = materialize(
        upkeep.get_changed_assignments(target.read(), tables["stations_revised"])
    )
    target.upsert(changes)
    return changes.filter(~col("station").eqNullSafe(col("old_station"))).select(
        "place_id",
        "old_station",
        col("station").alias("new_station"),
        "old_distance",
        col("distance").alias("new_distance"),
    )
