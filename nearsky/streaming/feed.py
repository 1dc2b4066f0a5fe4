"""Streaming jobs that process the station message feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from nearsky.operators import records
from nearsky.operators.records import STATION_DAY_KEY
from nearsky.operators.upkeep import newer_than_stored
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources import files
from nearsky.sources.stored import StoredTable, month_partition
from nearsky.streaming.job import StreamJob, deduplicate_messages
from nearsky.workspace import materialize

_SECONDS_PER_DAY = 86_400


class LabelFeed(StreamJob):
    """Deduplicate and label messages, appending them to ``labelled``.

    Messages without a station or day are appended to ``rejected`` in raw form instead.
    """

    def __init__(
        self,
        feed: DataFrame,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        state_partitions: int | None = None,
    ):
        super().__init__(feed.sparkSession, folder, state_partitions)
        self._feed, self._settings = feed, settings

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "label": deduplicate_messages(self._feed).writeStream.foreachBatch(
                self.once_per_batch(self._write)
            )
        }

    def result(self) -> DataFrame:
        schema = self._labelled(self._feed).schema
        return files.read_parquet_if_present(
            self.spark, f"{self.folder}/labelled", schema
        ).select(schema.names)

    def _labelled(self, messages_df: DataFrame) -> DataFrame:
        utc_day = floor(unix_seconds("received_at") / _SECONDS_PER_DAY)
        days_late = (utc_day - unix_date("obs_day")).cast("int").alias("days_late")
        labelled_df = records.label(
            records.parse_valid_messages(messages_df), self._settings
        )
        return labelled_df.select(
            "message_id",
            *STATION_DAY_KEY,
            *records.weather_columns(self._settings),
            days_late,
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            rejected_df = (
                records.with_day(batch_df)
                .filter(~records.has_station_day())
                .drop("obs_day")
            )
            for table_name, df in (
                ("labelled", self._labelled(batch_df)),
                ("rejected", rejected_df),
            ):
                files.replace_table(df, f"{self.folder}/{table_name}/batch={batch_id}")
        finally:
            batch_df.unpersist()


class HistoryUpsert(StreamJob):
    """Upsert the latest message for each station-day into the stored table ``history``."""

    def __init__(self, feed: DataFrame, folder: str):
        super().__init__(feed.sparkSession, folder)
        self._messages = records.parse_valid_messages(feed)
        schema = self._messages.schema
        self._history = StoredTable(
            self.spark,
            f"{folder}/history",
            schema,
            STATION_DAY_KEY,
            month_partition("obs_day"),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"upsert": self._messages.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        return self._history.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._history.merge(batch_df, newer_than_stored, batch_id)


class WeeklyConditions(StreamJob):
    """Maintain station-day counts by week and label in the stored table ``counts``.

    A correction must retract the previous version, so the job also stores each station-day's
    current label and recomputes the weekly aggregates for the partitions affected by each batch.
    """

    _WEEK_LABEL = ("week_start", "conditions")

    def __init__(
        self, feed: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        super().__init__(feed.sparkSession, folder)
        week_start = trunc("obs_day", "week").alias("week_start")
        self._messages = records.label(
            records.parse_valid_messages(feed), settings
        ).select(
            *STATION_DAY_KEY,
            "received_at",
            "message_id",
            week_start,
            "conditions",
            "mid_temp",
        )
        partition = month_partition("week_start")
        counts_df = self._count(self._messages)
        self._labels = StoredTable(
            self.spark,
            f"{folder}/labels",
            self._messages.schema,
            STATION_DAY_KEY,
            partition,
        )
        self._counts = StoredTable(
            self.spark,
            f"{folder}/counts",
            counts_df.schema,
            self._WEEK_LABEL,
            partition,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"count": self._messages.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        return self._counts.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        labels_table = self._labels
        labels_table.merge(batch_df, newer_than_stored, batch_id)
        self._counts.replace_parts(
            lambda: self._count(labels_table.read(labels_table.parts_of(batch_df))),
            batch_id,
        )

    def _count(self, labels_df: DataFrame) -> DataFrame:
        grouped = labels_df.groupBy(*self._WEEK_LABEL)
        return grouped.agg(
            count("*").alias("station_days"), avg("mid_temp").alias("mean_temperature")
        )


class StationSessions(StreamJob):
    """Sessionize messages per station into the stored table ``sessions``, splitting on inactivity longer than ``gap``."""

    def __init__(
        self,
        feed: DataFrame,
        folder: str,
        gap: timedelta = timedelta(hours=48),
        state_partitions: int | None = None,
    ):
        super().__init__(feed.sparkSession, folder, state_partitions)
        self._gap_micros = gap // timedelta(microseconds=1)
        self._arrivals = feed.filter(col("station").isNotNull()).select(
            "message_id", "station", "received_at"
        )
        schema = self._per_station(self._spans(self._arrivals)).schema
        self._sessions = StoredTable(
            self.spark, f"{folder}/sessions", schema, ["station"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "track": deduplicate_messages(self._arrivals).writeStream.foreachBatch(
                self._merge
            )
        }

    def result(self) -> DataFrame:
        return self._sessions.read().select("station", inline("sessions"))

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sessions.merge(
            materialize(self._spans(batch_df)), self._joined_up, batch_id
        )

    def _spans(self, messages_df: DataFrame) -> DataFrame:
        """Pre-aggregate by station and tumbling window of length ``gap``, since such messages always share a session."""
        time_bucket = floor(unix_micros("received_at") / self._gap_micros).alias("slot")
        aggregations = self._totals(col("received_at"), col("received_at"), lit(1))
        return (
            messages_df.groupBy("station", time_bucket).agg(*aggregations).drop("slot")
        )

    def _joined_up(self, stored_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are at most ``gap`` apart. Elapsed time bounds their count per station."""
        station_window = Window.partitionBy("station").orderBy("first_at", "last_at")
        previous_max_end = F.max("last_at").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        inactivity_micros = unix_micros("first_at") - unix_micros(previous_max_end)
        return self._per_station(
            stored_df.join(intervals_df.select("station"), "station", "left_semi")
            .select("station", inline("sessions"))
            .unionByName(intervals_df)
            .withColumn("starts_session", inactivity_micros > self._gap_micros)
            .withColumn("session", count_if("starts_session").over(station_window))
            .groupBy("station", "session")
            .agg(*self._totals(col("first_at"), col("last_at"), col("messages")))
        )

    @staticmethod
    def _per_station(sessions_df: DataFrame) -> DataFrame:
        """Collect each station's sessions into one row, replaced as a unit because a late message can merge sessions."""
        sorted_sessions = sort_array(
            collect_list(struct("first_at", "last_at", "messages"))
        )
        return sessions_df.groupBy("station").agg(sorted_sessions.alias("sessions"))

    @staticmethod
    def _totals(
        first_at: Column, last_at: Column, message_count: Column
    ) -> list[Column]:
        return [
            F.min(first_at).alias("first_at"),
            F.max(last_at).alias("last_at"),
            F.sum(message_count).alias("messages"),
        ]
