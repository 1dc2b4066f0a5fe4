"""Jobs that enrich places with weather data, where places, messages or both are streaming inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from nearsky.operators import records, report
from nearsky.operators.joins import broadcast_if_small, force_shuffle_join
from nearsky.operators.nearest import StationSearch, join_nearest_station
from nearsky.operators.places import PLACE_POINT, with_random_day
from nearsky.operators.records import STATION_DAY_KEY, WEATHER_COLUMNS
from nearsky.operators.upkeep import VERSION_COLUMNS, newer_than_stored
from nearsky.settings import DEFAULT_SETTINGS, Settings
from nearsky.sources import files
from nearsky.sources.report_files import FIELDS, write_report
from nearsky.sources.stored import StoredTable
from nearsky.sources.tables import file_stream_reader
from nearsky.streaming.job import StreamJob, deduplicate_messages


def _extract_message_weather(feed: DataFrame, settings: Settings) -> DataFrame:
    labelled_df = records.label(records.parse_valid_messages(feed), settings)
    return labelled_df.select(
        *STATION_DAY_KEY,
        "received_at",
        "message_id",
        *records.weather_columns(settings),
    )


class PlaceReport(StreamJob):
    """Append report lines for incoming places to ``report``, and the same lines with place IDs to ``records``.

    Observations for the sampled year are parsed once, on the first run, and stored in ``history``.
    """

    _SCHEMA = ", ".join(["place_id bigint", *(f"{name} string" for name in FIELDS)])

    def __init__(
        self,
        places: DataFrame,
        stations: DataFrame,
        observations: DataFrame,
        station_codes: DataFrame,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(places.sparkSession, folder)
        self._places = with_random_day(places.select(PLACE_POINT), settings)
        self._search = StationSearch(stations)
        self._station_codes = station_codes
        self._settings = settings
        history_df = report.prepare_report_records(
            records.filter_valid_station_days(
                records.filter_sampled_year(observations, settings)
            ),
            settings,
        )
        if not files.exists(self.spark, f"{folder}/history-done"):
            files.replace_table(history_df, f"{folder}/history")
            files.mark(self.spark, f"{folder}/history-done")
        self._history = self.spark.read.schema(history_df.schema).parquet(
            f"{folder}/history"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "report": self._places.writeStream.foreachBatch(
                self.once_per_batch(self._write)
            )
        }

    def result(self) -> DataFrame:
        output_df = files.read_parquet_if_present(
            self.spark, f"{self.folder}/records", self._SCHEMA
        )
        return output_df.select("place_id", *FIELDS)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        place_lines_df = report.build_place_lines(
            self._search.join(batch_df), self._station_codes
        )
        joined_df = force_shuffle_join(self._history).join(
            broadcast_if_small(place_lines_df), STATION_DAY_KEY
        )
        report_df = report.format_report(joined_df, self._settings, keep=["place_id"])
        output_df = files.replace_table(
            report_df, f"{self.folder}/records/batch={batch_id}"
        )
        write_report(output_df.select(FIELDS), f"{self.folder}/report/batch={batch_id}")


class CurrentPlaceWeather(StreamJob):
    """Maintain each place's current weather from the latest message of its nearest station.

    Places are assigned to stations once. Each batch then updates one row per station rather than one
    per place, and ``result`` joins the two stored tables.
    """

    def __init__(
        self,
        places: DataFrame,
        stations: DataFrame,
        feed: DataFrame,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(feed.sparkSession, folder)
        self._messages = _extract_message_weather(feed, settings)
        self._current = StoredTable(
            self.spark, f"{folder}/current", self._messages.schema, ["station"]
        )
        assignments_df = join_nearest_station(
            places.select(PLACE_POINT), stations
        ).select("place_id", "station")
        self._assigned = StoredTable.open(
            f"{folder}/assigned", assignments_df, ["place_id"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"update": self._messages.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        current_weather_df = self._assigned.read().join(self._current.read(), "station")
        return current_weather_df.select(
            "place_id", *STATION_DAY_KEY, "message_id", *WEATHER_COLUMNS
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._current.merge(batch_df, self._newest_per_station, batch_id)

    @staticmethod
    def _newest_per_station(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return newer_than_stored(
            stored_df,
            incoming_df,
            key=["station"],
            version=["obs_day", *VERSION_COLUMNS],
        )


class MatchPlacesToFeed(StreamJob):
    """Join places to messages by station-day, regardless of arrival order, and append each pair to ``matches``.

    One query assigns a station and day to incoming places and stages them in ``waiting``. A second runs
    a stream-stream join with the feed. To mitigate skew, the join key is salted into a ``num_salts`` by
    ``num_salts`` grid. Each place is replicated across one row and each message across one column, so every
    pair matches exactly once and no task holds all the places or all the messages of a hot key.
    ``num_salts`` must stay the same across restarts.
    """

    _WAITING_SCHEMA = "place_id bigint, station string, obs_day date"

    def __init__(
        self,
        places: DataFrame,
        stations: DataFrame,
        feed: DataFrame,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        num_salts: int = 4,
        state_partitions: int | None = None,
    ):
        super().__init__(places.sparkSession, folder, state_partitions)
        self._places = with_random_day(places.select(PLACE_POINT), settings)
        self._search = StationSearch(stations)

        # An interrupted batch is rewritten on retry, so its files may disappear and its places may be duplicated.
        reader = file_stream_reader(self.spark, self._WAITING_SCHEMA).option(
            "ignoreMissingFiles", True
        )
        staged_places_df = reader.parquet(f"{folder}/waiting/*").dropDuplicates(
            ["place_id"]
        )
        messages_df = _extract_message_weather(
            records.filter_sampled_year(feed, settings), settings
        ).drop("received_at")
        all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
        salted_places_df = staged_places_df.withColumns(
            {"row": pmod(xxhash64("place_id"), lit(num_salts)), "column": all_salts}
        )
        salted_messages_df = deduplicate_messages(messages_df).withColumns(
            {"row": all_salts, "column": pmod(xxhash64("message_id"), lit(num_salts))}
        )
        joined_df = salted_places_df.join(
            salted_messages_df, [*STATION_DAY_KEY, "row", "column"]
        )
        self._matches = joined_df.select(
            "place_id", "message_id", *STATION_DAY_KEY, *WEATHER_COLUMNS
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "assign": self._places.writeStream.foreachBatch(
                self.once_per_batch(self._assign)
            ),
            "match": self._matches.writeStream.format("parquet").option(
                "path", f"{self.folder}/matches"
            ),
        }

    def result(self) -> DataFrame:
        return files.read_parquet_if_present(
            self.spark, f"{self.folder}/matches", self._matches.schema
        )

    def _assign(self, batch_df: DataFrame, batch_id: int) -> None:
        assignments_df = self._search.join(batch_df).select(
            "place_id", *STATION_DAY_KEY
        )
        files.replace_table(assignments_df, f"{self.folder}/waiting/batch-{batch_id}")
