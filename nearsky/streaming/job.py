"""Base class and helpers for streaming jobs: checkpoint and output locations, query startup and triggers."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nearsky.sources import files

STATE_PARTITIONS = 32

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Without a watermark, state is never evicted, so use RocksDB to keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and tables in one shared directory and resumes from it on restart.

    Args:
        spark: The session to run in.
        folder: The root directory for the job's checkpoints and tables.
        state_partitions: The number of state store partitions. It cannot change after the first run, so choose
            it for the eventual state size. Defaults to the session's shuffle partition count if explicitly set,
            and to ``STATE_PARTITIONS`` otherwise.
    """

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._state_partitions = state_partitions

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers keyed by query name, with upstream queries first."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries in the background with a processing-time trigger of ``interval``."""
        return [
            self._start(name, writer.trigger(processingTime=interval))
            for name, writer in self.writers().items()
        ]

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop and return the result."""
        for name, writer in self.writers().items():
            self._start(name, writer.trigger(availableNow=True)).awaitTermination()
        return self.result()

    def once_per_batch(
        self, write_batch: Callable[[DataFrame, int], None]
    ) -> Callable[[DataFrame, int], None]:
        """Wrap ``write_batch`` to skip replays of completed batches. It must overwrite any partial output."""

        def write_once(batch_df: DataFrame, batch_id: int) -> None:
            marker_path = f"{self.folder}/written/{batch_id}"
            if files.exists(self.spark, marker_path):
                _write_noop(batch_df)
            else:
                write_batch(batch_df, batch_id)
                files.mark(self.spark, marker_path)

        return write_once

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        defaults = {**_STATE_SETTINGS, _PARTITIONS_SETTING: str(STATE_PARTITIONS)}
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in defaults.items()
        }
        if self._state_partitions is not None:
            settings[_PARTITIONS_SETTING] = str(self._state_partitions)
        with _QUERY_START_LOCK, _temporary_config(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoints/{name}"
            ).start()


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``message_id``, regardless of how late the duplicates arrive."""
    return messages_df.dropDuplicates(["message_id"])


def _write_noop(batch_df: DataFrame) -> None:
    """Write a batch to the no-op sink so that upstream stateful operators still update their state."""
    batch_df.write.format("noop").mode("overwrite").save()


@contextmanager
def _temporary_config(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session so that a query can copy them at startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
