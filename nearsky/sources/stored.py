"""A keyed Parquet table with crash-safe, exactly-once upserts whose cost scales roughly with the changed data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit, month, year
from pyspark.sql.types import StructField, StructType

from nearsky.operators.joins import (
    fits_broadcast,
    force_shuffle_join,
    split_by_bloom_filter,
)
from nearsky.operators.ranking import first_per_group
from nearsky.sources import files
from nearsky.workspace import materialize

CHANGE, PART = "change", "part"
COMPACT_AFTER = 16
_SNAPSHOT_SUFFIX = ".whole"


def month_partition(day: str | Column) -> Column:
    """Return a monthly partition key as a yyyyMM integer, such as 201603."""
    return year(day) * 100 + month(day)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the stored table at ``path``. Later commits do not affect the result."""
    if not _count_commits(spark, path):
        raise FileNotFoundError(f"there is no stored table at {path}")
    schema = spark.read.parquet(f"{path}/columns").schema
    return StoredTable(
        spark, path, schema, [field.name for field in schema if field.metadata["key"]]
    ).read()


def _count_commits(spark: SparkSession, path: str) -> int:
    return files.count_entries(spark, f"{path}/log/done")


class StoredTable:
    """A versioned, merge-on-read Parquet table in which the latest row per key wins. Supports one writer at a time.

    Each version is written under ``<path>/rows`` and then committed by a marker in ``<path>/log/done``.
    A failure before the marker is written leaves the table unchanged. Once ``COMPACT_AFTER`` versions are
    active, the next commit compacts the table into a full snapshot, from which later reads start.
    Committed data is never deleted. The empty Parquet table ``<path>/columns`` stores the schema and
    primary key for ``read_stored_table``.

    Args:
        spark: The session used to read the table.
        path: The table's root directory.
        schema: The table schema.
        key: The primary key columns, which must not be null.
        partition: An integer expression used for partition pruning, such as ``month_partition``. It must be
            constant for a given key. The file count scales with data volume whether or not this is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = list(key)
        self._partition = (lit(0) if partition is None else partition).alias(PART)

    @classmethod
    def open(
        cls,
        path: str,
        initial_df: DataFrame,
        key: Sequence[str],
        partition: Column | None = None,
        laid_out: bool = False,
    ) -> StoredTable:
        """Open the table at ``path``, initializing it from ``initial_df`` if it does not exist.

        Set ``laid_out`` to skip the shuffle when the data is already balanced, with few table partitions per task.
        """
        table = cls(initial_df.sparkSession, path, initial_df.schema, key, partition)
        if not _count_commits(initial_df.sparkSession, path):
            table._write(initial_df, 0, whole=True, laid_out=laid_out)
        return table

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to ``partitions``."""
        versions = self._changes_in_use()
        if not versions:
            return files.empty_dataframe(self._spark, self._schema)
        snapshot_df = self._load(versions[:1], partitions)
        if len(versions) == 1:
            return snapshot_df.select(self._schema.names)
        updates_df = self._load(versions[1:], partitions)
        return self._overlay(
            snapshot_df,
            first_per_group(updates_df, self._key, [desc(CHANGE)]),
            updates_df.select(self._key),
        )

    def folders_in_use(self) -> list[str]:
        """Return the directories of the active versions. A retention policy may delete those of older versions."""
        return [self._folder(version) for version in self._changes_in_use()]

    def parts_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition values of ``df``. Partitions are date-based, so the result is small."""
        return [
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        ]

    def merge(
        self,
        source_df: DataFrame,
        compute_updates: Callable[[DataFrame, DataFrame], DataFrame],
        number: int | None = None,
    ) -> None:
        """Upsert the result of ``compute_updates``, unless version ``number`` is already committed.

        ``compute_updates`` receives the existing rows of the affected partitions, followed by ``source_df``.
        Versions are numbered consecutively from 0, like streaming batch IDs. ``source_df`` is evaluated
        twice, so it should be cheap to compute or materialized.
        """
        commit_count = _count_commits(self._spark, self._path)
        if commit_count == 0:
            self.replace_parts(lambda: compute_updates(self.read(), source_df), 0)
        elif number is None or number >= commit_count:
            self.upsert(
                materialize(
                    compute_updates(self.read(self.parts_of(source_df)), source_df)
                )
            )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows by key. ``updates_df`` must be materialized and have one row per key."""
        active_versions = self._changes_in_use()
        if 0 < len(active_versions) < COMPACT_AFTER:
            self._write(updates_df, active_versions.stop, whole=False)
        else:
            self._write(
                self._overlay(self.read(), updates_df, updates_df.select(self._key)),
                active_versions.stop,
                whole=True,
            )

    def replace_parts(self, build_rows: Callable[[], DataFrame], number: int) -> None:
        """Overwrite the partitions present in ``build_rows()``, unless version ``number`` is already committed.

        This rewrites the whole table, so it is intended for initial loads and small aggregate tables.
        """
        commit_count = _count_commits(self._spark, self._path)
        if number >= commit_count:
            df = build_rows()
            if commit_count:
                df = materialize(df.select(self._schema.names))
                df = df.union(
                    self.read().filter(~self._partition.isin(self.parts_of(df)))
                )
            self._write(df, number, whole=True)

    def _changes_in_use(self) -> range:
        """Return the active versions: the latest full snapshot and all subsequent commits."""
        commit_count = _count_commits(self._spark, self._path)
        markers = files.entry_names(
            self._spark, f"{self._path}/log/done", f"*{_SNAPSHOT_SUFFIX}"
        )
        snapshot_versions = [
            version
            for name in markers
            if (version := int(name.removesuffix(_SNAPSHOT_SUFFIX))) < commit_count
        ]
        if commit_count and not snapshot_versions:
            raise ValueError(
                f"the stored table at {self._path} has an earlier layout and must be built again"
            )
        return range(max(snapshot_versions, default=0), commit_count)

    def _overlay(
        self, base_df: DataFrame, updates_df: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        """Anti-join ``base_df`` with ``keys_df`` and union ``updates_df``, shuffling only candidate matches."""
        if fits_broadcast(keys_df):
            unchanged_df = base_df.join(broadcast(keys_df), self._key, "left_anti")
        else:
            candidates_df, unmatched_df = split_by_bloom_filter(
                base_df, keys_df.to(base_df.select(self._key).schema.toNullable())
            )
            unchanged_df = unmatched_df.unionByName(
                candidates_df.join(force_shuffle_join(keys_df), self._key, "left_anti")
            )
        return unchanged_df.select(self._schema.names).union(
            updates_df.select(self._schema.names)
        )

    def _load(
        self, versions: Iterable[int], partitions: Sequence[int] | None
    ) -> DataFrame:
        schema = (
            StructType(list(self._schema)).add(CHANGE, "integer").add(PART, "integer")
        )
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._path}/rows"
        )
        df = reader.parquet(*map(self._folder, versions))
        return df if partitions is None else df.filter(col(PART).isin(list(partitions)))

    def _write(
        self, df: DataFrame, number: int, whole: bool, laid_out: bool = False
    ) -> None:
        """Write and commit version ``number``, marking it as a full snapshot if ``whole`` is set.

        Rebalancing produces one file per small partition and splits large partitions across tasks.
        """
        df = df.select(*self._schema.names, self._partition)
        balanced_df = df if laid_out else df.hint("rebalance", PART)
        writer = files.get_overwrite_writer(
            balanced_df, self._folder(number), "parquet", partition_by=PART
        )
        writer.option("partitionOverwriteMode", "static").save()
        if number == 0:
            fields = [
                StructField(
                    field.name, field.dataType, True, {"key": field.name in self._key}
                )
                for field in self._schema
            ]
            files.replace_table(
                files.empty_dataframe(self._spark, StructType(fields)),
                f"{self._path}/columns",
            )
        files.mark(
            self._spark,
            f"{self._path}/log/done/{number}{_SNAPSHOT_SUFFIX if whole else ''}",
        )

    def _folder(self, version: int) -> str:
        return f"{self._path}/rows/{CHANGE}={version}"
