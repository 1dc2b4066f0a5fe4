"""Test incremental updates, idempotency and failure recovery for stored tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from nearsky.operators import joins, records
from nearsky.plans import upkeep
from nearsky.sources import files
from nearsky.sources.stored import StoredTable, month_partition, read_stored_table
from tests.awkward import make_edge_case_tables
from tests.support import (
    add_input_files,
    assert_same_rows,
    list_data_files,
    make_dataframe,
    run_sql,
    values,
)

JANUARY, FEBRUARY, MARCH = (date(2016, month, 1) for month in (1, 2, 3))


def make_amounts_df(spark, *rows):
    return make_dataframe(spark, "day date, amount bigint", rows)


def add_up(stored, changes):
    return (
        stored.unionByName(changes).groupBy("day").agg(F.sum("amount").alias("amount"))
    )


def open_table(spark, path):
    return StoredTable.open(
        str(path),
        make_amounts_df(spark, (JANUARY, 1), (FEBRUARY, 2)),
        ["day"],
        month_partition("day"),
    )


def fail_at_commit_marker(monkeypatch, when):
    original_mark = files.mark

    def failing_mark(spark, path):
        if when == "after":
            original_mark(spark, path)
        raise InterruptedError

    monkeypatch.setattr(files, "mark", failing_mark)


def count_written_rows(directory):
    return sum(pq.read_metadata(file).num_rows for file in list_data_files(directory))


def test_upsert_writes_one_file_per_affected_partition(spark, tmp_path):
    table = open_table(spark, tmp_path)
    initial_files = list_data_files(tmp_path)
    snapshot_df = table.read()
    table.upsert(make_amounts_df(spark, (FEBRUARY, 20), (MARCH, 30)))
    assert values(open_table(spark, tmp_path).read()) == [
        (JANUARY, 1),
        (FEBRUARY, 20),
        (MARCH, 30),
    ]
    new_files = sorted(set(list_data_files(tmp_path)) - set(initial_files))
    assert [file.parent.name for file in new_files] == ["part=201602", "part=201603"]
    assert values(snapshot_df) == [(JANUARY, 1), (FEBRUARY, 2)]


def test_small_upserts_to_large_table_write_only_changed_rows(spark, tmp_path):
    table = StoredTable.open(
        str(tmp_path), spark.range(20_000).withColumn("version", lit(0)), ["id"]
    )
    expected = dict.fromkeys(range(20_000), 0)
    changed_count = 0
    for version in range(1, 8):
        keys = range(100 * (version % 3), 20_000, 200)
        table.upsert(
            make_dataframe(
                spark, "id bigint, version int", [(key, version) for key in keys]
            )
        )
        expected |= dict.fromkeys(keys, version)
        changed_count += len(keys)
    assert dict(values(read_stored_table(spark, str(tmp_path)))) == expected
    assert count_written_rows(tmp_path) - 20_000 == changed_count
    assert table.folders_in_use() == [
        f"{tmp_path}/rows/change={change_id}" for change_id in range(8)
    ]


def test_upserts_are_appended_until_compaction(spark, tmp_path):
    table = open_table(spark, tmp_path)
    for amount in range(1, 18):
        table.upsert(
            make_amounts_df(spark, (MARCH if amount < 16 else FEBRUARY, amount))
        )
    assert [
        count_written_rows(tmp_path / "rows" / f"change={change_id}")
        for change_id in range(18)
    ] == [2, *[1] * 15, 3, 1]
    assert table.folders_in_use() == [
        f"{tmp_path}/rows/change={change_id}" for change_id in (16, 17)
    ]
    assert values(read_stored_table(spark, str(tmp_path))) == [
        (JANUARY, 1),
        (FEBRUARY, 17),
        (MARCH, 15),
    ]


@pytest.mark.parametrize("when", ["before", "after"])
def test_numbered_merge_applies_exactly_once_despite_failure_before_or_after_commit(
    spark, monkeypatch, tmp_path, when
):
    table = open_table(spark, tmp_path)
    changes_df = make_amounts_df(spark, (FEBRUARY, 20))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_at_commit_marker(patch, when)
        table.merge(changes_df, add_up, number=1)
    for _ in range(2):
        table.merge(changes_df, add_up, number=1)
    assert values(table.read()) == [(JANUARY, 1), (FEBRUARY, 22)]


def test_corrupt_files_from_uncommitted_merge_are_never_read(
    spark, monkeypatch, tmp_path
):
    table = open_table(spark, tmp_path)
    changes_df = make_amounts_df(spark, (FEBRUARY, 20))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_at_commit_marker(patch, "before")
        table.merge(changes_df, add_up)
    # Simulate corruption by truncating an uncommitted file.
    list_data_files(tmp_path / "rows" / "change=1")[0].write_bytes(b"")
    assert values(open_table(spark, tmp_path).read()) == [(JANUARY, 1), (FEBRUARY, 2)]
    table.merge(changes_df, add_up)
    assert values(table.read()) == [(JANUARY, 1), (FEBRUARY, 22)]


def test_upsert_history_is_idempotent(spark, awkward_dir, tmp_path):
    upkeep.upsert_history(spark, awkward_dir, output=str(tmp_path))
    rerun_df = upkeep.upsert_history(spark, awkward_dir, output=str(tmp_path))
    assert_same_rows(rerun_df, run_sql(awkward_dir, "upsert_history"))


def test_stale_feed_does_not_overwrite_newer_history(spark, tmp_path):
    for message_id, received_day, reading in [(1, 20, "2"), (2, 10, "1")]:
        message = (
            message_id,
            datetime(2017, 7, received_day, tzinfo=UTC),
            "2016-01-01",
            "Alder",
            reading,
        )
        data_dir = add_input_files(
            tmp_path / f"feed{message_id}", observation_feed=[message]
        )
        history_df = upkeep.upsert_history(
            spark, data_dir, output=str(tmp_path / "history")
        )
    assert values(history_df, "message_id", "min_temp", "merge_action") == [
        (1, 2, "inserted")
    ]


def test_refresh_place_records_persists_changes_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    changes_df = upkeep.refresh_place_records(spark, awkward_dir, output=str(tmp_path))
    assert set(values(changes_df, "change_kind")) == {"added", "changed"}
    stored_df = read_stored_table(spark, str(tmp_path)).drop(
        "received_at", "message_id"
    )
    assert_same_rows(
        stored_df.join(changes_df, "place_id", "left_semi"),
        changes_df.select(stored_df.columns),
    )
    snapshot = stored_df.toArrow()
    assert (
        upkeep.refresh_place_records(spark, awkward_dir, output=str(tmp_path)).count()
        == 0
    )
    assert_same_rows(
        read_stored_table(spark, str(tmp_path)).drop("received_at", "message_id"),
        snapshot,
    )


def test_incremental_reassignment_matches_full_recompute_with_revised_stations(
    spark, awkward_dir, tmp_path
):
    upkeep.reassign_places(spark, awkward_dir, output=str(tmp_path / "stored"))
    tables = make_edge_case_tables()
    revised_dir = add_input_files(
        tmp_path / "revised",
        places=tables["places"],
        stations=tables["stations_revised"],
    )
    expected = run_sql(revised_dir, "nearest_station_join").select(
        ["place_id", "station", "distance"]
    )
    assert_same_rows(
        read_stored_table(spark, f"{tmp_path}/stored").select(expected.column_names),
        expected,
    )


@pytest.mark.parametrize(
    "observed", ["5", "30"], ids=["weather_changes", "weather_stays"]
)
def test_stale_feed_does_not_overwrite_refreshed_record(spark, tmp_path, observed):
    static_tables = {
        "places": [(1, "Town", "VA", -30.0, 140.0)],
        "stations": [("Alder", -30.0, 140.0)],
    }
    day = str(
        run_sql(
            add_input_files(tmp_path / "places", **static_tables), "assign_random_date"
        )["drawn_day"][0]
    )
    for message_id, received_day, reading in [(1, 20, "30"), (2, 10, "10")]:
        data_dir = add_input_files(
            tmp_path / f"feed{message_id}",
            observations=[(1, day, "Alder", observed, observed)],
            observation_feed=[
                (
                    message_id,
                    datetime(2017, 7, received_day, tzinfo=UTC),
                    day,
                    "Alder",
                    reading,
                    reading,
                )
            ],
            **static_tables,
        )
        changes_df = upkeep.refresh_place_records(
            spark, data_dir, output=f"{tmp_path}/records"
        )
    assert changes_df.count() == 0
    assert values(
        read_stored_table(spark, f"{tmp_path}/records"), "temperature", "message_id"
    ) == [(30, 1)]


def test_bloom_filter_separates_join_candidates_from_unmatched_rows(spark):
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        spark.range(5_000), spark.range(0, 5_000, 50)
    )
    assert values(candidates_df) == list(range(0, 5_000, 50))
    assert unmatched_df.count() == 4_900


@pytest.mark.parametrize("words", [1, 1024], ids=["crowded_filter", "roomy_filter"])
def test_feed_too_large_to_broadcast_is_merged_correctly(
    spark, monkeypatch, tmp_path, words
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_KEY_FILTER_WORDS", words)
    monkeypatch.setattr(records, "_BUSY_STATION_RECORDS", 3)
    observations = [
        (n, f"2016-0{1 + n % 2}-01", f"S{min(n // 2, 80)}", str(n)) for n in range(200)
    ]
    feed = [
        (n, datetime(2017, 7, 1, tzinfo=UTC), "2016-01-01", f"S{n}", "-1")
        for n in range(0, 100, 2)
    ]
    data_dir = add_input_files(
        tmp_path, observations=observations, observation_feed=feed
    )
    assert_same_rows(
        upkeep.upsert_history(spark, data_dir), run_sql(data_dir, "upsert_history")
    )
