"""Test streaming jobs across multiple micro-batches with out-of-order input, restarts and replays."""

from __future__ import annotations

import os
import random
import time
from datetime import UTC, datetime, timedelta

import pytest

from nearsky.plans import streams
from nearsky.sources import files
from nearsky.sources.tables import Tables
from nearsky.streaming.feed import StationSessions
from nearsky.streaming.places import MatchPlacesToFeed
from tests.awkward import make_edge_case_tables
from tests.support import (
    add_input_files,
    assert_same_rows,
    list_data_files,
    read_sorted_lines,
    run_sql,
    values,
)

START = datetime(2017, 7, 1, tzinfo=UTC)
STREAMED_TABLES = {
    streams.stream_place_report: ["places"],
    streams.stream_match_places_to_feed: ["places", "observation_feed"],
    streams.stream_label_feed: ["observation_feed"],
    streams.stream_history_upsert: ["observation_feed"],
    streams.stream_current_place_weather: ["observation_feed"],
    streams.stream_weekly_conditions: ["observation_feed"],
    streams.stream_station_sessions: ["observation_feed"],
}


@pytest.fixture(autouse=True)
def few_state_files(configure):
    """Reduce the number of checkpoint files, since creating them dominates the runtime of small batches."""
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        }
    )


def fail_after_next_commit(monkeypatch):
    """Force a replay by failing a batch after its output is committed but before Spark records the commit."""
    original_mark = files.mark

    def mark_and_fail(spark, path):
        original_mark(spark, path)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(files, "mark", mark_and_fail)


def backdate_file_one_year(path):
    os.utime(path, (time.time() - 366 * 86_400,) * 2)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_ingests_all_files_despite_out_of_order_rows_old_mtimes_and_failure(
    spark, monkeypatch, tmp_path, job
):
    tables = make_edge_case_tables()
    output = str(tmp_path / "output")
    stream_inputs = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    for rows in stream_inputs.values():
        random.Random(4).shuffle(rows)
    data_dir = add_input_files(tmp_path / "tables", **tables)

    for batch_index in range(3):
        add_input_files(
            tmp_path / "tables",
            **{name: rows[batch_index::3] for name, rows in stream_inputs.items()},
        )
        if batch_index == 2:
            for name in stream_inputs:
                backdate_file_one_year(
                    max((tmp_path / "tables" / f"{name}.parquet").iterdir())
                )
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped by the test"
            ):
                fail_after_next_commit(patch)
                job(spark, data_dir, output=output)
        assert_same_rows(
            job(spark, data_dir, output=output), run_sql(data_dir, job.__name__)
        )


def test_report_files_are_appended_and_never_rewritten(spark, tmp_path):
    tables = make_edge_case_tables()
    output = tmp_path / "output"
    places = tables.pop("places")
    data_dir = add_input_files(tmp_path / "tables", places=places[:300], **tables)
    streams.stream_place_report(spark, data_dir, output=str(output))
    initial_report_files = list_data_files(output / "report")
    history_files = list_data_files(output / "history")
    streams.stream_place_report(
        spark,
        add_input_files(tmp_path / "tables", places=places[300:]),
        output=str(output),
    )
    assert history_files and list_data_files(output / "history") == history_files
    assert set(initial_report_files) < set(list_data_files(output / "report"))
    assert read_sorted_lines(output / "report") == sorted(
        run_sql(data_dir, "write_delimited")[0].to_pylist()
    )


def test_invalid_messages_are_quarantined_once_with_raw_text(
    spark, awkward_dir, tmp_path
):
    labelled_df = streams.stream_label_feed(spark, awkward_dir, output=str(tmp_path))
    invalid_df = (
        Tables(spark, awkward_dir)["observation_feed"]
        .distinct()
        .join(labelled_df, "message_id", "left_anti")
    )
    assert invalid_df.count() > 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected").drop("batch"), invalid_df
    )


def test_late_message_merges_sessions_and_exact_two_day_gap_does_not_split_them(
    spark, tmp_path
):
    offsets = [
        timedelta(0),
        timedelta(hours=96),
        timedelta(hours=144, microseconds=1),
        timedelta(hours=48),
    ]
    for message_id, offset in [*enumerate(offsets), (0, offsets[0])]:
        data_dir = add_input_files(
            tmp_path / "tables",
            observation_feed=[(message_id, START + offset, "no day", "Alder")],
        )
    feed_df = Tables(spark, data_dir).stream("observation_feed", files_per_batch=1)
    sessions = (
        StationSessions(feed_df, str(tmp_path / "output"))
        .catch_up()
        .toArrow()
        .sort_by("first_at")
    )
    assert [tuple(row.values())[1:] for row in sessions.to_pylist()] == [
        (START, START + offsets[1], 3),
        (START + offsets[2], START + offsets[2], 1),
    ]


def test_correction_retracts_previous_label_from_weekly_counts(spark, tmp_path):
    for message_id, rain_today in [(1, "Yes"), (2, "No")]:
        message = {
            "message_id": message_id,
            "received_at": START,
            "obs_date": "2016-01-03",
            "station": "Alder",
        }
        data_dir = add_input_files(
            tmp_path / "tables",
            observation_feed=[{**message, "rain_today": rain_today}],
        )
        counts_df = streams.stream_weekly_conditions(
            spark, data_dir, output=str(tmp_path / "output")
        )
    assert values(counts_df) == [(datetime(2015, 12, 28).date(), "Clear Sky", 1, None)]


def test_running_job_ingests_new_files_and_preserves_session_config(spark, tmp_path):
    rows = make_edge_case_tables()
    original_conf = spark.conf.getAll
    places = rows.pop("places")
    tables = Tables(spark, add_input_files(tmp_path / "tables", **rows))
    inputs = (
        tables.stream("places"),
        tables["stations"],
        tables.stream("observation_feed"),
    )
    job = MatchPlacesToFeed(*inputs, f"{tmp_path}/output")
    queries = job.start(interval="1 second")
    try:
        queries[0].processAllAvailable()
        add_input_files(tmp_path / "tables", places=places)
        for query in queries:
            query.processAllAvailable()
        assert_same_rows(
            job.result(), run_sql(tables.folder, "stream_match_places_to_feed")
        )
    finally:
        for query in queries:
            query.stop()
    assert spark.conf.getAll == original_conf


def test_uses_requested_number_of_state_partitions(spark, awkward_dir, tmp_path):
    streams.stream_label_feed(
        spark, awkward_dir, output=str(tmp_path), state_partitions=3
    )
    assert sorted(
        partition.name
        for partition in tmp_path.glob("checkpoints/label/state/0/[0-9]*")
    ) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
