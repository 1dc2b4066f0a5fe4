"""Tests that the history is shuffled once, with a partition count that scales with its size."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from nearsky import plans
from nearsky.operators import records
from nearsky.sources.tables import Tables
from tests.support import add_input_files, assert_same_rows, get_final_plan, run_sql

RECORD_COUNT = 240


@pytest.fixture
def history_dir(tmp_path, monkeypatch):
    """Write 60 days for two regular stations and a skewed one with daily revisions. Target eight records per task."""
    monkeypatch.setattr(records, "RECORDS_PER_TASK", 8)
    monkeypatch.setattr(records, "_BUSY_STATION_RECORDS", 100)
    rows = []
    for i in range(RECORD_COUNT):
        day = date(2016, 12, 1) + timedelta(i // 4)
        station = ["Alder", "Birch", "Busy", "Busy"][i % 4]
        measures = [i % 9, 20 + i % 7, i % 3, i % 13, 30, 50 + i % 11, 1010 + i % 5]
        rows.append(
            (i, str(day), station, *map(str, measures), "No" if i % 5 else "Yes")
        )
    return add_input_files(tmp_path, observations=rows)


def assert_one_sized_shuffle(df):
    """Assert one shuffle by station, sized by record count, plus the one that deduplicates the skewed station."""
    shuffles = re.findall(
        r"Exchange \w+\((.*?)\),", re.sub(r"#\d+", "", get_final_plan(df))
    )
    num_partitions = max(
        RECORD_COUNT // 8, df.sparkSession.sparkContext.defaultParallelism
    )
    assert shuffles == [f"station, {num_partitions}", "station, obs_day, 8"]


def assert_job_shuffles_once(spark, data_dir, job_name):
    result = plans.get_jobs()[job_name](spark, data_dir)
    assert_one_sized_shuffle(result)
    assert_same_rows(result, run_sql(data_dir, job_name))


def test_simulate_station_year_shuffles_once(spark, history_dir):
    assert_job_shuffles_once(spark, history_dir, "simulate_station_year")


def test_condition_spells_shuffles_once(spark, history_dir):
    assert_job_shuffles_once(spark, history_dir, "condition_spells")


def capture_feature_input(spark, monkeypatch, data_dir, job_name):
    """Return a model's feature input DataFrame, intercepted before it is materialized."""

    def intercept_materialize(df):
        raise InterruptedError(df)

    monkeypatch.setattr("nearsky.operators.models.materialize", intercept_materialize)
    with pytest.raises(InterruptedError) as exc_info:
        plans.get_jobs()[job_name](spark, data_dir)
    return exc_info.value.args[0]


def test_sunshine_features_use_bounded_partitions(spark, monkeypatch, history_dir):
    assert_one_sized_shuffle(
        capture_feature_input(spark, monkeypatch, history_dir, "learn_missing_sunshine")
    )


def test_rain_labels_add_no_extra_shuffle(spark, monkeypatch, history_dir):
    assert_one_sized_shuffle(
        capture_feature_input(spark, monkeypatch, history_dir, "predict_rain_tomorrow")
    )


def test_station_monthly_climate_shuffles_once(spark, history_dir):
    assert_job_shuffles_once(spark, history_dir, "station_monthly_climate")


def test_fill_from_station_normals_shuffles_once(spark, history_dir):
    assert_job_shuffles_once(spark, history_dir, "fill_from_station_normals")


@pytest.fixture
def heavy_dir(history_dir, tmp_path, configure):
    """Rewrite the history as 12 files of 20 records. At an 8 MB open cost each, all fit in Spark's default split."""
    configure(
        {
            "spark.sql.files.openCostInBytes": "8m",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    for batch in pq.read_table(f"{history_dir}/observations.parquet").to_batches(20):
        add_input_files(tmp_path / "heavy", observations=batch.to_pylist())
    return str(tmp_path / "heavy")


def count_records_per_partition(df):
    return [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def run_on_small_splits(spark, monkeypatch, data_dir, job_name):
    """Return a job's result, asserting that each input partition of its history shuffle holds two files."""
    ready_to_shuffle = records._ready_to_shuffle
    partition_sizes = []

    def spy_ready_to_shuffle(observations, *steps):
        partition_sizes.extend(count_records_per_partition(observations))
        return ready_to_shuffle(observations, *steps)

    with monkeypatch.context() as patch:
        patch.setattr(records, "_ready_to_shuffle", spy_ready_to_shuffle)
        result = plans.get_jobs()[job_name](spark, data_dir)
    assert partition_sizes == [40] * 6
    return result


def test_learn_missing_sunshine_reads_small_splits(
    spark, monkeypatch, history_dir, heavy_dir
):
    result = run_on_small_splits(
        spark, monkeypatch, heavy_dir, "learn_missing_sunshine"
    )
    assert_same_rows(
        result, plans.get_jobs()["learn_missing_sunshine"](spark, history_dir)
    )


@pytest.mark.parametrize(
    ("split", "loads"), [("1g", [40] * 6), ("134217728", [40] * 6), ("4MB", [20] * 12)]
)
def test_small_splits_respect_lower_limit_and_preserve_session_config(
    spark, configure, heavy_dir, split, loads
):
    configure({"spark.sql.files.maxPartitionBytes": split})
    tables = Tables(spark, heavy_dir)
    original_conf = spark.conf.getAll
    history = tables.history()
    assert count_records_per_partition(history) == loads
    assert_same_rows(history, tables["observations"])
    assert history.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_small_splits_support_predicate_pushdown_and_column_pruning(
    spark, configure, heavy_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        Tables(spark, heavy_dir)
        .history()
        .filter("station = 'Alder'")
        .select("sunshine")
    )
    assert "EqualTo(station,Alder)" in plan
    assert "struct<station:string,sunshine:string>" in plan
    assert "Union" not in plan


def test_small_splits_inherit_session_config(spark, tmp_path, history_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    # A builder leaves a setting like this in the session config when it reuses a running session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "3g"
    )
    # The corrupt file is synthetic test data.
    (tmp_path / "observations.parquet" / "broken.parquet").write_text("not a table")
    assert Tables(session, history_dir).history().count() == RECORD_COUNT


def test_predict_rain_tomorrow_reads_small_splits(
    spark, monkeypatch, history_dir, heavy_dir
):
    result = run_on_small_splits(spark, monkeypatch, heavy_dir, "predict_rain_tomorrow")
    assert_same_rows(
        result, plans.get_jobs()["predict_rain_tomorrow"](spark, history_dir)
    )


@pytest.mark.parametrize("name", ["station_monthly_climate", "daily_history"])
def test_daily_and_monthly_aggregations_read_small_splits(
    spark, monkeypatch, heavy_dir, name
):
    assert_same_rows(
        run_on_small_splits(spark, monkeypatch, heavy_dir, name),
        run_sql(heavy_dir, name),
    )


def test_fill_from_station_normals_reads_small_splits(spark, monkeypatch, heavy_dir):
    result = run_on_small_splits(
        spark, monkeypatch, heavy_dir, "fill_from_station_normals"
    )
    assert_same_rows(result, run_sql(heavy_dir, "fill_from_station_normals"))
