"""Tests for performance and reliability on a cluster: pruning, broadcast size limits and skew handling."""

from __future__ import annotations

import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, when

from nearsky import plans, workspace
from nearsky.operators import joins, ranking, records
from nearsky.plans import network, steps
from nearsky.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_dataframe,
    run_sql,
    values,
)

FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_search_avoids_shuffle_for_small_station_list(spark, awkward_dir):
    plan = get_final_plan(network.nearest_station_join(spark, awkward_dir))
    assert "Exchange" not in plan
    assert "Join" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_small_report_avoids_history_shuffle_and_pushes_down_year_filter(
    spark, configure, awkward_dir
):
    configure({**FORCE_SHUFFLE_CONFIG, "spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(steps.project_report(spark, awkward_dir))
    assert "Exchange hashpartitioning" not in plan
    assert (
        "GreaterThanOrEqual(obs_date,2016-01-01), LessThan(obs_date,2017-01-01)" in plan
    )


def test_daily_history_prunes_unused_columns(spark, awkward_dir):
    daily = records.daily_history(Tables(spark, awkward_dir)["observations"])
    plan = get_final_plan(daily.select("station", "pressure_9am"))
    assert (
        "struct<record_id:bigint,obs_date:string,station:string,pressure_9am:string>"
        in plan
    )
    assert "partial_max_by" in plan
    assert "SortAggregate" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "place_report_all",
        "place_report_from_csv",
        "sample_share_by_state",
        "distance_matrix",
        "report_condition_drift",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, configure, monkeypatch, awkward_dir, name
):
    configure(FORCE_SHUFFLE_CONFIG)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    result = plans.get_jobs()[name](spark, awkward_dir)
    assert_same_rows(result, run_sql(awkward_dir, name))
    assert not any(
        node in get_final_plan(result) for node in ("Broadcast", "CartesianProduct")
    )


def test_broadcast_threshold_uses_measured_string_size(spark, configure, monkeypatch):
    configure(FORCE_SHUFFLE_CONFIG)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)

    def is_broadcast(note):
        df = joins.broadcast_if_small(
            make_dataframe(spark, "id bigint, note string", [(1, note)])
        )
        return "BroadcastHashJoin" in get_final_plan(spark.range(10).join(df, "id"))

    assert is_broadcast("short")
    assert not is_broadcast("long" * 300)


def test_join_lookup_splits_skewed_key_when_joining_aggregate(spark, configure):
    configure(
        {
            **FORCE_SHUFFLE_CONFIG,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    df = spark.range(40_000, numPartitions=8).withColumn(
        "key", when(col("id") % 4 == 0, col("id") % 1_000)
    )
    joined = joins.join_lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined)
    assert (
        joined.filter(col("key").isNull() & (col("count") == 30_000)).count() == 30_000
    )


def test_medians_are_exact_when_group_spans_partitions(spark, configure):
    configure(FORCE_SHUFFLE_CONFIG)
    hot_key_values = [float(n * n % 1_009) for n in range(4_000)] + [7.0] * 2_000
    groups = {"hot": hot_key_values, "odd": [3.0, 1.0, 8.0], None: [2.0, 5.0]}
    rows = [
        (name, value, i)
        for name, members in groups.items()
        for i, value in enumerate(members)
    ]
    df = make_dataframe(spark, "name string, value double, id int", rows)
    numbered = ranking.number_within_groups(df, ["name"], ["value", "id"])
    assert values(numbered.filter(col("name") == "hot"), "position") == list(
        range(6_000)
    )
    medians = dict(
        numbered.groupBy("name").agg(ranking.median_of_numbered("value")).collect()
    )
    assert medians == {
        name: statistics.median(members) for name, members in groups.items()
    }


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_staging_path(spark, "report").startswith(
        f"{checkpoint_dir}/report-"
    )
    assert (
        b"ReliableCheckpointRDD"
        in workspace.materialize(spark.range(3)).rdd.toDebugString()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
