"""Test the physical plan properties that keep jobs efficient at scale."""

from __future__ import annotations

import re

import pytest

from roadpulse.operators.distribution import broadcast_if_small, repartition_small_scan
from roadpulse.plans.catalog import JOBS
from roadpulse.sources.tables import read_table


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "hourly_rollup",
        "late_arrival_profile",
        "travel_time_reliability",
        "speed_anomalies",
        "road_traffic_totals",
        "segment_day_coverage",
        "station_flow_balance",
        "climb_and_elevation_effect",
    ],
)
def test_readings_are_scanned_and_parsed_once_without_python_udfs_or_cross_joins(
    spark, small_data, name
):
    plan = executed_plan(JOBS[name](spark, small_data))
    assert len(re.findall(r"FileScan parquet \[time_text", plan)) == 1
    assert plan.count("RLIKE(time_text") == 1
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


def test_car_reports_use_predicate_pushdown_and_column_pruning(
    spark, small_data, capsys
):
    JOBS["stuck_sensor_runs"](spark, small_data).explain("formatted")
    scan_match = re.search(
        r"PushedFilters: (.*)\nReadSchema: (.*time_text.*)", capsys.readouterr().out
    )
    assert "EqualTo(vehicle_type,31)" in scan_match[1]
    assert "volume" not in scan_match[2] and "received_at" not in scan_match[2]


def test_only_small_lookups_are_marked_for_broadcast(spark, small_data):
    aliases = read_table(spark, small_data, "station_aliases")
    assert broadcast_if_small(aliases) is not aliases
    assert broadcast_if_small(aliases, limit_bytes=100) is aliases


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df
    assert (
        repartition_small_scan(partitioned_df.coalesce(1), "id").rdd.getNumPartitions()
        == parallelism
    )
