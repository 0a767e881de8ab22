"""Test that the amount of data per Spark task stays small as the input grows."""

from __future__ import annotations

import datetime as dt
import shutil
import uuid

import pyarrow.parquet as pq
import pytest

from roadpulse.operators import distribution
from roadpulse.plans.catalog import JOBS
from roadpulse.streaming.rollups import HourlyRollup
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_datetime,
    run_reference_query,
    make_reading,
)


def format_slot_time(slot_index):
    return f"{parse_datetime('2020-03-01') + dt.timedelta(minutes=5 * slot_index):%Y/%m/%d %H:%M}"


@pytest.fixture
def large_data(spark, make_data, monkeypatch):
    """Write readings and lower ``TASK_BYTES`` so they need more than ``high_task_count`` tasks."""
    data = make_data()
    rows = [
        make_reading(format_slot_time(n), speed=30.0 + n // 7 % 50, volume=n % 97)
        for n in range(6000)
    ]
    table = make_arrow_table("readings", rows + rows[-50:])
    pq.write_table(table, f"{data}/readings.parquet", row_group_size=100)
    size_bytes = distribution.size_in_bytes(
        spark.read.parquet(f"{data}/readings.parquet")
    )
    monkeypatch.setattr(
        distribution,
        "TASK_BYTES",
        size_bytes // (high_task_count(spark) + 1),
        raising=False,
    )
    return data


def high_task_count(spark):
    return 3 * max(
        spark.sparkContext.defaultParallelism,
        distribution.get_shuffle_partitions(spark),
    )


def check_job_and_count_tasks(spark, job_name, data):
    """Verify a job's result and return the sorted task counts of its non-streaming stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        assert_same_rows(
            JOBS[job_name](spark, data), run_reference_query(job_name, data)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sorted(stage.numCompletedTasks for stage in stages if stage)


def test_duplicate_readings_are_scanned_and_grouped_in_small_tasks(spark, large_data):
    assert check_job_and_count_tasks(spark, "repeated_reading_report", large_data)[
        -2
    ] > high_task_count(spark)


def test_overlapping_short_scans_restore_config_on_last_exit(spark):
    original_conf = spark.conf.getAll
    first_context = distribution.short_scans(spark)
    first_context.__enter__()
    with distribution.short_scans(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(
            distribution.TASK_BYTES
        )
    assert spark.conf.getAll == original_conf


def test_stored_feed_is_split_into_micro_batches_in_small_tasks(spark, large_data):
    assert check_job_and_count_tasks(spark, "stream_segment_status", large_data)[
        -1
    ] > high_task_count(spark)


def test_large_backlog_is_aggregated_in_small_tasks(
    spark, large_data, tmp_path, monkeypatch
):
    original_store = HourlyRollup._store
    partition_counts = []

    def count_partitions_and_store(rollup, readings, batch_id):
        partition_counts.append(readings.rdd.getNumPartitions())
        original_store(rollup, readings, batch_id)

    monkeypatch.setattr(HourlyRollup, "_store", count_partitions_and_store)
    shutil.copy(f"{large_data}/readings.parquet", tmp_path)
    hourly_df = JOBS["stream_hourly_features"](spark, large_data, feed=str(tmp_path))
    assert_same_rows(
        hourly_df, run_reference_query("stream_hourly_features", large_data)
    )
    assert min(partition_counts) > high_task_count(spark)


@pytest.mark.parametrize("name", ["stuck_sensor_runs", "congestion_episodes"])
def test_slots_are_grouped_in_small_tasks(spark, large_data, name):
    assert check_job_and_count_tasks(spark, name, large_data)[-1] > high_task_count(
        spark
    )


def test_stuck_sensor_runs_are_merged_across_multiple_day_boundaries(spark, make_data):
    slot_ranges = [(285, 291), (575, 1153), (1437, 1442), (1725, 1728), (1729, 1733)]
    data = make_data(
        readings=[
            make_reading(format_slot_time(n))
            for bounds in slot_ranges
            for n in range(*bounds)
        ]
    )
    stuck_runs_df = JOBS["stuck_sensor_runs"](spark, data)
    assert sorted(row.slots for row in stuck_runs_df.collect()) == [6, 578]
    assert_same_rows(stuck_runs_df, run_reference_query("stuck_sensor_runs", data))
