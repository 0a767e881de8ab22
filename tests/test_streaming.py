"""Test failure recovery and ingestion from a watched folder for the streaming jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from roadpulse.plans.live import feeds
from roadpulse.sources.intake import ChangedInputError
from roadpulse.sources.tables import Inputs
from tests.support import (
    A,
    B,
    C,
    make_arrow_table,
    assert_same_rows,
    parse_datetime,
    run_reference_query,
    make_reading,
    collect_sorted_rows,
    stopping_at_commit,
    make_tar_gz,
    write_files,
)

LINE = f"2020/03/09 07:00,{A},{B},31,90,10\n"


@pytest.fixture
def deliver(spark, empty_data, tmp_path):
    """Provide a helper that writes readings to a watched folder, runs a job and returns its result."""
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def write_and_run(job, *rows):
        pq.write_table(
            make_arrow_table("readings", rows),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )
        return job(spark, empty_data, str(tmp_path / "out"), feed=str(feed_dir))

    return write_and_run


@pytest.mark.parametrize(
    "job, committed",
    [
        (feeds.stream_hourly_features, False),
        (feeds.stream_hourly_features, True),
        (feeds.stream_slot_files, True),
        (feeds.stream_drop_resends, False),
        (feeds.stream_segment_status, False),
        (feeds.stream_sliding_speed, True),
        (feeds.stream_congestion_alerts, True),
        (feeds.stream_queue_tail_warnings, True),
    ],
)
def test_failure_before_or_after_commit_does_not_lose_or_duplicate_rows(
    spark, awkward_data, tmp_path, job, committed
):
    with stopping_at_commit(1, committed=committed):
        job(spark, awkward_data, str(tmp_path), batches=4)
    resumed_df = job(spark, awkward_data, str(tmp_path))
    assert_same_rows(resumed_df, run_reference_query(job.__name__, awkward_data))


@pytest.mark.parametrize(
    "job, table, order",
    [
        (feeds.stream_hourly_features, "readings", "time_text"),
        (feeds.stream_drop_resends, "readings", "volume"),
        (feeds.stream_sliding_speed, "readings", "received_at"),
        (feeds.stream_congestion_alerts, "readings", "received_at"),
        (feeds.stream_slot_files, "unpacked_files", "file_path"),
    ],
)
def test_incremental_runs_match_single_full_run(
    spark, awkward_data, tmp_path, job, table, order
):
    rows = pq.read_table(f"{awkward_data}/{table}.parquet").sort_by(order)
    data = Inputs(awkward_data, {table: str(tmp_path / "table")})
    chunk_size = len(rows) // 3 + 1
    (tmp_path / "table").mkdir()
    for chunk_ids, batch_count in (((0, 1), 1), ((2,), 2), ((), 4)):
        for chunk_id in chunk_ids:
            pq.write_table(
                rows.slice(chunk_id * chunk_size, chunk_size),
                tmp_path / f"table/{chunk_id}.parquet",
            )
        result = job(spark, data, str(tmp_path), batches=batch_count)
    assert_same_rows(result, run_reference_query(job.__name__, awkward_data))
    assert not list(tmp_path.glob("intake/staged/*"))


def test_restart_rejects_changed_source_and_out_of_order_rows(
    spark, make_data, tmp_path
):
    job = feeds.stream_queue_tail_warnings
    output_dir = str(tmp_path / "out")
    job(spark, make_data(readings=[make_reading()]), output_dir)
    with pytest.raises(ChangedInputError, match="fed from"):
        job(spark, make_data(), output_dir, feed=str(tmp_path))
    with pytest.raises(ChangedInputError, match="received before"):
        job(
            spark,
            make_data(readings=[make_reading(), make_reading(delay=9)]),
            output_dir,
        )


def test_replay_leaves_session_config_unchanged(spark, make_data):
    original_conf = spark.conf.getAll
    feeds.stream_sliding_speed(spark, make_data(readings=[make_reading()]))
    assert spark.conf.getAll == original_conf


def test_late_reading_merges_two_congestion_episodes_into_one_alert(
    spark, deliver, tmp_path
):
    def make_slow_reading(time, delay=5):
        return make_reading(f"2020/03/08 {time}", speed=30.0, delay=delay)

    job = feeds.stream_congestion_alerts
    assert (
        collect_sorted_rows(
            deliver(job, make_slow_reading("01:50"), make_slow_reading("02:10"))
        )
        == []
    )
    expected_alert = (
        f"{A}-{B}",
        parse_datetime("2020-03-08 01:50"),
        parse_datetime("2020-03-08 02:10"),
        3,
        30.0,
    )
    assert collect_sorted_rows(deliver(job, make_slow_reading("02:00", delay=60))) == [
        expected_alert
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/ongoing/batch=1"))
    ) == [expected_alert]
    assert collect_sorted_rows(
        deliver(job, make_reading("2020/03/08 03:20", delay=1))
    ) == [expected_alert]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out/alerts"))) == [
        (*expected_alert, 2)
    ]


def test_watermark_keeps_readings_within_allowed_lateness(spark, deliver, tmp_path):
    job = feeds.stream_sliding_speed
    early_reading = make_reading("2020/03/09 09:00", delay=-60)
    deliver(job, early_reading)
    deliver(job, early_reading)
    windows = deliver(
        job,
        make_reading("2020/03/09 07:00", delay=60),
        make_reading(delay=61, volume=99),
    )
    assert collect_sorted_rows(windows, "readings") == [(1,)] * 3 + [(2,)] * 3
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/set_aside")), "volume"
    ) == [(99,)]


def test_warning_is_emitted_in_same_batch_as_matching_reading(deliver):
    job = feeds.stream_queue_tail_warnings
    speed_columns = ("fast_speed", "slow_speed")
    assert (
        collect_sorted_rows(
            deliver(job, make_reading(start=B, end=C, speed=30.0, delay=-60))
        )
        == []
    )
    assert collect_sorted_rows(
        deliver(job, make_reading(speed=90.0, delay=60)), *speed_columns
    ) == [(90.0, 30.0)]
    assert collect_sorted_rows(
        deliver(job, make_reading(speed=95.0, delay=60)), *speed_columns
    ) == [(95.0, 30.0)]


def test_new_slot_files_are_ingested_exactly_once(spark, empty_data, tmp_path):
    for file_number in (1, 2):
        write_files(tmp_path, {f"in/d1/20200309/{file_number}.csv": LINE + "oops"})
        hourly_df = feeds.stream_slot_files(
            spark, empty_data, str(tmp_path), feed=str(tmp_path / "in")
        )
        assert collect_sorted_rows(hourly_df, "readings") == [(file_number,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "file_path", "line"
    ) == [
        ("in/d1/20200309/1.csv", "oops"),
        ("in/d1/20200309/2.csv", "oops"),
    ]


def test_new_archives_are_ingested_exactly_once(spark, empty_data, tmp_path):
    payload = make_tar_gz([("20200309/a.csv", LINE)])
    write_files(
        tmp_path, {"in/d0/20200309.tar.gz": payload[:30], "in/d0/20200310.tar.gz": b""}
    )
    for archive_number in (1, 2):
        write_files(tmp_path, {f"in/d{archive_number}/20200309.tar.gz": payload})
        os.utime(tmp_path / f"in/d{archive_number}/20200309.tar.gz", (0, 0))
        daily_df = feeds.stream_ingest_archives(
            spark, empty_data, str(tmp_path), feed=f"{tmp_path}/in"
        )
        assert collect_sorted_rows(daily_df, "archives", "readings") == [
            (archive_number, archive_number)
        ]
    empty_archives_df = spark.read.parquet(str(tmp_path / "empty"))
    assert collect_sorted_rows(empty_archives_df, "file_path", "problem") == [
        ("in/d0/20200310.tar.gz", "unreadable")
    ]


def test_sliding_windows_span_midnight_and_rewrite_only_affected_partitions(
    deliver, tmp_path
):
    job = feeds.stream_sliding_speed
    deliver(
        job,
        make_reading("2020/03/02 12:00"),
        make_reading("2020/03/09 23:55", speed=60.0),
    )
    windows = deliver(job, make_reading("2020/03/10 00:04", speed=80.0, volume=None))
    assert collect_sorted_rows(windows, "window_start", "readings", "volume", "speed")[
        3:
    ] == [
        (parse_datetime("2020-03-09 23:45"), 1, 10, 60.0),
        (parse_datetime("2020-03-09 23:50"), 2, 10, 70.0),
        (parse_datetime("2020-03-09 23:55"), 2, 10, 70.0),
        (parse_datetime("2020-03-10 00:00"), 1, 0, 80.0),
    ]
    assert [
        partition.name for partition in tmp_path.glob("out/windows/*/merged/p*")
    ] == ["part=2020-03-09"]
    assert not list(tmp_path.glob("out/checkpoints/*/state"))


def test_late_readings_are_appended_without_rewriting_daily_partition(
    deliver, tmp_path
):
    job = feeds.stream_drop_resends
    initial_rows = [
        make_reading(),
        make_reading(),
        make_reading(volume=None),
        make_reading(time=None),
        make_reading(start=None),
    ]
    deliver(job, *initial_rows)
    deliver(job)
    deliver(
        job,
        *initial_rows,
        make_reading("2020-3-9 7:00:00"),
        make_reading(volume=11),
        make_reading(volume=11),
    )
    result = deliver(
        job, make_reading(volume=None), make_reading(volume=11), make_reading(volume=12)
    )
    assert collect_sorted_rows(result, "volume") == [(None,), (10,), (11,), (12,)]
    output_files = tmp_path.glob("out/readings/*/*/*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in output_files) == 4
