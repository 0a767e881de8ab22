from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from roadpulse.functions import stations, times
from roadpulse.functions.measures import speed_class
from roadpulse.operators.cleaning import clean
from roadpulse.plans.features.yearly import clean_readings
from roadpulse.schemas import MissingColumnsError
from roadpulse.sources.tables import Inputs, read_table
from tests.awkward import BAD_TIMES
from tests.support import (
    A,
    B,
    C,
    D,
    make_arrow_table,
    parse_datetime,
    make_reading,
    collect_sorted_rows,
)


def evaluate(spark, column_fn, values, sql_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_parses_all_supported_timestamp_formats(spark):
    time_strings = ["2020/01/05 07:35", "2020/1/5 7:35", "2020-01-05 07:35:00"]
    assert (
        evaluate(spark, times.parse_reading_time, time_strings)
        == [parse_datetime("2020-01-05 07:35")] * 3
    )


def test_malformed_timestamps_parse_to_null(spark):
    assert evaluate(spark, times.parse_reading_time, BAD_TIMES) == [None] * len(
        BAD_TIMES
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    def apply_to_gap_timestamp(column_fn):
        return evaluate(
            spark,
            lambda text: column_fn(times.parse_reading_time(text)),
            ["2020/03/08 02:34:56"],
        )[0]

    assert apply_to_gap_timestamp(times.slot_start) == parse_datetime(
        "2020-03-08 02:30"
    )
    assert apply_to_gap_timestamp(times.hour_start) == parse_datetime(
        "2020-03-08 02:00"
    )
    round_trip = apply_to_gap_timestamp(
        lambda ts: times.from_epoch_seconds(times.epoch_seconds(ts))
    )
    assert round_trip == parse_datetime("2020-03-08 02:34:56")


def test_invalid_compact_dates_parse_to_null(spark):
    dates = evaluate(
        spark, times.parse_compact_date, [20200229, 20210229, 202005, None], "int"
    )
    assert dates == [dt.date(2020, 2, 29), None, None, None]


def test_middle_speed_class_includes_both_boundaries(spark):
    speeds = [-1.0, 49.99, 50.0, 80.0, 80.01, float("nan"), None]
    assert evaluate(spark, speed_class, speeds, "double") == [0, 0, 1, 1, 2, None, None]


def test_derives_length_elevation_and_direction_from_segment_name(spark):
    segments = [
        "01F0467S-01H0511S",
        "01H0200N-01F0155N",
        "05F0438N-05FR143N",
        "01F-100S-01F0100S",
    ]
    assert evaluate(spark, stations.length_km, segments) == [4.4, 4.5, None, None]
    assert evaluate(spark, stations.high_flag, segments) == [1, 1, 0, 0]
    assert evaluate(spark, stations.direction_flag, segments) == [0, 1, 1, 0]


def test_invalid_rows_are_quarantined_with_first_failed_check(
    spark, make_data, tmp_path
):
    data = make_data(
        readings=[
            make_reading(volume=0, speed=-5.0),
            make_reading("noon", start=None, speed=0.0, volume=1),
            make_reading(start="01F01S", speed=0.0, volume=2),
            make_reading(end="03F0150S", kind=None, volume=3),
            make_reading(speed=float("nan"), kind=None, volume=4),
            make_reading(kind=None, volume=5),
        ]
    )
    valid_df = clean_readings(spark, data, str(tmp_path))
    assert collect_sorted_rows(valid_df, "segment", "speed") == [(f"{A}-{B}", -5.0)]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "volume", "failed_test", "problem") == [
        (1, 1, "time"),
        (2, 2, "station_ids"),
        (3, 3, "same_carriageway"),
        (4, 4, "speed"),
        (5, 5, "vehicle_type"),
    ]


def test_station_aliases_are_not_applied_transitively(spark, make_data):
    data = make_data(
        readings=[make_reading(start=A, end=B)],
        station_aliases=[(A, B), (B, C), (C, D)],
    )
    assert collect_sorted_rows(clean_readings(spark, data), "segment") == [
        (f"{B}-{C}",)
    ]


def test_missing_required_column_raises(spark, empty_data, tmp_path):
    path = tmp_path / "short.parquet"
    pq.write_table(
        make_arrow_table("readings", [make_reading()]).drop_columns("volume"), path
    )
    with pytest.raises(MissingColumnsError, match="volume"):
        clean_readings(spark, Inputs(empty_data, {"readings": str(path)}))
    with pytest.raises(MissingColumnsError, match="volume"):
        clean(
            spark.read.parquet(str(path)),
            read_table(spark, empty_data, "station_aliases"),
        )
