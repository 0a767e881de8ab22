"""Test the feature pipeline on small inputs against hand-computed results."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from roadpulse.operators.hourly import OUTPUT_SORT_COLUMNS
from roadpulse.plans.features.training import training_set
from roadpulse.plans.features.yearly import (
    encode_with_saved_dictionary,
    hourly_features,
    segment_dictionary,
)
from roadpulse.plans.quality.delivery import table_shapes
from roadpulse.sources.tables import Inputs
from tests.support import (
    A,
    B,
    C,
    make_arrow_table,
    assert_same_rows,
    run_reference_query,
    make_reading,
    collect_sorted_rows,
    write_files,
    write_tables,
)

READINGS = [
    ("2020/03/09 07:00", "01F0467S", "01F0509S", 31, 90, 10),
    ("2020/03/09 07:55", "01F0467S", "01F0511S", 31, 70, 30),
    ("2020/03/09 07:10", "01F0467S", "01F0511S", 31, 0, 5),
    ("2020/03/09 07:15", "01F0467S", "01F0511S", 31, None, 6),
    ("2020/03/09 07:20", "01F0467S", "01F0511S", 31, float("nan"), 7),
    ("2020/03/09 07:25", "01F0467S", "01F0511S", None, 88, 3),
    ("2020/03/09 07:00", "01F0467S", "01F0511S", 32, 60, 4),
    ("2020/03/15 00:00", "01F0509N", "01F0467N", 31, 50, 8),
    ("2020/02/15 23:55", "01H0200N", "01F0155N", 31, 81, 9),
    ("2020/01/25 12:00", "03F0006S", "03F0021S", 31, 49, 11),
    ("2020/03/09 07:00", "05F0438N", "05FR143N", 31, 40, 12),
    ("2020/02/29 08:00", "05F0528N", "05F0438N", 31, 49, 13),
    ("2020/03/09 07:00", "01F0099S", "03F0116S", 31, 85, 14),
    ("2020/03/09 07:00", "03F0116S", "03F0116N", 31, 85, 15),
]
FEATURES = [
    (date(2020, 1, 25), 12, "03F0006S-03F0021S", 0, 31, 11, 49.0, 6, 2020, 1, 3, 2),
    (date(2020, 2, 15), 23, "01H0200N-01F0155N", 1, 31, 9, 81.0, 6, 2020, 2, 2, 0),
    (date(2020, 2, 29), 8, "05F0528N-05F0438N", 1, 31, 13, 49.0, 6, 2020, 2, 5, 1),
    (date(2020, 3, 9), 7, "01F0467S-01F0511S", 0, 31, 40, 80.0, 1, 2020, 3, 0, 0),
    (date(2020, 3, 9), 7, "01F0467S-01F0511S", 0, 32, 4, 60.0, 1, 2020, 3, 0, 0),
    (date(2020, 3, 9), 7, "05F0438N-05FR143N", 1, 31, 12, 40.0, 1, 2020, 3, 4, 0),
    (date(2020, 3, 15), 0, "01F0511N-01F0467N", 1, 31, 8, 50.0, 0, 2020, 3, 1, 1),
]
LABELS = ("segment_code", "hour", "holiday_code", "climb", "high", "speed_class")
TRAINING_COLUMNS = [
    (0, 7, 0, 0, 0, 1),
    (1, 0, 1, 0, 0, 1),
    (2, 23, 0, 0, 1, 2),
    (5, 8, 1, 1, 0, 0),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        readings=READINGS,
        station_aliases=[("01F0509S", "01F0511S"), ("01F0509N", "01F0511N")],
        day_calendar=[(20200125, 2), (20200125, 1), (20200215, 0)],
        climb_segments=[("05F0528N-05F0438N", 1), ("05F0528N-05F0438N", 0)],
    )


def test_hourly_features_are_saved_and_reported(spark, data, tmp_path):
    write_files(tmp_path, {"features/earlier.parquet": "left over from an earlier run"})
    assert collect_sorted_rows(hourly_features(spark, data, str(tmp_path))) == FEATURES
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "readings": {"rows": 14, "columns": 7},
        "station_aliases": {"rows": 2, "columns": 2},
        "day_calendar": {"rows": 3, "columns": 2},
        "features": {"rows": 7, "columns": 12},
        "dropped_readings": 6,
        "repeated_calendar_dates": 1,
    }
    duplicates_df = spark.read.csv(
        str(tmp_path / "repeated_calendar_dates"), header=True
    )
    assert collect_sorted_rows(duplicates_df) == [("20200125", "2")]


def test_saved_features_are_sorted_and_csv_export_reproduces_training_set(
    spark, small_data, tmp_path
):
    hourly_features(spark, small_data, str(tmp_path))
    files = sorted((tmp_path / "features").glob("*.parquet"))
    stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [[row[name] for name in OUTPUT_SORT_COLUMNS] for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    csv_inputs = Inputs(small_data, {"hourly_features": str(tmp_path / "features_csv")})
    assert_same_rows(
        training_set(spark, csv_inputs), run_reference_query("training_set", small_data)
    )


def test_hourly_features_accepts_month_partitions_csv_calendar_and_built_in_aliases(
    spark, tmp_path
):
    for month, rows in ((1, READINGS[:5]), (12, READINGS[5:])):
        partition_dir = tmp_path / "landed" / f"month={month}"
        partition_dir.mkdir(parents=True)
        readings_table = make_arrow_table("readings", rows).drop_columns("received_at")
        pq.write_table(readings_table, partition_dir / "a.parquet")
    write_files(
        tmp_path,
        {"days.csv": ",Date Start,Holiday\r\n0,20200125,2.0\r\n1,20200215,0\r\n"},
    )
    paths = {
        "readings": str(tmp_path / "landed"),
        "day_calendar": str(tmp_path / "days.csv"),
    }
    assert (
        collect_sorted_rows(
            hourly_features(spark, Inputs(paths=paths, built_in_renames=True))
        )
        == FEATURES
    )
    with pytest.raises(FileNotFoundError, match="station_aliases"):
        hourly_features(spark, Inputs(paths=paths))


def test_features_can_be_encoded_with_saved_dictionary(spark, make_data, tmp_path):
    segment_dictionary(
        spark, make_data(readings=[make_reading(start=B, end=C)]), str(tmp_path)
    )
    extended_data = make_data(
        readings=[make_reading(start=A, end=B), make_reading(start=B, end=C)]
    )
    features_df = hourly_features(
        spark, extended_data, dictionary=str(tmp_path / "dictionary")
    )
    assert collect_sorted_rows(features_df, "segment", "segment_code") == [
        (f"{A}-{B}", -1),
        (f"{B}-{C}", 0),
    ]


def test_training_set_preserves_code_gaps_and_reports_duplicate_climb_segments(
    spark, data, tmp_path
):
    assert (
        collect_sorted_rows(training_set(spark, data, str(tmp_path)), *LABELS)
        == TRAINING_COLUMNS
    )
    duplicates_df = spark.read.csv(
        str(tmp_path / "repeated_climb_segments"), header=True
    )
    assert collect_sorted_rows(duplicates_df) == [("05F0528N-05F0438N", "2")]


def test_training_set_accepts_csv_with_index_column_and_source_headers(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "features.csv": (
                ",Hour,Date_Start,Segment,Direction,V-Type,Count,Speed,"
                "Year,Month,Wday,Seg_cat,Holiday\n"
                "0,8,20200229,05F0528N-05F0438N,1,31,13,49.0,2020,2,6,5,1\n"
            ),
            "climb_segments.csv": ",Segment1,Climb\n0,05F0528N-05F0438N,1\n",
        },
    )
    data = Inputs(str(tmp_path), {"hourly_features": str(tmp_path / "features.csv")})
    training_df = training_set(spark, data)
    assert collect_sorted_rows(training_df, "obs_date", *LABELS) == [
        (date(2020, 2, 29), *TRAINING_COLUMNS[3])
    ]


def test_segments_without_cars_are_still_assigned_a_code(spark, make_data):
    data = make_data(
        readings=[make_reading(start=A, end=B, kind=5), make_reading(start=B, end=C)]
    )
    assert collect_sorted_rows(training_set(spark, data), "segment_code") == [(1,)]


def test_unseen_segments_do_not_shift_saved_codes(spark, make_data, tmp_path):
    data = make_data(
        readings=[
            make_reading("2020/06/30 23:55", B, C),
            make_reading("2020/07/01 00:00", B, C),
            make_reading("2020/07/01 00:00", A, B),
        ]
    )
    encoded_df = encode_with_saved_dictionary(spark, data, str(tmp_path))
    assert collect_sorted_rows(encoded_df, "segment", "segment_code") == [
        (f"{A}-{B}", -1),
        (f"{B}-{C}", 0),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "dictionary"))) == [
        (f"{B}-{C}", 0)
    ]


def test_table_shapes_match_source_files(spark, small_data):
    for name, row_count, column_count in table_shapes(spark, small_data).collect():
        assert (row_count, column_count) == pq.read_table(
            f"{small_data}/{name}.parquet"
        ).shape
