from __future__ import annotations

import json

import pandas as pd
import pytest

from roadpulse.operators.hourly import OUTPUT_SORT_COLUMNS
from roadpulse.plans.holidays import datasets
from roadpulse.schemas import MissingColumnsError
from roadpulse.sources.stages import COMPLETION_MARKER
from roadpulse.sources.tables import Inputs
from tests.support import (
    A,
    B,
    assert_same_rows,
    run_reference_query,
    make_reading,
    collect_sorted_rows,
    write_files,
    write_tables,
)

STAGES = ("labelled", "appended", "rolled_up", "final")

# The same reading in five different CSV layouts.
HEADER = "Time,S-Station,E-Station,V-Type"
EVE = f"2020/12/31 08:00,{A},{B},31"
EXTRACTS = {
    "prior_lunar.csv": f"{HEADER},Speed,Count\n{EVE},90,10\n",
    "prior_dragon.csv": f",{HEADER},Speed,Count\n0,{EVE},90,10\n",
    "prior_moon.csv": f"{HEADER},Count,Speed\r\n{EVE},10,90\r\n",
    "prior_new_year.csv": f"Count,Speed,{HEADER}\n10,90,{EVE}\n",
    "prior_national.csv": f'{HEADER},Speed,Count,Abnormal,Note\n{EVE},90,10,0,"two\nlines"\n',
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("holidays"),
        readings=[
            make_reading(f"2020/12/{day} 08:00", volume=day) for day in (29, 30, 31)
        ],
        holiday_readings=[
            make_reading("2020/10/10 08:00", speed=90.0, volume=1, abnormal=0),
            make_reading("2020/10/10 08:05", speed=30.0, volume=2, abnormal=1),
            make_reading("2020/10/12 08:00"),
        ],
        pre_holiday_readings=[
            make_reading("2020/12/31 08:00", volume=31, extract_name="prior_new_year"),
        ],
        holiday_calendar=[
            (20201010, "national", 2),
            (20201010, "moon", 1),
            (20210101, "New Year", 1),
        ],
    )


def read_build_ids(staging_dir):
    return [
        json.loads((staging_dir / stage / COMPLETION_MARKER).read_text())["build"]
        for stage in STAGES
    ]


def test_output_is_partitioned_by_holiday(spark, data, tmp_path):
    features = datasets.holiday_features(spark, data, str(tmp_path))
    assert collect_sorted_rows(
        features, "holiday_name", "holiday_order", "year", "volume", "speed"
    ) == [
        ("New Year", -1, 2020, 31, 90.0),
        ("moon", 1, 2020, 3, 60.0),
        ("national", 2, 2020, 3, 60.0),
    ]
    for holiday in ("New Year", "moon", "national"):
        assert (
            tmp_path / "by_holiday" / f"holiday_name={holiday}" / "year=2020"
        ).is_dir()
        (csv_path,) = (tmp_path / "by_holiday_csv" / f"holiday_name={holiday}").glob(
            "*.csv"
        )
        header, _ = csv_path.read_text().splitlines()
        assert header.split(",") == features.columns[1:]
    assert (
        json.loads((tmp_path / "report.json").read_text())["holiday_readings"]["rows"]
        == 3
    )


def test_every_output_file_is_sorted(spark, medium_data, tmp_path):
    datasets.holiday_features(spark, medium_data, str(tmp_path))
    parquet_paths = [
        *tmp_path.glob("staging/final/*/*.parquet"),
        *tmp_path.glob("by_*/*/*/*.parquet"),
    ]
    tables = [
        *map(pd.read_parquet, parquet_paths),
        *map(pd.read_csv, tmp_path.glob("by_*/*/*.csv")),
    ]
    assert len(tables) > 20
    for table in tables:
        sort_keys = table[list(OUTPUT_SORT_COLUMNS)].values.tolist()
        assert sort_keys == sorted(sort_keys)


def test_abnormal_features_group_by_flag_and_retain_extract_rows(spark, data):
    features = datasets.holiday_features_abnormal(spark, data).where(
        "holiday_name <> 'moon'"
    )
    assert collect_sorted_rows(features, "abnormal", "volume") == [
        (None, 31),
        (0, 1),
        (1, 2),
    ]


def test_generated_extracts_can_be_used_as_pre_holiday_readings(spark, data, tmp_path):
    pre_holiday_df = datasets.select_pre_holiday(
        spark, data, str(tmp_path), days_before=2
    )
    assert collect_sorted_rows(pre_holiday_df, "holiday_name", "volume") == [
        ("New Year", 30),
        ("New Year", 31),
    ]
    extract_inputs = Inputs(data, {"pre_holiday_readings": str(tmp_path / "extracts")})
    labelled_df = datasets.label_holiday_readings(spark, extract_inputs).where(
        "holiday_order = -1"
    )
    assert_same_rows(labelled_df.drop("abnormal"), pre_holiday_df)


def test_csv_extract_name_is_derived_from_file_name(spark, data, tmp_path):
    (tmp_path / "prior_new_year.csv").write_text(
        "Time,S-Station,E-Station,V-Type,Speed,Count\n2020/12/31 08:00,01F0100S,01F0150S,31,90,31\n"
    )
    csv_inputs = Inputs(data, {"pre_holiday_readings": str(tmp_path)})
    labelled_df = datasets.label_holiday_readings(spark, csv_inputs)
    assert_same_rows(labelled_df, run_reference_query("label_holiday_readings", data))


def test_each_extract_is_parsed_using_its_own_header(spark, make_data, tmp_path):
    write_files(tmp_path / "my extracts", EXTRACTS)
    rows = [
        make_reading("2020/12/31 08:00", extract_name=name[:-4]) for name in EXTRACTS
    ]
    data = make_data(pre_holiday_readings=rows)
    csv_inputs = Inputs(data, {"pre_holiday_readings": str(tmp_path / "my extracts")})
    features = datasets.holiday_features(spark, csv_inputs)
    assert collect_sorted_rows(features, "speed", "volume") == [(90.0, 10)] * 5
    assert_same_rows(features, run_reference_query("holiday_features", data))
    write_files(
        tmp_path / "my extracts", {"prior_moon.2.csv": f"{HEADER},Speed\n{EVE},90\n"}
    )
    with pytest.raises(MissingColumnsError, match="volume"):
        datasets.holiday_features(spark, csv_inputs)


def test_extracts_are_unioned_by_column_name(spark, tmp_path):
    write_files(tmp_path, EXTRACTS)
    paths = {name[:-4]: str(tmp_path / name) for name in EXTRACTS}
    datasets.append_csv_extracts(spark, Inputs(paths=paths), str(tmp_path))
    common_values = ("2020/12/31 08:00", A, B, 31, 90.0, 10)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "appended"))) == [
        *[
            (*common_values, None, name, -1)
            for name in ("Lunar New Year", "New Year", "dragon", "moon")
        ],
        (*common_values, 0, "national", -1),
    ]


def test_restart_resumes_from_last_completed_stage(spark, data, tmp_path, monkeypatch):
    def fail_stage(*_):
        raise RuntimeError("stopped")

    staging_dir = tmp_path / "stages"
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(datasets.holidays, "holiday_rollup", fail_stage)
        datasets.holiday_features(spark, data, str(tmp_path), staging=str(staging_dir))
    monkeypatch.setattr(datasets.holidays, "label_holidays", fail_stage)
    monkeypatch.setattr(datasets.holidays, "append_extracts", fail_stage)
    features = datasets.holiday_features(
        spark, data, str(tmp_path), staging=str(staging_dir)
    )
    assert_same_rows(features, run_reference_query("holiday_features", data))
    assert len(set(read_build_ids(staging_dir))) == len(STAGES)
