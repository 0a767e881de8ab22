from __future__ import annotations

import json
import random
from datetime import date

import pytest

from roadpulse.plans.features.csv_chain import slot_files_to_features
from roadpulse.plans.features.yearly import hourly_features
from roadpulse.plans.holidays.datasets import read_pre_holiday_readings
from roadpulse.plans.ingest.csv_files import (
    compact_daily_csv,
    consolidate_year_csv,
    land_readings,
)
from roadpulse.schemas import READING_COLUMNS, READING_SCHEMA
from roadpulse.session import changed_settings
from roadpulse.sources.lines import parse_lines
from roadpulse.sources.sinks import export_csv, read_exported_csv
from roadpulse.sources.storage import Location
from roadpulse.sources.tables import Inputs
from tests.support import A, B, collect_sorted_rows, write_files

HEADER = ",Time,S-Station,E-Station,V-Type,Speed,Count\n"


def line(volume, time="2020/03/09 07:00"):
    return f"{time},{A},{B},31,90.0,{volume}\n"


def make_daily_csv(*lines):
    return HEADER + "".join(f"{index},{text}" for index, text in enumerate(lines))


def test_parse_lines_rejects_integer_overflow(spark):
    lines = [
        f",,,{2**31 - 1},,{2**63 - 1}",
        f",,,{-(2**31)},,{-(2**63)}",
        f",,,{2**31},,",
        f",,,,,{2**63}",
        "",
    ]
    parsed_df = parse_lines(
        spark.createDataFrame([(text,) for text in lines], "line string")
    )
    assert list(
        map(tuple, parsed_df.select("good", "vehicle_type", "volume").collect())
    ) == [
        (True, 2**31 - 1, 2**63 - 1),
        (True, -(2**31), -(2**63)),
        (False, None, None),
        (False, None, None),
        (None, None, None),
    ]


def test_special_characters_round_trip_through_yearly_csv(spark, make_data):
    rng = random.Random(6)
    # Generate random strings from characters that CSV libraries treat specially.
    special_chars = [
        "a",
        " ",
        "\t",
        '"',
        "'",
        "\\",
        "#",
        "\r",
        "\0",
        "\x85",
        "\N{BYTE ORDER MARK}",
        "站",
    ]
    rows = [
        tuple(
            "".join(rng.choices(special_chars, k=rng.randint(0, 4))) for _ in range(3)
        )
        for _ in range(3000)
    ]
    csv_text = make_daily_csv(
        *(f"{','.join(fields)},,,{index}\n" for index, fields in enumerate(rows))
    )
    yearly_df = consolidate_year_csv(
        spark, make_data(daily_files=[("days/d1/20200309.csv", csv_text)])
    )
    assert collect_sorted_rows(yearly_df, "volume", *READING_COLUMNS[:3]) == [
        (index, *(field or None for field in fields))
        for index, fields in enumerate(rows)
    ]


def test_compaction_writes_one_file_per_day_and_overwrites_only_affected_partitions(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {
            "first/d1/20200309/07/a.csv": line(1) + "oops\n",
            "first/d1/deep/20200309/b.csv": line(2),
            "first/d1/20200310/a.csv": line(4),
            "first/d1/20200310/empty.csv": "",
            "first/d1/20200310/a.csv.tmp": line(8),
            "second/d1/20200310/a.csv": line(16),
            "third/d1/20200310/a.csv": "oops",
        },
    )

    def compact(batch_name):
        data = Inputs(paths={"unpacked_files": str(tmp_path / batch_name)})
        return collect_sorted_rows(
            compact_daily_csv(spark, data, str(tmp_path / "out"))
        )

    def read_daily_lines(day):
        (file,) = (tmp_path / "out/days/district=d1" / f"archive_date={day}").glob(
            "*.csv"
        )
        header, *lines = file.read_text().splitlines(keepends=True)
        assert header == ",".join(READING_COLUMNS) + "\n"
        return sorted(lines)

    def read_quarantine():
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out/quarantine")), "file_path", "line"
        )

    assert compact("first") == [
        ("d1", date(2020, 3, 9), 2, 2, 3, 1),
        ("d1", date(2020, 3, 10), 2, 1, 4, 0),
    ]
    first_bad_row = ("first/d1/20200309/07/a.csv", "oops")
    assert read_quarantine() == [first_bad_row]
    compact("third")
    assert read_daily_lines("2020-03-10") == []
    assert read_quarantine() == [first_bad_row, ("third/d1/20200310/a.csv", "oops")]
    compact("second")
    assert read_daily_lines("2020-03-10") == [line(16)]
    assert read_quarantine() == [first_bad_row]
    assert read_daily_lines("2020-03-09") == [line(1), line(2)]


def test_oversized_daily_partition_is_split_into_multiple_files(
    spark, make_data, tmp_path
):
    data = make_data(
        unpacked_files=[("u/d1/20200309/a.csv", "".join(map(line, range(100))))]
    )
    compact_daily_csv(spark, data, str(tmp_path), rows_per_file=10)
    assert len(list(tmp_path.glob("days/*/*/*.csv"))) > 1
    daily_df = spark.read.csv(str(tmp_path / "days"), header=True, inferSchema=True)
    assert collect_sorted_rows(daily_df, "volume") == [
        (volume,) for volume in range(100)
    ]


def test_consolidation_preserves_all_readings_and_ignores_its_own_output(
    spark, tmp_path
):
    csv_text = make_daily_csv(*map(line, range(10)))
    files = {
        "d1/20200309.csv": csv_text,
        "d1/20200310.csv": csv_text + "10,oops\n",
        "2020.csv": csv_text,
    }
    write_files(tmp_path, files)
    data = Inputs(paths={"daily_files": str(tmp_path)})
    for _ in range(2):
        yearly_df = consolidate_year_csv(spark, data, str(tmp_path / "a-year"))
        assert collect_sorted_rows(yearly_df, "volume") == sorted(
            [(volume,) for volume in range(10)] * 2
        )
    quarantine_df = spark.read.parquet(str(tmp_path / "a-year/quarantine_2020"))
    assert collect_sorted_rows(quarantine_df, "line") == [("oops",)]


def test_land_readings_overwrites_only_affected_month_partition(
    spark, make_data, tmp_path
):
    initial_csv = make_daily_csv(
        line(1, "2020/03/31 23:55"), line(2, "2020/04/01 00:00"), line(4, "never")
    )
    land_readings(
        spark,
        make_data(daily_files=[("days/d1/20200331.csv", initial_csv)]),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine_2020")), "volume"
    ) == [(4,)]
    write_files(tmp_path, {"2020.csv": make_daily_csv(line(8, "2020/04/02 00:00"))})
    summary_df = land_readings(
        spark, Inputs(), str(tmp_path), yearly_csv=str(tmp_path / "2020.csv")
    )
    assert collect_sorted_rows(summary_df, "month", "readings") == [(4, 1)]
    stored_df = spark.read.parquet(str(tmp_path / "readings"))
    assert collect_sorted_rows(stored_df, "year", "month", "volume") == [
        (2020, 3, 1),
        (2020, 4, 8),
    ]


def test_land_readings_is_idempotent_and_independent_of_year_order(
    spark, make_data, tmp_path
):
    year_end = "2019/12/31 23:55"
    year_start = "2020/01/01 00:00"
    data = make_data(
        daily_files=[
            (
                "days/d1/20191231.csv",
                make_daily_csv(line(1, year_end), line(2, year_start)),
            ),
            (
                "days/d1/20200101.csv",
                make_daily_csv(line(4, year_end), line(8, year_start)),
            ),
        ]
    )
    for year in (2020, 2019, 2020):
        land_readings(spark, data, str(tmp_path), year=year)
    stored_df = spark.read.parquet(str(tmp_path / "readings"))
    assert collect_sorted_rows(stored_df, "year", "volume") == [
        (2019, 1),
        (2019, 4),
        (2020, 2),
        (2020, 8),
    ]


def test_jobs_prune_unneeded_month_partitions(spark, make_data, tmp_path, capsys):
    csv_text = make_daily_csv(line(1, "2019/12/31 08:00"), line(2, "2020/06/24 08:00"))
    files = [("days/d1/20200624.csv", csv_text)]
    calendar = [(20200625, "dragon", 1)]
    data_dir = make_data(daily_files=files, holiday_calendar=calendar)
    land_readings(spark, data_dir, str(tmp_path))
    # This deliberately corrupt file fails any job that scans its partition.
    write_files(
        tmp_path, {"readings/year=2021/month=1/source_year=2021/a.parquet": "damaged"}
    )
    data = Inputs(data_dir, {"readings": str(tmp_path / "readings")})
    pre_holiday_df = read_pre_holiday_readings(spark, data)
    pre_holiday_df.explain("formatted")
    assert "PartitionFilters" in capsys.readouterr().out
    assert collect_sorted_rows(pre_holiday_df, "volume") == [(2,)]
    assert collect_sorted_rows(hourly_features(spark, data, year=2019), "volume") == [
        (1,)
    ]
    with pytest.raises(Exception, match="year=2021"):
        hourly_features(spark, data)


def test_slot_files_to_features_accounts_for_every_line(spark, empty_data, tmp_path):
    year_end = "2019/12/31 23:55"
    year_start = "2020/01/01 00:00"
    files = {
        "d1/20191231/a.csv": line(1, year_end) + line(2, year_start),
        "d1/20200101/a.csv": line(4, year_end)
        + line(8, year_start)
        + line(16, ' "never" ')
        + "oops\n",
        "d2/x/20200101/a.csv": line(32, year_start),
        "d2/20210101/empty.csv": "",
    }
    write_files(tmp_path / "in", files)
    data = Inputs(empty_data, {"unpacked_files": str(tmp_path / "in")})
    for _ in range(2):
        features_df = slot_files_to_features(spark, data, str(tmp_path))
        assert collect_sorted_rows(features_df, "year", "readings", "volume") == [
            (2019, 2, 5),
            (2020, 3, 42),
        ]
    assert json.loads((tmp_path / "report.json").read_text())["rows"] == {
        "daily_files": 4,
        "daily_bad_lines": 1,
        "daily_readings": 6,
        "yearly_readings": 6,
        "landed_readings": 5,
        "without_valid_time": 1,
        "features": 2,
    }
    invalid_time_df = spark.read.parquet(str(tmp_path / "quarantine_2020"))
    assert collect_sorted_rows(invalid_time_df, "time_text") == [(' "never" ',)]


def test_quarantine_partitions_are_written_by_multiple_tasks(
    spark, make_data, tmp_path
):
    files = [
        (f"u/d1/202003{day:02d}/a.csv", line(day) + "oops\n") for day in range(1, 31)
    ]
    compact_daily_csv(spark, make_data(unpacked_files=files), str(tmp_path))
    part_files = list(tmp_path.glob("quarantine/*/*/part-*.parquet"))
    assert len(part_files) == len({file.parent for file in part_files}) == 30
    assert len({file.name.split("-")[1] for file in part_files}) > 4


def test_pipeline_compacts_small_daily_files_into_one_yearly_file(
    spark, make_data, tmp_path
):
    files = [
        (f"u/d1/202003{day:02d}/a.csv", line(1) * 2 + ",,,,,\n") for day in range(1, 21)
    ]
    data = make_data(unpacked_files=[*files, ("u/d1/20200321/empty.csv", "")])
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with changed_settings(spark, partition_conf):
        conf_before = spark.conf.getAll
        features_df = slot_files_to_features(spark, data, str(tmp_path))
        assert spark.conf.getAll == conf_before
    assert len(list(tmp_path.glob("years/readings_2020/*.csv"))) == 1
    assert collect_sorted_rows(features_df, "readings", "volume") == [(40, 40)]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine_2020")))
        == [(None,) * 6] * 20
    )


def test_export_with_mixed_file_sizes_is_read_in_multiple_partitions(spark, tmp_path):
    # Synthetic rows with nulls, duplicates and characters that CSV libraries treat specially.
    edge_case_rows = [
        (None,) * 6,
        (' "a" ', "\r", "\\\0", 31, -0.5, None),
        ("#", " ", "站", None, None, 1),
    ]
    rows = [(*row, size) for size in (2, 1000) for row in edge_case_rows * size]
    schema = f"{READING_SCHEMA}, size int"
    target = Location(spark, str(tmp_path))
    source_df = spark.createDataFrame(rows, schema)
    export_csv(source_df.coalesce(1), target, ["size"])
    assert (
        "Union"
        not in read_exported_csv(target, schema)._jdf.queryExecution().toString()
    )
    assert collect_sorted_rows(
        read_exported_csv(target, schema)
    ) == collect_sorted_rows(source_df)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        exported_df = read_exported_csv(target, schema)
        assert exported_df.rdd.getNumPartitions() > 10
        assert collect_sorted_rows(exported_df) == collect_sorted_rows(source_df)


@pytest.mark.parametrize(
    "header, damaged",
    [
        # Each case has a deliberately malformed header or line.
        (READING_COLUMNS[::-1], ""),
        (READING_COLUMNS, "a,b,c\n"),
        (READING_COLUMNS, line("many")),
        (READING_COLUMNS, '"' + line(2)),
    ],
)
def test_reading_malformed_export_raises(spark, tmp_path, header, damaged):
    write_files(
        tmp_path, {"a.csv": ",".join(header) + "\n" + line(1) + damaged + line(4)}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_exported_csv(Location(spark, str(tmp_path)), READING_SCHEMA).collect()


def test_consolidation_prunes_partitions_from_other_years(spark, tmp_path):
    header = ",".join(READING_COLUMNS) + "\n"
    files = {
        "archive_date=2020-03-09/a.csv": header + line(1) * 200,
        "archive_date=2020-03-10/a.csv": header + line(2),
        # This deliberately corrupt file fails the job if it is read.
        "archive_date=2021-03-09/a.csv": "damaged\n" * 5000,
    }
    write_files(tmp_path / "days/district=d1", files)
    data = Inputs(paths={"daily_files": str(tmp_path / "days")})
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        yearly_df = consolidate_year_csv(
            spark, data, str(tmp_path / "years"), year=2020
        )
        assert collect_sorted_rows(yearly_df, "volume") == [(1,)] * 200 + [(2,)]
