from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from roadpulse.plans.incremental import upkeep
from roadpulse.sources import stored
from roadpulse.sources.intake import ChangedInputError
from roadpulse.sources.sinks import materialize
from roadpulse.sources.stages import StagedPipeline
from roadpulse.sources.storage import Location, get_shared_folder
from roadpulse.sources.stored import AppendTable, MergeTable
from roadpulse.sources.tables import Inputs
from tests.support import (
    A,
    B,
    C,
    D,
    make_arrow_table,
    make_reading,
    collect_sorted_rows,
    stopping_at_commit,
    write_files,
)

SCHEMA = "key int, amount bigint"


def make_sums_table(spark, table_dir):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return MergeTable(
        Location(spark, str(table_dir)), SCHEMA, sum_by_key, floor(col("key") / 10)
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_sums_table(spark, tmp_path)
    table.merge(spark.createDataFrame([(1, 1), (2, 1), (11, 1)], SCHEMA))
    table.merge(spark.createDataFrame([(1, 5), (21, 1)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, 6), (2, 1), (11, 1), (21, 1)]
    assert not list(tmp_path.glob("batch-1/*/part=1"))
    assert table.superseded() == [
        f"{tmp_path}/batch-{batch_id}/arrived/part=0" for batch_id in (0, 1)
    ]


def test_large_partition_is_compacted_only_when_pending_data_exceeds_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "SMALL_PART_BYTES", 0)
    monkeypatch.setattr(stored, "MAX_WAITING_SHARE", 2.5)
    table = make_sums_table(spark, tmp_path)
    for total in range(1, 6):
        table.merge(spark.createDataFrame([(1, 1), (10 * total, 1)], SCHEMA))
        assert (
            collect_sorted_rows(table.read())[0] == (1, total)
            and table.read().count() == 1 + total
        )
    assert [folder.parent.name for folder in tmp_path.glob("*/merged")] == ["batch-3"]


def test_appended_rows_are_compacted_only_when_folder_limit_is_exceeded(
    spark, tmp_path
):
    table = MergeTable(
        Location(spark, str(tmp_path)), SCHEMA, None, floor(col("key") / 100)
    )
    max_folders = stored.MAX_APPENDED_FOLDERS
    rows = [(key, None) for key in range(max_folders + 2)]
    for row in rows:
        table.merge(spark.createDataFrame([row], SCHEMA))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read(only=[0]))
        == rows
    )
    assert collect_sorted_rows(table.read(only=[1])) == []
    assert [folder.parent.name for folder in tmp_path.glob("*/merged")] == [
        f"batch-{max_folders}"
    ]


@pytest.mark.parametrize("kind", ["merge", "append"])
def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path, kind):
    append_table = AppendTable(Location(spark, str(tmp_path)), SCHEMA)
    table = make_sums_table(spark, tmp_path) if kind == "merge" else append_table
    write_batch = getattr(table, kind)
    batch_df = spark.createDataFrame([(1, 1)], SCHEMA)

    def read_total():
        return table.read().agg(F.sum("amount")).first()[0]

    assert read_total() is None
    write_batch(batch_df, 0)
    with stopping_at_commit(1):
        write_batch(batch_df, 1)
    assert read_total() == 1
    for batch_id in (1, 1, 0):
        write_batch(batch_df, batch_id)
    assert read_total() == 2


def test_upserting_older_version_does_not_restore_deleted_reading(
    spark, make_data, tmp_path
):
    newer = make_data(
        readings=[
            make_reading(speed=0, delay=90),
            make_reading(kind=5, speed=70, delay=90),
        ]
    )
    older = make_data(
        readings=[make_reading(speed=95.0), make_reading(kind=5, speed=95.0)]
    )
    for data in (newer, older, older):
        table = upkeep.upsert_corrected_readings(spark, data, str(tmp_path))
        assert collect_sorted_rows(table, "vehicle_type", "speed") == [(5, 70.0)]


def test_refresh_counts_readings_exactly_once_across_failures_and_reruns(
    spark, make_data, tmp_path
):
    minutes_per_day = 24 * 60
    initial_rows = [
        make_reading(speed=30),
        make_reading(speed=30, delay=20),
        make_reading(speed=90, delay=40 * minutes_per_day),
    ]
    with stopping_at_commit(1):
        upkeep.refresh_hourly_table(
            spark, make_data(readings=initial_rows), str(tmp_path)
        )
    table = upkeep.refresh_hourly_table(
        spark, make_data(readings=initial_rows), str(tmp_path)
    )
    assert collect_sorted_rows(table, "readings", "speed") == [(3, 50.0)]
    extended_data = make_data(
        readings=[*initial_rows, make_reading(speed=90.0, delay=41 * minutes_per_day)]
    )
    for _ in range(2):
        table = upkeep.refresh_hourly_table(spark, extended_data, str(tmp_path))
        assert collect_sorted_rows(table, "readings", "speed") == [(4, 60.0)]


def test_refresh_ingests_new_files_regardless_of_received_time(
    spark, empty_data, tmp_path
):
    data = Inputs(empty_data, {"readings": str(tmp_path / "table")})
    for count, delay in enumerate((10, 10, 5), 1):
        (tmp_path / f"table/month={count}").mkdir(parents=True)
        arrow_table = make_arrow_table("readings", [make_reading(delay=delay)])
        pq.write_table(arrow_table, tmp_path / f"table/month={count}/a.parquet")
        table = upkeep.refresh_hourly_table(spark, data, str(tmp_path))
        assert collect_sorted_rows(table, "readings") == [(count,)]


def test_refresh_does_not_double_count_rows_after_source_compaction(
    spark, empty_data, tmp_path
):
    for name, delays in (
        ("first", (5, 10)),
        ("compacted", (10, 5)),
        ("grown", (15, 5, 10)),
    ):
        (tmp_path / name).mkdir()
        arrow_table = make_arrow_table(
            "readings", [make_reading(delay=delay) for delay in delays]
        )
        pq.write_table(arrow_table, tmp_path / name / f"{name}.parquet")
        data = Inputs(empty_data, {"readings": str(tmp_path / name)})
        table = upkeep.refresh_hourly_table(spark, data, str(tmp_path))
        assert collect_sorted_rows(table, "readings") == [(len(delays),)]


def test_refresh_raises_when_previously_ingested_rows_change(
    spark, make_data, tmp_path
):
    upkeep.refresh_hourly_table(
        spark, make_data(readings=[make_reading()]), str(tmp_path)
    )
    modified_data = make_data(readings=[make_reading(volume=11), make_reading()])
    with pytest.raises(ChangedInputError):
        upkeep.refresh_hourly_table(spark, modified_data, str(tmp_path))


def test_upsert_without_new_input_writes_nothing(spark, make_data, tmp_path):
    data = make_data(readings=[make_reading()])
    mtime_snapshots = []
    for _ in range(2):
        assert upkeep.upsert_corrected_readings(spark, data, str(tmp_path)).count() == 1
        mtime_snapshots.append(
            {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
        )
    assert mtime_snapshots[0] == mtime_snapshots[1]


def test_extending_dictionary_preserves_existing_codes(spark, make_data, tmp_path):
    march = make_data(readings=[make_reading("2020/03/09 07:00", C, D)])
    april = make_data(
        readings=[
            make_reading("2020/04/09 07:00", *stations) for stations in ((B, C), (A, B))
        ]
    )
    for data in (march, april, april):
        dictionary = upkeep.extend_segment_dictionary(spark, data, str(tmp_path))
    assert collect_sorted_rows(dictionary) == [
        (f"{A}-{B}", 1, date(2020, 4, 1)),
        (f"{B}-{C}", 2, date(2020, 4, 1)),
        (f"{C}-{D}", 0, date(2020, 3, 1)),
    ]


def test_stages_are_rebuilt_when_their_input_changes(spark, tmp_path):
    def run_pipeline(row_count):
        pipeline = StagedPipeline(
            Location(spark, str(tmp_path)), [Location(spark, str(tmp_path / "input"))]
        )
        return pipeline.save("only", lambda: spark.range(row_count)).count()

    write_files(tmp_path, {"input/a": "one file"})
    assert (run_pipeline(1), run_pipeline(2)) == (1, 1)
    write_files(tmp_path, {"input/b": "another"})
    assert run_pipeline(3) == 3


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    folder = get_shared_folder(spark).path.removeprefix("file:")
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(folder in file for file in files)
