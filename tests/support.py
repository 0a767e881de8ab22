"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import datetime as dt
import io
import tarfile
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from roadpulse.plans.statements import load_statement
from roadpulse.schemas import TABLE_SCHEMAS
from roadpulse.sources.storage import Location

INPUT_TABLES = [name for name in TABLE_SCHEMAS if name != "hourly_features"]

# Four consecutive stations on the same carriageway, 5 km apart.
A = "01F0100S"
B = "01F0150S"
C = "01F0200S"
D = "01F0250S"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_datetime(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def make_reading(
    time="2020/03/09 07:00",
    start=A,
    end=B,
    *,
    kind=31,
    speed=90.0,
    volume=10,
    delay=10,
    **overrides,
) -> dict:
    """Build a raw reading received ``delay`` minutes after its event time."""
    try:
        event_time = dt.datetime.strptime(time, "%Y/%m/%d %H:%M")
    except (TypeError, ValueError):
        event_time = parse_datetime("2020-03-09 07:00")
    return {
        "time_text": time,
        "start_station": start,
        "end_station": end,
        "vehicle_type": kind,
        "speed": speed,
        "volume": volume,
        "received_at": event_time + dt.timedelta(minutes=delay),
    } | overrides


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table with the schema of ``name`` from dicts or tuples in column order."""
    types = TABLE_SCHEMAS[name].types
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in types.items()}
    )
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def write_tables(directory: Path, **rows) -> str:
    assert set(rows) <= set(INPUT_TABLES)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, contents: dict[str, str | bytes]) -> None:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_tar_gz(members: list[tuple[str, str | bytes | None]]) -> bytes:
    """Build a gzipped tar archive. Members whose content is ``None`` become directories."""
    payload = io.BytesIO()
    with tarfile.open(fileobj=payload, mode="w:gz") as archive:
        for name, content in members:
            body = content.encode() if isinstance(content, str) else content or b""
            member = tarfile.TarInfo(name)
            member.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            member.size = len(body)
            archive.addfile(member, io.BytesIO(body))
    return payload.getvalue()


@contextmanager
def stopping_at_commit(batch: int, *, committed: bool = False):
    """Inject a failure when a table commits ``batch`` and assert that the block raises it.

    The failure occurs just before the commit, or just after it if ``committed`` is true.
    """
    original_publish = Location.publish_json

    def publish_with_failure(location, content):
        should_fail = content.get("batch") == batch and "/ledger/" not in location.path
        if committed or not should_fail:
            original_publish(location, content)
        if should_fail:
            raise OSError("stopped on purpose")

    with mock.patch.object(Location, "publish_json", publish_with_failure):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the SQL statement ``name`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(load_statement(name)).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    float_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    sort_columns = sorted(actual.column_names, key=lambda name: name in float_columns)
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name] == expected[name], name
