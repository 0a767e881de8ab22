"""Input table schemas and required-column validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from roadpulse.domain import HOLIDAY_EXTRACTS


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` is missing any of ``columns``."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {missing}; it has {df.columns}"
        )


@dataclass(frozen=True)
class TableSchema:
    """Column definitions for a table.

    Attributes:
        types: SQL type of each column, in order.
        optional: columns that the source may omit; only jobs that use them fail in that case.
        headers: mapping from source header names to canonical column names.
    """

    types: Mapping[str, str]
    optional: tuple[str, ...] = ()
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]


READING_TYPES = {
    "time_text": "string",
    "start_station": "string",
    "end_station": "string",
    "vehicle_type": "int",
    "speed": "double",
    "volume": "bigint",
}
READING_COLUMNS = tuple(READING_TYPES)
READING_SCHEMA = TableSchema(READING_TYPES).ddl

# Maps source CSV headers to the six reading columns.
READING_HEADERS = dict(
    zip(("Time", "S-Station", "E-Station", "V-Type", "Speed", "Count"), READING_COLUMNS)
)

_FLAGGED_READINGS_SCHEMA = TableSchema(
    {**READING_TYPES, "abnormal": "int"},
    optional=("abnormal",),
    headers=READING_HEADERS,
)

TABLE_SCHEMAS = {
    "readings": TableSchema(
        {**READING_TYPES, "received_at": "timestamp_ntz"},
        optional=("received_at",),
        headers=READING_HEADERS,
    ),
    "holiday_readings": _FLAGGED_READINGS_SCHEMA,
    **dict.fromkeys(HOLIDAY_EXTRACTS.values(), _FLAGGED_READINGS_SCHEMA),
    "pre_holiday_readings": TableSchema(
        {**READING_TYPES, "extract_name": "string"},
        headers=READING_HEADERS,
    ),
    "daily_archives": TableSchema(
        {
            "file_path": "string",
            "url": "string",
            "fetched_at": "timestamp_ntz",
            "payload": "binary",
        },
        optional=("url", "fetched_at"),
    ),
    "unpacked_files": TableSchema({"file_path": "string", "body": "string"}),
    "daily_files": TableSchema({"file_path": "string", "body": "string"}),
    "listing_pages": TableSchema({"url": "string", "html": "string"}),
    "day_calendar": TableSchema(
        {"date_start": "int", "holiday_code": "int"},
        headers={"Date Start": "date_start", "Holiday": "holiday_code"},
    ),
    "holiday_calendar": TableSchema(
        {
            "date_start": "int",
            "holiday_name": "string",
            "holiday_order": "int",
            "calendar_year": "int",
        },
        optional=("calendar_year",),
        headers={
            "Date Start": "date_start",
            "Holiday": "holiday_name",
            "Order": "holiday_order",
            "Year": "calendar_year",
        },
    ),
    "climb_segments": TableSchema(
        {"segment": "string", "climb": "int"},
        headers={"Segment1": "segment"},
    ),
    "station_aliases": TableSchema({"old_id": "string", "new_id": "string"}),
    "journeys": TableSchema(
        {
            "journey_id": "bigint",
            "origin": "string",
            "destination": "string",
            "earliest_hour": "int",
            "latest_hour": "int",
        }
    ),
    "hourly_features": TableSchema(
        {
            "obs_date": "date",
            "hour": "int",
            "segment": "string",
            "direction": "int",
            "vehicle_type": "int",
            "volume": "bigint",
            "speed": "double",
            "wday": "int",
            "year": "int",
            "month": "int",
            "segment_code": "int",
            "holiday_code": "int",
        },
        headers={
            "Date_Start": "obs_date",
            "V-Type": "vehicle_type",
            "Count": "volume",
            "Seg_cat": "segment_code",
            "Holiday": "holiday_code",
        },
    ),
}
