"""Hourly aggregation of cleaned readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from roadpulse.functions.stations import direction_flag
from roadpulse.functions.times import date_of, hour_start
from roadpulse.operators.calendar import with_date_parts, with_holiday_code
from roadpulse.operators.dictionary import encode_segments
from roadpulse.schemas import TABLE_SCHEMAS

FEATURE_COLUMNS = tuple(TABLE_SCHEMAS["hourly_features"].types)
OUTPUT_SORT_COLUMNS = ("obs_date", "segment_code", "hour", "vehicle_type")
HOUR_KEY = ("hour_start", "segment", "vehicle_type")


def hourly_totals(readings: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``readings``, ``volume`` and ``speed_sum`` by hour, segment and vehicle type.

    Unlike mean speeds, these totals are additive across batches. ``last_received_at`` is null when
    the readings have no ``received_at`` timestamp.
    """
    hour = hour_start("reading_time").alias("hour_start")
    received_at = col("received_at") if "received_at" in readings.columns else lit(None)
    return readings.groupBy(hour, "segment", "vehicle_type", *extra_keys).agg(
        count("*").alias("readings"),
        F.sum("volume").alias("volume"),
        F.sum("speed").alias("speed_sum"),
        F.max(received_at.cast("timestamp_ntz")).alias("last_received_at"),
    )


def with_hourly_attributes(totals: DataFrame) -> DataFrame:
    """Add date parts, ``hour``, ``direction`` and unweighted mean ``speed`` to hourly totals."""
    enriched = totals.withColumns(
        {
            "obs_date": date_of("hour_start"),
            "hour": F.hour("hour_start"),
            "direction": direction_flag("segment"),
            "speed": col("speed_sum") / col("readings"),
        }
    )
    return with_date_parts(enriched.drop("speed_sum"))


def hourly_rollup(readings: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sum volume and average speed (unweighted) by hour, segment, vehicle type and extra keys."""
    return with_hourly_attributes(hourly_totals(readings, extra_keys))


def add_features(
    rollup: DataFrame, day_calendar: DataFrame, dictionary: DataFrame | None = None
) -> DataFrame:
    """Build the feature table from an hourly rollup; see ``encode_segments`` for ``dictionary``."""
    encoded = encode_segments(rollup, dictionary)
    return with_holiday_code(encoded, day_calendar).select(*FEATURE_COLUMNS)
