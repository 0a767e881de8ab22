"""Build labelled training data from hourly features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from roadpulse.domain import CAR_VEHICLE_TYPE, EXCLUDED_SEGMENTS, LONG_HOLIDAY
from roadpulse.functions.measures import speed_class
from roadpulse.functions.stations import high_flag
from roadpulse.operators.distribution import broadcast_if_small

ROW_KEY = ("obs_date", "hour", "segment")
TRAINING_COLUMNS = (
    *ROW_KEY,
    "direction",
    "month",
    "wday",
    "holiday_code",
    "segment_code",
    "climb",
    "high",
    "volume",
    "speed",
    "speed_class",
)


def with_road_attributes(df: DataFrame, climb_segments: DataFrame) -> DataFrame:
    """Add ``climb`` (the segment's maximum, or 0 if unlisted) and ``high`` (1 if elevated)."""
    climb_lookup = climb_segments.groupBy("segment").agg(F.max("climb").alias("climb"))
    return df.join(broadcast_if_small(climb_lookup), "segment", "left").select(
        *df.columns,
        coalesce("climb", lit(0)).alias("climb"),
        high_flag("segment").alias("high"),
    )


def label_rows(
    features: DataFrame,
    climb_segments: DataFrame,
    vehicle_type: int = CAR_VEHICLE_TYPE,
    excluded_segments: Sequence[str] = EXCLUDED_SEGMENTS,
) -> DataFrame:
    """Filter features by vehicle type and segment, then add road attributes and ``speed_class``."""
    filtered = features.filter(
        (col("vehicle_type") == vehicle_type)
        & ~col("segment").isin(list(excluded_segments))
    )
    enriched = with_road_attributes(filtered, climb_segments)
    return enriched.withColumn("speed_class", speed_class(col("speed")))


def build_training_rows(
    features: DataFrame,
    climb_segments: DataFrame,
    vehicle_type: int = CAR_VEHICLE_TYPE,
    excluded_segments: Sequence[str] = EXCLUDED_SEGMENTS,
) -> DataFrame:
    """Build the full-year training set, excluding long holidays, which have their own models."""
    filtered = features.filter(~col("holiday_code").eqNullSafe(LONG_HOLIDAY))
    labelled = label_rows(filtered, climb_segments, vehicle_type, excluded_segments)
    return labelled.select(*TRAINING_COLUMNS)
