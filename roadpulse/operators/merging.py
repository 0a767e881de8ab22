"""Target tables and merge rules for incremental batches of readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from roadpulse.functions.measures import is_finite
from roadpulse.functions.times import month_start
from roadpulse.operators.cleaning import clean
from roadpulse.operators.hourly import HOUR_KEY
from roadpulse.sources.storage import Location
from roadpulse.sources.stored import MergeTable

READING_KEY = ("reading_time", "segment", "vehicle_type")

_VERSIONS_SCHEMA = (
    "reading_time timestamp_ntz, segment string, vehicle_type int,"
    " speed double, volume bigint, received_at timestamp_ntz"
)
_HOURLY_TOTALS_SCHEMA = (
    "hour_start timestamp_ntz, segment string, vehicle_type int,"
    " readings bigint, volume bigint, speed_sum double, last_received_at timestamp_ntz"
)


def to_reading_versions(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean raw readings, keeping those without a measured speed as tombstones (speed 0)."""
    speed = col("speed")
    versions = clean(readings, aliases, test_speed=False)
    return versions.withColumn("speed", when(is_finite(speed), speed).otherwise(0.0))


def latest_versions(readings: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate readings by latest ``received_at``; break ties by highest speed, then volume."""
    keys = [*READING_KEY, *extra_keys]
    latest = F.max(struct("received_at", "speed", "volume")).alias("latest")
    return readings.groupBy(keys).agg(latest).select(*keys, "latest.*")


def add_totals(totals: DataFrame) -> DataFrame:
    """Sum partial hourly totals by hour, segment and vehicle type."""
    return totals.groupBy(*HOUR_KEY).agg(
        F.sum("readings").alias("readings"),
        F.sum("volume").alias("volume"),
        F.sum("speed_sum").alias("speed_sum"),
        F.max("last_received_at").alias("last_received_at"),
    )


def versions_table(location: Location) -> MergeTable:
    """Return the table holding the latest version of each reading, partitioned by month."""
    return MergeTable(
        location, _VERSIONS_SCHEMA, latest_versions, month_start("reading_time")
    )


def hourly_table(location: Location) -> MergeTable:
    """Return the hourly totals table, partitioned by month.

    Storing sums and counts keeps the mean exact across batches.
    """
    return MergeTable(
        location, _HOURLY_TOTALS_SCHEMA, add_totals, month_start("hour_start")
    )
