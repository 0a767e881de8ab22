"""Clean raw readings with five validation checks."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, element_at, length, lit, when, xxhash64

from roadpulse.functions import stations
from roadpulse.functions.measures import is_finite
from roadpulse.functions.times import parse_reading_time
from roadpulse.operators.distribution import broadcast_if_small, prevent_inlining
from roadpulse.schemas import READING_COLUMNS, require_columns

# The order determines which failure is reported; checks are numbered from 1.
VALIDATION_CHECKS = ("time", "station_ids", "same_carriageway", "speed", "vehicle_type")


def with_reading_time(readings: DataFrame) -> DataFrame:
    """Add ``reading_time``, null where ``time_text`` is not a valid timestamp."""
    return readings.withColumn(
        "reading_time", prevent_inlining(parse_reading_time("time_text"))
    )


def clean(
    readings: DataFrame, aliases: DataFrame, *, test_speed: bool = True
) -> DataFrame:
    """Return the readings that pass all validation checks. Supports batch and streaming input.

    Parses ``time_text`` into ``reading_time``, maps stations to their current ids, and adds
    ``segment`` and ``direction``. Other columns pass through. The cheap speed and vehicle type
    filters are pushed down to the scan, and timestamps are parsed only for rows that pass all
    other checks.

    Args:
        aliases: ``old_id`` and ``new_id`` of renamed stations, one row per ``old_id``.
        test_speed: if false, skip the speed check and keep readings without a measured speed.
    """
    conditions = _validation_conditions()
    if not test_speed:
        del conditions["speed"]
    passthrough_cols = [
        column for column in readings.columns if column not in READING_COLUMNS[:3]
    ]
    return (
        _prepare(readings, aliases)
        .filter(reduce(operator.and_, conditions.values()))
        .select(
            "reading_time",
            col("current_start").alias("start_station"),
            col("current_end").alias("end_station"),
            stations.segment_name("current_start", "current_end").alias("segment"),
            stations.direction_flag("current_start").alias("direction"),
            *passthrough_cols,
        )
    )


def with_failed_test(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``failed_test``: the 1-based index of the first failed check, null for valid rows."""
    conditions = _validation_conditions()
    failures = [
        when(~conditions[name].eqNullSafe(True), index)
        for index, name in enumerate(VALIDATION_CHECKS, 1)
    ]
    failed_test = coalesce(*failures).alias("failed_test")
    return _prepare(readings, aliases).select(*readings.columns, failed_test)


def get_rejected_rows(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean`` drops, with their first failed check's index and name."""
    return (
        with_failed_test(readings, aliases)
        .filter(col("failed_test").isNotNull())
        .withColumn(
            "problem", element_at(lit(list(VALIDATION_CHECKS)), col("failed_test"))
        )
    )


def rename_station(
    df: DataFrame, aliases: DataFrame, station_col: str, output_col: str
) -> DataFrame:
    """Map ``station_col`` through ``aliases`` into ``output_col``. Renames are not transitive.

    The join key is a hash because numeric lookups in a broadcast table are several times cheaper
    than string lookups. The strings are compared with ``between`` to keep them out of the join key.
    """
    lookup_df = broadcast_if_small(aliases.select("old_id", "new_id"))
    station_id = col(station_col)
    old_id = col("old_id")
    join_condition = (xxhash64(station_id) == xxhash64(old_id)) & station_id.between(
        old_id, old_id
    )
    return df.join(lookup_df, join_condition, "left").select(
        *df.columns, coalesce("new_id", station_id).alias(output_col)
    )


def _prepare(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    require_columns(readings, READING_COLUMNS, "readings")
    renamed_df = rename_station(readings, aliases, "start_station", "current_start")
    return with_reading_time(
        rename_station(renamed_df, aliases, "end_station", "current_end")
    )


def _validation_conditions() -> dict[str, Column]:
    start = col("current_start")
    end = col("current_end")
    speed = col("speed")
    id_length = stations.STATION_LENGTH
    same_road = end.startswith(stations.extract_road(start))
    same_direction = end.endswith(stations.extract_direction_letter(start))
    return {
        "time": col("reading_time").isNotNull(),
        "station_ids": (length(start) == id_length) & (length(end) == id_length),
        "same_carriageway": same_road & same_direction,
        "speed": (speed != 0) & is_finite(speed),
        "vehicle_type": col("vehicle_type").isNotNull(),
    }
