"""Data quality checks for the calendar and climb segment lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from roadpulse.functions.stations import is_segment_name
from roadpulse.functions.times import parse_compact_date


def find_duplicate_keys(lookup: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null values of ``key``, with their row count as ``entries``."""
    key_counts = (
        lookup.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("entries"))
    )
    return key_counts.filter(col("entries") > 1)


def find_lookup_problems(
    day_calendar: DataFrame, holiday_calendar: DataFrame, climb_segments: DataFrame
) -> DataFrame:
    """Return one row per lookup key that is malformed, has conflicting values or is duplicated."""
    is_valid_date = parse_compact_date(col("date_start")).isNotNull()
    holiday_cols = ["holiday_name", "holiday_order"]
    reports = [
        _validate_lookup(
            "day_calendar", day_calendar, "date_start", ["holiday_code"], is_valid_date
        ),
        _validate_lookup(
            "holiday_calendar",
            holiday_calendar,
            "date_start",
            holiday_cols,
            is_valid_date,
        ),
        _validate_lookup(
            "climb_segments",
            climb_segments,
            "segment",
            ["climb"],
            is_segment_name("segment"),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _validate_lookup(
    table_name: str,
    lookup: DataFrame,
    key: str,
    value_cols: Sequence[str],
    is_valid_key: Column,
) -> DataFrame:
    problem = (
        when(~is_valid_key.eqNullSafe(True), "bad_key")
        .when(col("values") > 1, "several_values")
        .when(col("entries") > 1, "repeated")
    )
    return (
        lookup.groupBy(key)
        .agg(
            count("*").alias("entries"),
            count_distinct(struct(*value_cols)).alias("values"),
        )
        .select(
            lit(table_name).alias("lookup_table"),
            col(key).cast("string").alias("lookup_key"),
            problem.alias("problem"),
            "entries",
        )
        .filter(col("problem").isNotNull())
    )
