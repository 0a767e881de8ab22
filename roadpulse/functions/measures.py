"""Speed classification and aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnan, lit, when

from roadpulse.domain import (
    CAR_VEHICLE_TYPE,
    CONGESTED,
    CONGESTED_SPEED_THRESHOLD,
    FREE,
    FREE_FLOW_SPEED_THRESHOLD,
    SLOW,
)


def is_car() -> Column:
    """Return whether ``vehicle_type`` is the code for cars."""
    return col("vehicle_type") == CAR_VEHICLE_TYPE


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite. False for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def is_congested(speed: str = "speed") -> Column:
    """Return whether the ``speed`` column is below the congestion threshold."""
    return col(speed) < CONGESTED_SPEED_THRESHOLD


def is_free_flow(speed: str = "speed") -> Column:
    """Return whether the ``speed`` column is above the free-flow threshold."""
    return col(speed) > FREE_FLOW_SPEED_THRESHOLD


def speed_class(speed: Column) -> Column:
    """Classify speed as 0 (below 50 km/h), 1 (50-80 inclusive) or 2 (above); null for null/NaN."""
    return (
        when(speed < CONGESTED_SPEED_THRESHOLD, CONGESTED)
        .when(speed <= FREE_FLOW_SPEED_THRESHOLD, SLOW)
        .when((speed > FREE_FLOW_SPEED_THRESHOLD) & ~isnan(speed), FREE)
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in a group where ``condition`` is true, ignoring nulls."""
    return avg(condition.cast("int"))
