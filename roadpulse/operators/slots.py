"""Aggregate readings into five-minute slots and find consecutive runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, when

from roadpulse.domain import SLOT_MINUTES
from roadpulse.functions.measures import is_congested, sum_or_zero
from roadpulse.functions.times import date_of, minutes_interval, slot_start
from roadpulse.operators.distribution import repartition_by_input_size


def group_by_slot(readings: DataFrame) -> GroupedData:
    """Group by ``segment``, ``day`` and ``slot`` after repartitioning by segment and day."""
    with_slot = readings.withColumn("slot", slot_start("reading_time"))
    with_day = with_slot.withColumn("day", date_of("slot"))
    return repartition_by_input_size(with_day, "segment", "day").groupBy(
        "segment", "day", "slot"
    )


def aggregate_slot_speeds(readings: DataFrame) -> DataFrame:
    """Return the unweighted mean ``speed`` and total ``volume`` per ``segment`` and ``slot``."""
    measures = avg("speed").alias("speed"), sum_or_zero("volume").alias("volume")
    return group_by_slot(readings).agg(*measures).drop("day")


def find_congested_slots(readings: DataFrame) -> DataFrame:
    """Return the rows of ``aggregate_slot_speeds`` in which the segment is congested."""
    return aggregate_slot_speeds(readings).filter(is_congested())


def with_first_slot(slots: DataFrame, keys: Sequence[str] = ("segment",)) -> DataFrame:
    """Add ``first_slot``, the start of each run of consecutive slots with the same ``keys``.

    ``slots`` has one row per key and ``slot``, so a window partition holds at most 288 rows per
    day, regardless of how many readings a segment reports.
    """
    time_window = Window.partitionBy(*keys).orderBy("slot")
    slot = col("slot")
    is_consecutive = (
        lag(slot).over(time_window) + minutes_interval(SLOT_MINUTES)
    ).eqNullSafe(slot)
    with_run_starts = slots.withColumn("first_slot", when(~is_consecutive, slot))
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return with_run_starts.withColumn(
        "first_slot", F.max("first_slot").over(running_window)
    )


def runs(slots: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return one row per run, with ``first_slot``, ``last_slot``, ``slots`` and ``aggregates``."""
    return (
        with_first_slot(slots, keys)
        .groupBy(*keys, "first_slot")
        .agg(F.max("slot").alias("last_slot"), count("*").alias("slots"), *aggregates)
    )


def find_long_runs(slots: DataFrame, keys: Sequence[str], min_slots: int) -> DataFrame:
    """Return runs of at least ``min_slots`` from ``slots`` aggregated with ``group_by_slot``.

    Runs are first computed within each day, reusing the existing partitioning. Only those that are
    long enough or touch a day boundary are shuffled to be merged across days.
    """
    slot_interval = minutes_interval(SLOT_MINUTES)
    first_slot = col("first_slot")
    last_slot = col("last_slot")
    is_long = col("slots") >= min_slots
    touches_midnight = (first_slot - slot_interval).cast("date") != (
        last_slot + slot_interval
    ).cast("date")
    time_window = Window.partitionBy(*keys).orderBy("last_slot")
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_consecutive = (lag(last_slot).over(time_window) + slot_interval).eqNullSafe(
        first_slot
    )
    return (
        runs(slots, [*keys, "day"])
        .filter(is_long | touches_midnight)
        .withColumn("first_slot", when(~is_consecutive, first_slot))
        .withColumn("first_slot", F.max(first_slot).over(running_window))
        .groupBy(*keys, "first_slot")
        .agg(F.max(last_slot).alias("last_slot"), F.sum("slots").alias("slots"))
        .filter(is_long)
    )
