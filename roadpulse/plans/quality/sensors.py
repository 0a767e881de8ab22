"""Completeness and plausibility checks for segment sensor data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    sequence,
    try_divide,
    when,
    window,
    xxhash64,
)

from roadpulse.domain import SLOT_MINUTES, SLOTS_PER_DAY
from roadpulse.functions.measures import sum_or_zero
from roadpulse.functions.stations import explode_endpoints, extract_road
from roadpulse.functions.times import (
    date_of,
    hour_start,
    month_start,
    seconds_between,
    slot_start,
)
from roadpulse.operators.hourly import hourly_rollup
from roadpulse.operators.slots import group_by_slot, find_long_runs
from roadpulse.plans import views
from roadpulse.sources.sinks import write_parquet
from roadpulse.sources.storage import resolve_output_folder
from roadpulse.sources.tables import InputSource

# A sketch of 2**14 registers takes about 8 KB and has a standard error of 0.8 percent.
_SKETCH_BITS = 14


def segment_day_coverage(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the slots and hours with readings, per segment and day.

    Days with no readings between a segment's first and last day are zero-filled.
    """
    slot_bit = expr(f"shiftleft(1, int(minute(reading_time) div {SLOT_MINUTES}))")
    daily_counts = (
        views.read_clean_readings(spark, data)
        .groupBy("segment", hour_start("reading_time").alias("hour_start"))
        .agg(bit_count(bit_or(slot_bit)).alias("slots"))
        .groupBy("segment", date_of("hour_start").alias("day"))
        .agg(F.sum("slots").alias("slots"), count("*").alias("hours"))
    )
    next_day = lead("day").over(Window.partitionBy("segment").orderBy("day"))
    date_range = sequence("day", coalesce(date_sub("next_day", 1), "day"))
    has_readings = col("obs_date") == col("day")
    return (
        daily_counts.withColumn("next_day", next_day)
        .withColumn("obs_date", explode(date_range))
        .select(
            "segment",
            "obs_date",
            when(has_readings, col("slots")).otherwise(0).cast("int").alias("slots"),
            when(has_readings, col("hours")).otherwise(0).cast("int").alias("hours"),
        )
        .withColumn("coverage", col("slots") / SLOTS_PER_DAY)
    )


def reporting_gaps(
    spark: SparkSession, data: InputSource, *, over_minutes: int = 60
) -> DataFrame:
    """List the outages in which a segment sent no valid reading for more than ``over_minutes``.

    Such a gap cannot fit inside a tumbling window of that length, so only the first and last
    reading times of each window are shuffled and compared.
    """
    period = window("reading_time", f"{over_minutes} minutes")["start"].alias("period")
    segment_window = Window.partitionBy("segment").orderBy("period")
    gap_seconds = seconds_between(col("last_seen"), col("next_seen"))
    return (
        views.read_clean_readings(spark, data)
        .groupBy("segment", period)
        .agg(
            F.min("reading_time").alias("first_seen"),
            F.max("reading_time").alias("last_seen"),
        )
        .select(
            "segment",
            "last_seen",
            lead("first_seen").over(segment_window).alias("next_seen"),
        )
        .filter(gap_seconds > 60 * over_minutes)
        .withColumn("gap_minutes", floor(gap_seconds / 60))
    )


def stuck_sensor_runs(
    spark: SparkSession, data: InputSource, *, min_slots: int = 6
) -> DataFrame:
    """Find runs of at least ``min_slots`` slots in which a segment reported a constant car speed."""
    constant_speed_slots = (
        group_by_slot(views.read_car_readings(spark, data))
        .agg(F.min("speed").alias("speed"), F.max("speed").alias("max_speed"))
        .filter(col("speed") == col("max_speed"))
    )
    stuck_runs = find_long_runs(constant_speed_slots, ["segment", "speed"], min_slots)
    return stuck_runs.select("segment", "first_slot", "last_slot", "slots", "speed")


def fill_hourly_gaps(
    spark: SparkSession, data: InputSource, *, max_missing: int = 3
) -> DataFrame:
    """Fill short gaps in each segment's hourly car speed series by linear interpolation.

    Gaps longer than ``max_missing`` hours are left entirely unfilled.
    """
    segment_window = Window.partitionBy("segment").orderBy("hour_start")
    hours_to_next = (
        seconds_between(col("hour_start"), lead("hour_start").over(segment_window))
        / 3600
    )
    steps = (
        when(hours_to_next <= max_missing + 1, hours_to_next).otherwise(1).cast("int")
    )
    step, speed = col("step"), col("speed")
    interpolated_speed = speed + (col("next_speed") - speed) * step / col("steps")
    return (
        hourly_rollup(views.read_car_readings(spark, data))
        .withColumns({"steps": steps, "next_speed": lead(speed).over(segment_window)})
        .withColumn("step", explode(sequence(lit(0), col("steps") - 1)))
        .select(
            "segment",
            (col("hour_start") + step.cast("interval hour")).alias("hour_start"),
            when(step > 0, interpolated_speed).otherwise(speed).alias("speed"),
            (step > 0).alias("filled"),
        )
    )


def station_flow_balance(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare each station's daily inbound and outbound volume.

    A ratio far from 1 indicates a ramp or a faulty counter.
    """
    daily_volume = (
        views.read_clean_readings(spark, data)
        .groupBy("segment", date_of("reading_time").alias("obs_date"))
        .agg(sum_or_zero("volume").alias("volume"))
    )
    return (
        daily_volume.select("obs_date", "volume", explode_endpoints("segment"))
        .groupBy("station", "obs_date")
        .agg(
            F.sum(when(col("arrives"), col("volume"))).alias("volume_in"),
            F.sum(when(~col("arrives"), col("volume"))).alias("volume_out"),
        )
        .withColumn("out_in_ratio", try_divide("volume_out", "volume_in"))
    )


def approx_distinct_coverage(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct (segment, slot) pairs for each road, per month and overall.

    One HyperLogLog sketch per road and arrival month is written to ``summaries``. The totals,
    whose ``month_start`` is null, merge the saved sketches without rescanning the readings.
    """
    segment_slot = xxhash64("segment", slot_start("reading_time")).alias("segment_slot")
    summaries = (
        views.read_clean_readings(spark, data)
        .select(
            extract_road("segment").alias("road"),
            month_start("received_at").alias("month_start"),
            segment_slot,
        )
        .groupBy("road", "month_start")
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("segment_slot", _SKETCH_BITS).alias("sketch"),
        )
    )
    target = (
        resolve_output_folder(spark, output, "approx_distinct_coverage") / "summaries"
    )
    return (
        write_parquet(summaries, target)
        .groupingSets([["road", "month_start"], ["road"]], "road", "month_start")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("segment_slots"),
        )
    )
