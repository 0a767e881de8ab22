"""Traffic volume reports by segment and road."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    max_by,
    min_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from roadpulse.domain import CAR_VEHICLE_TYPE, FREE_FLOW_SPEED_THRESHOLD, VEHICLE_TYPES
from roadpulse.functions.measures import is_car, is_congested, sum_or_zero
from roadpulse.functions.stations import direction_flag, extract_road
from roadpulse.functions.times import date_of, month_start
from roadpulse.operators.travel import with_length
from roadpulse.plans import views
from roadpulse.sources.tables import InputSource


def daily_segment_summary(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each segment's daily volume, peak hour, and hour with the lowest car speed.

    Ties go to the earlier hour.
    """
    car_speed = col("car_speed")
    speed_sort_key = when(car_speed.isNotNull(), struct(car_speed, "hour"))
    return (
        views.read_hourly_rollup(spark, data)
        .groupBy("segment", "obs_date", "hour")
        .agg(
            sum_or_zero("volume").alias("volume"),
            F.max(when(is_car(), col("speed"))).alias("car_speed"),
        )
        .groupBy("segment", "obs_date")
        .agg(
            count("*").cast("int").alias("hours"),
            F.sum("volume").alias("volume"),
            max_by("hour", struct("volume", -col("hour"))).alias("peak_hour"),
            F.max("volume").alias("peak_volume"),
            min_by("hour", speed_sort_key).alias("slowest_hour"),
            F.min(car_speed).alias("slowest_speed"),
        )
    )


def road_traffic_totals(spark: SparkSession, data: InputSource) -> DataFrame:
    """Aggregate traffic by road, direction and month, with subtotals and a grand total.

    ``detail_level`` is the number of grouping columns for a row. Hourly rows are pre-aggregated
    by segment and month, so the rollup only expands those aggregates into its four grouping sets.
    """
    rollup_columns = ("road", "direction", "month_start")
    monthly = (
        views.read_hourly_rollup(spark, data)
        .groupBy("segment", month_start("obs_date").alias("month_start"))
        .agg(
            count("*").alias("rows"),
            F.sum("volume").alias("volume"),
            F.sum("speed").alias("speed_sum"),
            count_if(is_congested()).alias("congested"),
        )
        .withColumns(
            {"road": extract_road("segment"), "direction": direction_flag("segment")}
        )
    )
    totals = monthly.rollup(*rollup_columns).agg(
        count_distinct("segment").alias("segments"),
        F.sum("rows").alias("hourly_rows"),
        sum_or_zero("volume").alias("volume"),
        (F.sum("speed_sum") / F.sum("rows")).alias("mean_speed"),
        (F.sum("congested") / F.sum("rows")).alias("congested_share"),
        (len(rollup_columns) - bit_count(grouping_id())).alias("detail_level"),
    )
    return totals.select("detail_level", *totals.columns[:-1])


def vehicle_mix(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each segment's monthly volume by vehicle type, along with the share of cars."""
    vehicle_type = col("vehicle_type")

    def sum_volume_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("volume")))

    return (
        views.read_clean_readings(spark, data)
        .groupBy("segment", month_start("reading_time").alias("month_start"))
        .agg(
            *[
                sum_volume_if(vehicle_type == code).alias(f"volume_{code}")
                for code in VEHICLE_TYPES
            ],
            sum_volume_if(~vehicle_type.isin(*VEHICLE_TYPES)).alias("volume_other"),
            try_divide(
                sum_volume_if(vehicle_type == CAR_VEHICLE_TYPE), F.sum("volume")
            ).alias("car_share"),
        )
    )


def vehicle_delay_hours(
    spark: SparkSession,
    data: InputSource,
    *,
    free_speed: float = FREE_FLOW_SPEED_THRESHOLD,
) -> DataFrame:
    """Sum vehicle-km, vehicle-hours and delay hours relative to ``free_speed`` per road and day.

    Segments without a known length are excluded. Lengths are joined to each segment's daily
    aggregates rather than to every reading.
    """
    speed = col("speed")
    volume = col("volume")
    length_km = col("length_km")
    delay_per_km = when(speed < free_speed, volume * (1 / speed - 1 / free_speed))
    daily_per_km = (
        views.read_clean_readings(spark, data)
        .filter((speed > 0) & (volume > 0))
        .groupBy("segment", date_of("reading_time").alias("obs_date"))
        .agg(
            F.sum(volume).alias("volume"),
            F.sum(volume / speed).alias("hours"),
            sum_or_zero(delay_per_km).alias("lost_hours"),
        )
    )
    return (
        with_length(daily_per_km)
        .withColumns(
            {"road": extract_road("segment"), "direction": direction_flag("segment")}
        )
        .groupBy("road", "direction", "obs_date")
        .agg(
            F.sum(length_km * volume).alias("vehicle_km"),
            F.sum(length_km * col("hours")).alias("vehicle_hours"),
            F.sum(length_km * col("lost_hours")).alias("delay_hours"),
        )
    )


def rolling_weekly_trend(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each segment's rolling seven-day car volume and speed, plus the prior week's speed."""
    segment_window = Window.partitionBy("segment").orderBy(unix_date("obs_date"))
    week = segment_window.rangeBetween(-6, 0)
    prior_week = segment_window.rangeBetween(-13, -7)

    def mean_speed(window: WindowSpec) -> Column:
        return F.sum("speed_sum").over(window) / F.sum("rows").over(window)

    return (
        views.read_car_readings(spark, data)
        .groupBy("segment", date_of("reading_time").alias("obs_date"))
        .agg(
            count("*").alias("rows"),
            F.sum("speed").alias("speed_sum"),
            sum_or_zero("volume").alias("volume"),
        )
        .select(
            "segment",
            "obs_date",
            count("*").over(week).cast("int").alias("week_days"),
            F.sum("volume").over(week).alias("week_volume"),
            mean_speed(week).alias("week_speed"),
            mean_speed(prior_week).alias("prior_week_speed"),
        )
    )
