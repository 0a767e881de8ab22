"""Reports on typical traffic speeds and speed anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    percentile_approx,
    row_number,
    when,
)

from roadpulse.functions.measures import (
    is_car,
    is_congested,
    fraction_where,
    speed_class,
)
from roadpulse.functions.times import hour_start
from roadpulse.operators.labelling import with_road_attributes
from roadpulse.operators.ranking import value_at_percentile
from roadpulse.plans import views
from roadpulse.sources.tables import InputSource, read_table

_RANKING_KEYS = ("segment", "holiday_code", "hour")


def typical_speed_profile(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the mean and exact percentiles of hourly car speed per segment, day type and hour."""
    return (
        _rank_car_hours(spark, data)
        .groupBy(*_RANKING_KEYS)
        .agg(
            count("*").alias("days"),
            avg("speed").alias("mean_speed"),
            value_at_percentile("speed", 15).alias("p15_speed"),
            value_at_percentile("speed", 50).alias("median_speed"),
            value_at_percentile("speed", 85).alias("p85_speed"),
            fraction_where(is_congested()).alias("congested_share"),
            avg("volume").alias("mean_volume"),
        )
    )


def speed_anomalies(
    spark: SparkSession,
    data: InputSource,
    *,
    below_share: float = 0.75,
    min_days: int = 3,
) -> DataFrame:
    """Find the hours in which car speed was less than ``below_share`` times the baseline speed.

    The baseline is the lower median for the segment, hour and day type. It requires at least
    ``min_days`` days of data.
    """
    baseline_speed = value_at_percentile("speed", 50).over(
        Window.partitionBy(*_RANKING_KEYS)
    )
    return (
        _rank_car_hours(spark, data)
        .withColumns({"usual_speed": baseline_speed, "days": col("total")})
        .filter(
            (col("days") >= min_days)
            & (col("speed") < below_share * col("usual_speed"))
        )
        .select(
            "obs_date",
            "hour",
            "segment",
            "holiday_code",
            "speed",
            "usual_speed",
            "days",
        )
    )


def weighted_speed_bias(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare unweighted and volume-weighted mean speeds; count hours whose speed class differs."""
    unweighted_class = speed_class(col("speed_sum") / col("rows"))
    weighted_class = speed_class(col("weighted_sum") / col("volume"))
    return (
        views.read_clean_readings(spark, data)
        .filter(col("volume") > 0)
        .groupBy(
            "segment", "vehicle_type", hour_start("reading_time").alias("hour_start")
        )
        .agg(
            count("*").alias("rows"),
            F.sum("volume").alias("volume"),
            F.sum("speed").alias("speed_sum"),
            F.sum(col("speed") * col("volume")).alias("weighted_sum"),
        )
        .groupBy("segment", "vehicle_type")
        .agg(
            (F.sum("speed_sum") / F.sum("rows")).alias("plain_speed"),
            (F.sum("weighted_sum") / F.sum("volume")).alias("weighted_speed"),
            count("*").alias("hours"),
            count_if(unweighted_class != weighted_class).alias("hours_reclassed"),
        )
    )


def climb_and_elevation_effect(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare each vehicle type's speed with car speed in the same hours, by climb and elevation."""
    segment_hour_window = Window.partitionBy("segment", "hour_start")
    segment_totals = (
        views.read_hourly_rollup(spark, data)
        .withColumn(
            "car_speed", F.max(when(is_car(), col("speed"))).over(segment_hour_window)
        )
        .filter(col("car_speed").isNotNull())
        .groupBy("segment", "vehicle_type")
        .agg(
            count("*").alias("hours"),
            F.sum("speed").alias("speed_sum"),
            F.sum("car_speed").alias("car_speed_sum"),
        )
    )
    return (
        with_road_attributes(segment_totals, read_table(spark, data, "climb_segments"))
        .groupBy("climb", "high", "vehicle_type")
        .agg(
            F.sum("hours").alias("hours"),
            count("*").alias("segments"),
            (F.sum("speed_sum") / F.sum("hours")).alias("mean_speed"),
            (F.sum("car_speed_sum") / F.sum("hours")).alias("mean_car_speed"),
        )
    )


def approx_speed_quantiles(
    spark: SparkSession, data: InputSource, *, accuracy: int = 400
) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentile speed of each segment and vehicle type.

    Each task aggregates its readings into small sketches with a rank error of 1 / ``accuracy``.
    """
    percentiles = (15, 50, 85)
    estimates = percentile_approx(
        "speed", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        views.read_clean_readings(spark, data)
        .groupBy("segment", "vehicle_type")
        .agg(
            count("*").alias("readings"),
            *[
                estimates[i].alias(f"p{percentile}_speed")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def _rank_car_hours(spark: SparkSession, data: InputSource) -> DataFrame:
    """Rank hourly car speeds per segment, day type and hour; each group has at most one row per day."""
    rank_window = Window.partitionBy(*_RANKING_KEYS).orderBy("speed")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return views.read_car_hours(spark, data).withColumns(
        {
            "running": row_number().over(rank_window),
            "total": count("*").over(unbounded_window),
        }
    )
