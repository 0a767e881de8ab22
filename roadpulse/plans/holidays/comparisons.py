"""Reports that compare holiday traffic with workdays, year over year and by hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from roadpulse.domain import WORKDAY
from roadpulse.functions.measures import (
    is_car,
    is_congested,
    is_free_flow,
    fraction_where,
    sum_or_zero,
)
from roadpulse.functions.stations import extract_road
from roadpulse.operators.holidays import HOLIDAY_KEY, infer_holiday_year
from roadpulse.plans import views
from roadpulse.sources.tables import InputSource


def holiday_vs_workday(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare each holiday's car speed and volume with workdays on the same segment and hour."""
    holiday_stats = (
        _read_holiday_car_hours(spark, data)
        .groupBy("holiday_name", "segment", "hour")
        .agg(
            count("*").alias("holiday_days"),
            avg("speed").alias("holiday_speed"),
            avg("volume").alias("holiday_volume"),
        )
    )
    workday_stats = (
        views.read_car_hours(spark, data)
        .filter(col("holiday_code") == WORKDAY)
        .groupBy("segment", "hour")
        .agg(
            count("*").alias("workdays"),
            avg("speed").alias("workday_speed"),
            avg("volume").alias("workday_volume"),
        )
    )
    return holiday_stats.join(workday_stats, ["segment", "hour"], "left").select(
        "holiday_name",
        "segment",
        "hour",
        "holiday_days",
        coalesce("workdays", lit(0)).alias("workdays"),
        "holiday_speed",
        "workday_speed",
        "holiday_volume",
        "workday_volume",
    )


def holiday_year_over_year(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare each holiday's car traffic with the same holiday in the previous year.

    Only (holiday day, segment, hour) combinations observed in both years are included.
    New Year days that fall in December are assigned to the following year's holiday.
    """
    holiday_year = infer_holiday_year(col("obs_date")).alias("holiday_year")
    group_keys = [*HOLIDAY_KEY, "segment", "hour"]
    year_window = Window.partitionBy(*group_keys).orderBy("holiday_year")
    yearly_stats = (
        _read_holiday_car_hours(spark, data)
        .groupBy(*group_keys, holiday_year)
        .agg(sum_or_zero("volume").alias("volume"), avg("speed").alias("speed"))
        .withColumn(
            "prior", lag(struct("holiday_year", "volume", "speed")).over(year_window)
        )
    )
    return (
        yearly_stats.filter(col("prior.holiday_year") == col("holiday_year") - 1)
        .groupBy("holiday_name", "holiday_year")
        .agg(
            count("*").alias("cells"),
            F.sum("volume").alias("volume"),
            F.sum("prior.volume").alias("prior_volume"),
            avg("speed").alias("speed"),
            avg("prior.speed").alias("prior_speed"),
        )
        .withColumn("volume_ratio", try_divide("volume", "prior_volume"))
    )


def holiday_best_hours(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find the best and worst hour to drive on each holiday day, per road and direction.

    Hours are ranked by the fraction of car rows at free-flow speed; ties go to the earlier hour.
    """
    group_keys = [*HOLIDAY_KEY, "road", "direction"]
    free_flow_share = col("free_share")
    return (
        views.read_holiday_hours(spark, data)
        .filter(is_car())
        .withColumn("road", extract_road("segment"))
        .groupBy(*group_keys, "hour")
        .agg(fraction_where(is_free_flow()).alias("free_share"))
        .groupBy(*group_keys)
        .agg(
            count("*").cast("int").alias("hours"),
            min_by("hour", struct(-free_flow_share, "hour")).alias("best_hour"),
            F.max(free_flow_share).alias("best_share"),
            min_by("hour", struct(free_flow_share, "hour")).alias("worst_hour"),
            F.min(free_flow_share).alias("worst_share"),
        )
    )


def holiday_direction_balance(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare each road's southbound and northbound volume across the days of a holiday."""
    is_southbound = col("direction") == 0
    south_volume = col("south_volume")
    north_volume = col("north_volume")
    cumulative_window = Window.partitionBy("holiday_name", "road").orderBy(
        "holiday_order"
    )
    return (
        views.read_holiday_hours(spark, data)
        .groupBy("holiday_name", extract_road("segment").alias("road"), "holiday_order")
        .agg(
            sum_or_zero(when(is_southbound, col("volume"))).alias("south_volume"),
            sum_or_zero(when(~is_southbound, col("volume"))).alias("north_volume"),
        )
        .withColumns(
            {
                "south_share": try_divide(south_volume, south_volume + north_volume),
                "running_net_south": F.sum(south_volume - north_volume).over(
                    cumulative_window
                ),
            }
        )
    )


def abnormal_speed_impact(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare car speeds in readings flagged abnormal with normal readings from the same hour."""
    abnormal_flag = col("abnormal")
    speed = col("speed")
    paired_speeds = (
        views.read_holiday_hours(spark, data, ["abnormal"])
        .filter(is_car() & abnormal_flag.isin(0, 1))
        .groupBy(*HOLIDAY_KEY, "obs_date", "hour", "segment")
        .agg(
            F.max(when(abnormal_flag == 1, speed)).alias("marked"),
            F.max(when(abnormal_flag == 0, speed)).alias("unmarked"),
        )
        .dropna(subset=["marked", "unmarked"])
    )
    return paired_speeds.groupBy("holiday_name", "segment").agg(
        count("*").alias("paired_hours"),
        avg("marked").alias("abnormal_speed"),
        avg("unmarked").alias("normal_speed"),
        count_if(is_congested("marked") & ~is_congested("unmarked")).alias(
            "newly_congested"
        ),
    )


def _read_holiday_car_hours(spark: SparkSession, data: InputSource) -> DataFrame:
    return views.read_holiday_hours(spark, data).filter(
        is_car() & (col("holiday_order") > 0)
    )
