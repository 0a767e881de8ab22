"""Data quality checks on source data: invalid rows, duplicates, hot keys and late arrivals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
)

from roadpulse.functions.measures import speed_class, sum_or_zero
from roadpulse.functions.times import (
    date_of,
    hour_start,
    minutes_interval,
    seconds_between,
)
from roadpulse.operators import cleaning
from roadpulse.operators.distribution import repartition_by_input_size, short_scans
from roadpulse.operators.hourly import HOUR_KEY
from roadpulse.operators.lookups import find_lookup_problems
from roadpulse.operators.ranking import value_at_percentile, value_histogram
from roadpulse.plans import views
from roadpulse.sources.sinks import materialize
from roadpulse.sources.tables import InputSource, read_source_table, read_table

READING_TABLES = ("readings", "holiday_readings", "pre_holiday_readings")
LOOKUP_TABLES = ("day_calendar", "holiday_calendar", "climb_segments")

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def table_shapes(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the rows and columns of the raw reading and lookup tables."""
    tables = {
        name: read_source_table(spark, data, name)
        for name in READING_TABLES + LOOKUP_TABLES
    }
    shapes = [
        table.agg(
            lit(name).alias("source_table"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, shapes)


def cleaning_funnel(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the rows and vehicles remaining after each validation check, per readings table.

    Stage 0 is the raw table. A row that fails several checks counts as dropped only at the first.
    """
    aliases = read_table(spark, data, "station_aliases")
    stages = array(
        [_stage_counts(stage) for stage in range(len(cleaning.VALIDATION_CHECKS) + 1)]
    )
    funnels = [
        cleaning.with_failed_test(views.read_raw(spark, data, table_name), aliases)
        .agg(stages.alias("stages"))
        .select(lit(table_name).alias("source_table"), inline("stages"))
        for table_name in READING_TABLES
    ]
    return reduce(DataFrame.unionByName, funnels)


def rejected_readings(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the raw readings rejected by cleaning, each with its first failed validation check."""
    return cleaning.get_rejected_rows(
        views.read_raw(spark, data), read_table(spark, data, "station_aliases")
    )


def validate_lookups(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find calendar and climb lookup entries that are invalid or would cause join fan-out."""
    return find_lookup_problems(
        *[read_table(spark, data, name) for name in LOOKUP_TABLES]
    )


def late_arrival_profile(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute daily statistics of the delay, in seconds, between event time and arrival time.

    The median and 99th percentile are exact. Use them to choose how long to wait before publishing.
    """
    delay = col("delay")
    delays = views.read_clean_readings(spark, data).select(
        date_of("reading_time").alias("obs_date"),
        seconds_between(col("reading_time"), col("received_at")).alias("delay"),
    )
    histogram = value_histogram(
        delays, ["obs_date"], "delay", floor(delay / _SECONDS_PER_DAY)
    )
    return histogram.groupBy("obs_date").agg(
        F.sum("rows").alias("readings"),
        sum_or_zero(when(delay > _SECONDS_PER_HOUR, col("rows"))).alias("over_hour"),
        sum_or_zero(when(delay > _SECONDS_PER_DAY, col("rows"))).alias("over_day"),
        value_at_percentile("delay", 50).alias("median_delay"),
        value_at_percentile("delay", 99).alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )


def restated_hours(
    spark: SparkSession, data: InputSource, *, wait_minutes: int = 60
) -> DataFrame:
    """List the hourly aggregates that late readings updated or created after publication time.

    An hour is published ``wait_minutes`` after it ends.
    """
    is_late = col("received_at") > col("hour_start") + minutes_interval(
        60 + wait_minutes
    )
    published_class = speed_class(col("published_speed"))
    final_class = speed_class(col("final_speed"))
    return (
        views.read_clean_readings(spark, data)
        .withColumn("hour_start", hour_start("reading_time"))
        .groupBy(*HOUR_KEY)
        .agg(
            count_if(is_late).alias("late_readings"),
            sum_or_zero(when(is_late, col("volume"))).alias("late_volume"),
            avg(when(~is_late, col("speed"))).alias("published_speed"),
            avg("speed").alias("final_speed"),
        )
        .filter(col("late_readings") > 0)
        .withColumn("class_changed", published_class != final_class)
    )


def repeated_reading_report(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count duplicated readings and the excess volume they add, per segment."""
    volume_or_zero = coalesce("volume", lit(0))
    has_conflict = (
        (F.min("speed") != F.max("speed"))
        | (F.min(volume_or_zero) != F.max(volume_or_zero))
        | count("volume").between(1, count("*") - 1)
    )
    readings = views.read_clean_readings(spark, data).withColumn(
        "day", date_of("reading_time")
    )
    report = (
        repartition_by_input_size(readings, "segment", "day")
        .groupBy("segment", "day", "reading_time", "vehicle_type")
        .agg(
            count("*").alias("rows"),
            has_conflict.alias("conflicting"),
            (F.sum(volume_or_zero) - F.max(volume_or_zero)).alias("excess_volume"),
        )
        .groupBy("segment")
        .agg(
            F.sum("rows").alias("delivered_rows"),
            count("*").alias("readings"),
            count_if(col("rows") > 1).alias("repeated"),
            count_if("conflicting").alias("conflicting"),
            F.sum("excess_volume").alias("excess_volume"),
        )
    )
    with short_scans(spark):
        return materialize(report, "repeated-readings")


def approx_heavy_station_pairs(
    spark: SparkSession, data: InputSource, *, above_percent: float = 1
) -> DataFrame:
    """Find heavy hitters: raw station pairs that each exceed ``above_percent`` of all rows.

    Partial aggregation yields one count per pair in each task, which costs no more than a sketch,
    so the estimates are in fact exact. The total row count comes from the Parquet footers.
    """
    pair_cols = ["start_station", "end_station"]
    readings = read_table(spark, data, "readings")
    total_rows = readings.count()
    return (
        readings.dropna(subset=pair_cols)
        .groupBy(*pair_cols)
        .agg(count("*").alias("row_estimate"))
        .filter(100 * col("row_estimate") > above_percent * total_rows)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )


def _stage_counts(stage: int) -> Column:
    failed_test = col("failed_test")
    is_retained = failed_test.isNull() | (failed_test > stage)
    return struct(
        lit(stage).alias("stage"),
        count_if(is_retained).alias("rows_left"),
        count_if(failed_test == stage).alias("rows_dropped"),
        sum_or_zero(when(is_retained, col("volume"))).alias("volume_left"),
    )
