"""Derived tables shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring, when

from roadpulse.functions.measures import is_car
from roadpulse.operators import holidays, hourly
from roadpulse.operators.calendar import with_holiday_code
from roadpulse.operators.cleaning import clean
from roadpulse.operators.distribution import repartition_small_scan
from roadpulse.operators.labelling import build_training_rows
from roadpulse.sources.sinks import materialize
from roadpulse.sources.tables import InputSource, Inputs, read_table

_DATE_TEXT_LENGTH = len("yyyy/MM/dd")


def repartition_by_day(readings: DataFrame) -> DataFrame:
    """Repartition a small scan of raw readings, co-locating each day's rows for aggregation."""
    return repartition_small_scan(
        readings, substring("time_text", 1, _DATE_TEXT_LENGTH)
    )


def read_raw(
    spark: SparkSession, data: InputSource, table_name: str = "readings"
) -> DataFrame:
    """Read a table of raw readings, repartitioning by day if the scan is small."""
    return repartition_by_day(read_table(spark, data, table_name))


def read_file_table(
    spark: SparkSession, data: InputSource, table_name: str
) -> DataFrame:
    """Read a table of source files, repartitioning by ``file_path`` if the scan is small."""
    return repartition_small_scan(read_table(spark, data, table_name), "file_path")


def read_clean_readings(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the readings that pass all data quality checks."""
    return clean(read_raw(spark, data), read_table(spark, data, "station_aliases"))


def read_car_readings(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the clean readings for cars only."""
    return read_clean_readings(spark, data).filter(is_car())


def read_hourly_rollup(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the hourly rollup for all vehicle types."""
    return hourly.hourly_rollup(read_clean_readings(spark, data))


def read_car_hours(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the hourly rollup for cars, with each day's ``holiday_code``."""
    rollup = hourly.hourly_rollup(read_car_readings(spark, data))
    return with_holiday_code(rollup, read_table(spark, data, "day_calendar"))


def features(
    spark: SparkSession, data: InputSource, *, cars_only: bool = False
) -> DataFrame:
    """Read the hourly feature table if ``data`` provides its path; otherwise compute it."""
    if isinstance(data, Inputs) and "hourly_features" in data.paths:
        features_df = read_table(spark, data, "hourly_features")
    else:
        readings = read_clean_readings(spark, data)
        if cars_only:
            # Non-car rows are only needed to assign segment codes, so collapse them into one hour.
            placeholder_time = lit("2000-01-01").cast("timestamp_ntz")
            reading_time = when(is_car(), col("reading_time")).otherwise(
                placeholder_time
            )
            readings = readings.withColumn("reading_time", reading_time)
        totals = materialize(
            hourly.hourly_totals(readings.drop("received_at")), "hourly-totals"
        )
        calendar = read_table(spark, data, "day_calendar")
        features_df = hourly.add_features(
            hourly.with_hourly_attributes(totals), calendar
        )
    return features_df.filter(is_car()) if cars_only else features_df


def read_training_data(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the labelled car rows used to train the full-year models."""
    climb_segments = read_table(spark, data, "climb_segments")
    return build_training_rows(features(spark, data, cars_only=True), climb_segments)


def read_labelled_holidays(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return labelled raw readings for the five holidays and the days before them."""
    calendar = read_table(spark, data, "holiday_calendar")
    labelled = holidays.label_holidays(
        read_raw(spark, data, "holiday_readings"), calendar
    )
    return holidays.append_extracts(
        labelled, read_raw(spark, data, "pre_holiday_readings")
    )


def read_holiday_hours(
    spark: SparkSession, data: InputSource, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the hourly rollup for the five holidays and the days before them."""
    aliases = read_table(spark, data, "station_aliases")
    return holidays.holiday_rollup(
        read_labelled_holidays(spark, data), aliases, extra_keys
    )
