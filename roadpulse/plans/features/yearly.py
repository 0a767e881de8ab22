"""Jobs that clean raw readings and build the hourly feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, hour, row_number

from roadpulse.concurrency import run_concurrently
from roadpulse.functions.measures import sum_or_zero
from roadpulse.functions.times import date_of, hour_start
from roadpulse.operators import cleaning, hourly
from roadpulse.operators.dictionary import (
    DICTIONARY_SCHEMA,
    build_dictionary,
    encode_segments,
)
from roadpulse.operators.lookups import find_duplicate_keys
from roadpulse.plans import views
from roadpulse.sources.sinks import (
    export_csv,
    materialize,
    read_parquet,
    table_shape,
    write_parquet,
    write_report,
)
from roadpulse.sources.storage import Location, resolve_output_folder
from roadpulse.sources.tables import InputSource, read_months, read_table

DICTIONARY_CUTOFF = dt.date(2020, 7, 1)

_FEATURE_INPUTS = ("readings", "station_aliases", "day_calendar")


def clean_readings(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Validate raw readings and add timestamp, segment and direction columns.

    Rejected rows are written unchanged to ``quarantine``, each with its first failed check.
    """
    readings = views.read_raw(spark, data)
    aliases = read_table(spark, data, "station_aliases")
    output_dir = resolve_output_folder(spark, output, "clean_readings")
    write_parquet(
        cleaning.get_rejected_rows(readings, aliases), output_dir / "quarantine"
    )
    return cleaning.clean(readings, aliases)


def hourly_rollup(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute total volume and mean speed per hour, segment and vehicle type."""
    return views.read_hourly_rollup(spark, data).select(
        "obs_date", "hour", "segment", "direction", "vehicle_type", "volume", "speed"
    )


def segment_dictionary(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Build the same segment codes as the hourly features and write them to ``dictionary``."""
    dictionary_dir = (
        resolve_output_folder(spark, output, "segment_dictionary") / "dictionary"
    )
    return write_parquet(
        build_dictionary(views.read_clean_readings(spark, data)), dictionary_dir
    )


def hourly_features(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    year: int | None = None,
    dictionary: str | None = None,
) -> DataFrame:
    """Aggregate raw readings to hourly volume and mean speed per segment, with calendar features.

    Writes ``features`` (Parquet, sorted by date, segment code and hour), the CSV export
    ``features_csv``, any duplicate calendar dates, and a report of table sizes and dropped rows.
    The readings are parsed once; all downstream steps read the materialized hourly totals.

    If ``year`` is set, readings are filtered to that year, with partition pruning for a landed
    table. Segment codes are rebuilt unless ``dictionary`` is the path of a saved dictionary.
    """
    output_dir = resolve_output_folder(spark, output, "hourly_features")
    inputs = {name: read_table(spark, data, name) for name in _FEATURE_INPUTS}
    if year is not None:
        months = [dt.date(year, month, 1) for month in range(1, 13)]
        is_in_year = col("time_text").startswith(f"{year:04d}")
        inputs["readings"] = read_months(spark, data, lambda: months).filter(is_in_year)
    readings, aliases, calendar = inputs.values()
    segment_codes = (
        read_parquet(Location(spark, dictionary), DICTIONARY_SCHEMA)
        if dictionary
        else None
    )
    cleaned_df = cleaning.clean(
        views.repartition_by_day(readings.drop("received_at")), aliases
    )
    totals = materialize(hourly.hourly_totals(cleaned_df), "hourly-totals")
    features = hourly.add_features(
        hourly.with_hourly_attributes(totals), calendar, segment_codes
    )

    def write_features() -> DataFrame:
        saved_df = write_parquet(
            features.orderBy(*hourly.OUTPUT_SORT_COLUMNS), output_dir / "features"
        )
        export_csv(saved_df, output_dir / "features_csv")
        return saved_df

    def collect_metrics() -> dict:
        duplicate_dates = find_duplicate_keys(calendar, "date_start")
        export_csv(duplicate_dates, output_dir / "repeated_calendar_dates")
        input_shapes = {name: table_shape(df) for name, df in inputs.items()}
        valid_count, hourly_row_count = totals.agg(
            sum_or_zero("readings"), count("*")
        ).first()
        return input_shapes | {
            "features": {"rows": hourly_row_count, "columns": len(features.columns)},
            "dropped_readings": input_shapes["readings"]["rows"] - valid_count,
            "repeated_calendar_dates": duplicate_dates.count(),
        }

    saved_df, metrics = run_concurrently(spark, [write_features, collect_metrics])
    write_report(output_dir, **metrics)
    return saved_df


def feature_preview(
    spark: SparkSession, data: InputSource, *, rows: int = 5
) -> DataFrame:
    """Return the first ``rows`` hourly feature rows in output sort order."""
    features = views.features(spark, data)
    row_position = row_number().over(Window.orderBy(*hourly.OUTPUT_SORT_COLUMNS))
    preview_df = features.orderBy(*hourly.OUTPUT_SORT_COLUMNS).limit(rows)
    return preview_df.select(row_position.alias("row_position"), *features.columns)


def encode_with_saved_dictionary(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    cutoff: dt.date = DICTIONARY_CUTOFF,
) -> DataFrame:
    """Encode hourly rows on or after ``cutoff`` using a dictionary of the segments seen before it.

    A fitted model needs the codes it was trained on, so unseen segments get -1 rather than shifting
    existing codes. The dictionary is written to ``dictionary`` and read back for encoding.
    """
    hour_col = hour_start("reading_time").alias("hour_start")
    counts = (
        views.read_clean_readings(spark, data)
        .groupBy(hour_col, "segment")
        .agg(count("*").alias("readings"))
    )
    hourly_df = materialize(counts, "segment-hours").select(
        date_of("hour_start").alias("obs_date"),
        hour("hour_start").alias("hour"),
        "segment",
        "readings",
    )
    is_before_cutoff = col("obs_date") < cutoff
    dictionary_dir = (
        resolve_output_folder(spark, output, "encode_with_saved_dictionary")
        / "dictionary"
    )
    dictionary = write_parquet(
        build_dictionary(hourly_df.filter(is_before_cutoff)), dictionary_dir
    )
    return encode_segments(hourly_df.filter(~is_before_cutoff), dictionary)
