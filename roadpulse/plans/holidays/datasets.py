"""Jobs that build the holiday extracts and an hourly dataset for each holiday."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadpulse.concurrency import run_concurrently
from roadpulse.domain import HOLIDAY_EXTRACTS, PRE_HOLIDAY_ORDER
from roadpulse.operators import holidays
from roadpulse.operators.dictionary import encode_segments
from roadpulse.operators.hourly import OUTPUT_SORT_COLUMNS
from roadpulse.plans import views
from roadpulse.schemas import READING_COLUMNS
from roadpulse.sources.sinks import (
    export_csv,
    rebalance_for_write,
    materialize,
    table_shape,
    write_parquet,
    write_report,
)
from roadpulse.sources.stages import StagedPipeline
from roadpulse.sources.storage import Location, resolve_output_folder
from roadpulse.sources.tables import InputSource, find, read_months, read_table

_INPUTS = (
    "holiday_readings",
    "pre_holiday_readings",
    "holiday_calendar",
    "station_aliases",
)
_YEAR_PARTITION_COLUMNS = ("year",)


def select_pre_holiday(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    days_before: int = 1,
) -> DataFrame:
    """Extract the readings for the days before each holiday starts.

    Writes one CSV directory per holiday under ``extracts``, which the holiday jobs accept as their
    ``pre_holiday_readings`` input.
    """
    pre_holiday_df = read_pre_holiday_readings(spark, data, days_before)
    pre_holiday_df = materialize(
        rebalance_for_write(pre_holiday_df, ["holiday_name"]), "holiday-eves"
    )
    extracts = pre_holiday_df.select(
        *READING_COLUMNS, col("holiday_name").alias("extract_name")
    )
    target_dir = resolve_output_folder(spark, output, "select_pre_holiday") / "extracts"
    export_csv(
        extracts.replace(HOLIDAY_EXTRACTS, subset="extract_name"),
        target_dir,
        ["extract_name"],
    )
    return pre_holiday_df


def read_pre_holiday_readings(
    spark: SparkSession, data: InputSource, days_before: int = 1
) -> DataFrame:
    """Read pre-holiday readings, scanning only the relevant month partitions of a landed table."""
    calendar = read_table(spark, data, "holiday_calendar")

    def get_pre_holiday_dates() -> list[dt.date]:
        return [
            row.obs_date
            for row in holidays.holiday_eves(calendar, days_before).collect()
        ]

    return holidays.select_pre_holiday_readings(
        read_months(spark, data, get_pre_holiday_dates), calendar, days_before
    )


def append_csv_extracts(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Union the five prebuilt pre-holiday extracts by column name.

    The extracts are the tables ``prior_lunar``, ``prior_dragon``, ``prior_moon``,
    ``prior_new_year`` and ``prior_national``. Files may differ in column order and may include a
    row index; ``abnormal`` is null for files without that column. Values are not validated or
    modified. Writes ``appended``.
    """

    def read_extract(holiday_name: str, table_name: str) -> DataFrame:
        df = read_table(spark, data, table_name)
        abnormal_flag = (
            col("abnormal") if "abnormal" in df.columns else lit(None).cast("int")
        )
        return df.select(
            *READING_COLUMNS,
            abnormal_flag.alias("abnormal"),
            lit(holiday_name).alias("holiday_name"),
            lit(PRE_HOLIDAY_ORDER).alias("holiday_order"),
        )

    extracts = [
        read_extract(holiday_name, table_name)
        for holiday_name, table_name in HOLIDAY_EXTRACTS.items()
    ]
    target_dir = (
        resolve_output_folder(spark, output, "append_csv_extracts") / "appended"
    )
    return write_parquet(reduce(DataFrame.unionByName, extracts), target_dir)


def label_holiday_readings(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Label holiday readings from the calendar and append the five pre-holiday extracts.

    Writes ``labelled``, partitioned by year, and returns the saved table.
    """
    target_dir = (
        resolve_output_folder(spark, output, "label_holiday_readings") / "labelled"
    )
    return write_parquet(
        views.read_labelled_holidays(spark, data), target_dir, _YEAR_PARTITION_COLUMNS
    )


def holiday_rollup(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute total volume and mean speed per hour of each holiday day, without writing output."""
    return views.read_holiday_hours(spark, data)


def holiday_features(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    staging: str | None = None,
) -> DataFrame:
    """Build hourly features for five holidays and the days before them, one dataset per holiday.

    The stages ``labelled``, ``appended``, ``rolled_up`` and ``final`` are saved under ``staging``,
    partitioned by year, and a rerun resumes from the last completed stage. Writes ``by_holiday``
    (Parquet, partitioned by year), ``by_holiday_csv`` and a report of input sizes to ``output``.
    """
    output_dir = resolve_output_folder(spark, output, "holiday_features")
    inputs = {name: read_table(spark, data, name) for name in _INPUTS}
    readings, extracts, calendar, aliases = inputs.values()
    pipeline = StagedPipeline(
        Location(spark, staging) if staging else output_dir / "staging",
        [find(spark, data, name) for name in _INPUTS],
    )

    def run_pipeline() -> DataFrame:
        labelled_df = pipeline.save(
            "labelled",
            lambda: holidays.label_holidays(
                views.repartition_by_day(readings), calendar
            ),
            _YEAR_PARTITION_COLUMNS,
        )
        appended_df = pipeline.save(
            "appended",
            lambda: holidays.append_extracts(
                labelled_df, views.repartition_by_day(extracts)
            ),
            _YEAR_PARTITION_COLUMNS,
        )
        hourly_df = pipeline.save(
            "rolled_up",
            lambda: holidays.holiday_rollup(appended_df, aliases),
            _YEAR_PARTITION_COLUMNS,
        )
        features = pipeline.save(
            "final", lambda: _build_sorted_features(hourly_df), _YEAR_PARTITION_COLUMNS
        )
        return _export_datasets(features, output_dir)

    def get_input_shapes() -> dict:
        return {name: table_shape(df) for name, df in inputs.items()}

    saved_df, input_shapes = run_concurrently(spark, [run_pipeline, get_input_shapes])
    write_report(output_dir, **input_shapes)
    return saved_df


def holiday_features_abnormal(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Build the holiday features with the ``abnormal`` flag as an additional grouping key.

    Pre-holiday rows have no such flag and are kept with a null value. Writes ``by_holiday``
    (Parquet, partitioned by year) and ``by_holiday_csv``.
    """
    hourly_df = materialize(
        views.read_holiday_hours(spark, data, ["abnormal"]), "holiday-hours"
    )
    features = materialize(
        _build_sorted_features(hourly_df, ["abnormal"]), "holiday-features"
    )
    return _export_datasets(
        features, resolve_output_folder(spark, output, "holiday_features_abnormal")
    )


def _build_sorted_features(
    hourly_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    # Sorting by year first leaves the order unchanged but lets the partitioned writer skip its own sort.
    sort_columns = [
        *_YEAR_PARTITION_COLUMNS,
        *OUTPUT_SORT_COLUMNS,
        *holidays.HOLIDAY_KEY,
        *extra_keys,
    ]
    return encode_segments(hourly_df).orderBy(*sort_columns)


def _export_datasets(features: DataFrame, output_dir: Location) -> DataFrame:
    """Write all holiday datasets in one pass per format, with each file in output sort order."""
    sorted_df = features.sortWithinPartitions(
        "holiday_name", *_YEAR_PARTITION_COLUMNS, *OUTPUT_SORT_COLUMNS
    )
    writes = [
        lambda: write_parquet(
            sorted_df,
            output_dir / "by_holiday",
            ["holiday_name", *_YEAR_PARTITION_COLUMNS],
        ),
        lambda: export_csv(sorted_df, output_dir / "by_holiday_csv", ["holiday_name"]),
    ]
    return run_concurrently(output_dir.spark, writes)[0]
