"""End-to-end pipeline from five-minute CSV files to hourly features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from roadpulse.concurrency import run_concurrently
from roadpulse.operators import hourly
from roadpulse.operators.calendar import with_holiday_code
from roadpulse.operators.cleaning import clean
from roadpulse.operators.dictionary import encode_segments
from roadpulse.operators.distribution import packed_scans
from roadpulse.plans.ingest.csv_files import (
    compact_daily_csv,
    consolidate_year_csv,
    land_by_month,
)
from roadpulse.schemas import READING_SCHEMA
from roadpulse.sources.sinks import (
    materialize,
    read_parquet,
    write_parquet,
    write_report,
)
from roadpulse.sources.storage import resolve_output_folder
from roadpulse.sources.tables import InputSource, Inputs, read_table

_DAILY_COUNT_COLUMNS = ("files", "bad_lines", "readings")


def slot_files_to_features(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Compact five-minute CSV files into daily and yearly tables, then build hourly features.

    Each stage reads the previous stage's output: ``days``, ``years/readings_<year>``, the landed
    ``readings``, and ``features``. Bad lines go to ``quarantine`` and rows without a valid timestamp
    to ``quarantine_<year>``. The report lists row counts per stage. Late-arriving files can be
    processed into the same ``output``; they overwrite their daily partitions, and the affected years
    are reloaded.
    """
    output_dir = resolve_output_folder(spark, output, "slot_files_to_features")
    aliases, calendar = (
        read_table(spark, data, name) for name in ("station_aliases", "day_calendar")
    )
    daily_summary = compact_daily_csv(spark, data, output_dir.path)
    sum_exprs = [F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS]
    yearly_counts = sorted(
        daily_summary.groupBy(year("archive_date").alias("year"))
        .agg(*sum_exprs)
        .collect()
    )
    row_counts = {
        f"daily_{name}": sum(row[name] for row in yearly_counts)
        for name in _DAILY_COUNT_COLUMNS
    }

    daily_inputs = Inputs(paths={"daily_files": (output_dir / "days").path})
    consolidate_year = partial(
        consolidate_year_csv, spark, daily_inputs, (output_dir / "years").path
    )
    with packed_scans(spark):
        yearly_dfs = run_concurrently(
            spark, [partial(consolidate_year, year=row.year) for row in yearly_counts]
        )
    readings_dir, monthly_counts = output_dir / "readings", []
    readings_dir.make_folder()
    for row, yearly_df in zip(yearly_counts, yearly_dfs):
        monthly_counts += land_by_month(
            yearly_df, row.year, readings_dir, output_dir / f"quarantine_{row.year}"
        ).collect()
    row_counts["yearly_readings"] = sum(month.readings for month in monthly_counts)
    row_counts["landed_readings"] = sum(
        month.readings for month in monthly_counts if month.year is not None
    )
    row_counts["without_valid_time"] = (
        row_counts["yearly_readings"] - row_counts["landed_readings"]
    )

    readings = clean(read_parquet(readings_dir, READING_SCHEMA), aliases)
    hourly_df = hourly.with_hourly_attributes(
        materialize(hourly.hourly_totals(readings), "hourly-totals")
    )
    columns = list(hourly.FEATURE_COLUMNS)
    columns.insert(columns.index("volume"), "readings")
    features = with_holiday_code(encode_segments(hourly_df), calendar).select(columns)
    saved_df = write_parquet(
        features.orderBy(*hourly.OUTPUT_SORT_COLUMNS), output_dir / "features"
    )
    write_report(output_dir, rows=row_counts | {"features": saved_df.count()})
    return saved_df
