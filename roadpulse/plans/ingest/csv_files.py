"""Jobs that compact five-minute CSV files into daily and yearly CSV, then month-partitioned Parquet."""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    lit,
    month,
    pmod,
    regexp_replace,
    when,
    xxhash64,
)

from roadpulse.concurrency import run_concurrently
from roadpulse.domain import DEFAULT_YEAR
from roadpulse.functions.measures import sum_or_zero
from roadpulse.operators.cleaning import with_reading_time
from roadpulse.operators.distribution import get_shuffle_partitions
from roadpulse.plans import views
from roadpulse.schemas import READING_COLUMNS, READING_SCHEMA
from roadpulse.sources import lines
from roadpulse.sources.sinks import (
    cached,
    export_csv,
    export_header_only_csv,
    export_parquet,
    rebalance_for_write,
    materialize,
    create_empty_df,
    read_exported_csv,
    read_parquet,
    write_parquet,
)
from roadpulse.sources.storage import Location, resolve_output_folder
from roadpulse.sources.tables import InputSource, Inputs, is_parquet, locate, read_table

_DAY_PARTITION_COLUMNS = ("district", "archive_date")
_DAY_PARTITION_SCHEMA = "district string, archive_date date"
_MONTH_PARTITION_COLUMNS = ("year", "month")


def compact_daily_csv(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Compact a directory tree of small five-minute files into one CSV per district and day.

    Writes readings to ``days`` and bad lines to ``quarantine``, both partitioned as
    ``district=.../archive_date=...``, overwriting only the partitions present in the input. If
    ``rows_per_file`` is set, days that exceed it are split across multiple tasks and files. Returns
    file and line counts per district and day.
    """
    output_dir = resolve_output_folder(spark, output, "compact_daily_csv")
    parsed_df = lines.parse_slot_files(
        views.read_file_table(spark, data, "unpacked_files")
    )
    # Opening the small files is the expensive step, so materialize once for all three outputs.
    parsed_df = materialize(_nullify_valid_line_text(parsed_df), "lines")
    summary = parsed_df.groupBy(*_DAY_PARTITION_COLUMNS).agg(
        count_if(col("line_no") == 0).alias("files"),
        count_if("good").alias("readings"),
        sum_or_zero("volume").alias("volume"),
        count_if(~col("good")).alias("bad_lines"),
    )
    summary = materialize(summary, "day-counts")
    valid_df = _repartition_by_output_file(
        lines.select_valid_lines(parsed_df), summary, rows_per_file
    )
    empty_partitions = summary.filter(col("readings") == 0).select(
        *_DAY_PARTITION_COLUMNS
    )
    # Dynamic partition overwrite moves partitions one by one on the driver, so skip it on the first run.
    target_exists = (output_dir / "days").exists()
    writes = [
        lambda: export_csv(
            valid_df,
            output_dir / "days",
            _DAY_PARTITION_COLUMNS,
            keep_others=target_exists,
        ),
        lambda: _overwrite_quarantine(parsed_df, summary, output_dir / "quarantine"),
    ]
    run_concurrently(spark, writes)
    export_header_only_csv(empty_partitions, READING_COLUMNS, output_dir / "days")
    return summary


def consolidate_year_csv(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Merge a year's daily CSV files into one CSV table, dropping their headers and row index.

    Writes readings to ``readings_<year>`` and bad lines to ``quarantine_<year>``, and returns the
    saved table. The input is either files named ``yyyyMMdd.csv``, a pattern that excludes earlier
    yearly tables, or the ``days`` output of ``compact_daily_csv``, which has no bad lines.
    """
    output_dir = resolve_output_folder(spark, output, "consolidate_year_csv")
    target_dir = output_dir / f"readings_{year}"
    if compacted_dir := _find_compacted_days(locate(spark, data, "daily_files")):
        daily_df = read_exported_csv(
            compacted_dir, f"{READING_SCHEMA}, {_DAY_PARTITION_SCHEMA}"
        )
        export_csv(
            daily_df.filter(F.year("archive_date") == year).drop(
                *_DAY_PARTITION_COLUMNS
            ),
            target_dir,
        )
        return read_exported_csv(target_dir, READING_SCHEMA)
    parsed_df = lines.parse_daily_files(
        views.read_file_table(spark, data, "daily_files"), year
    )
    with cached(_nullify_valid_line_text(parsed_df)) as parsed_df:
        writes = [
            lambda: export_csv(
                lines.select_valid_lines(parsed_df).select(*READING_COLUMNS), target_dir
            ),
            lambda: write_parquet(
                lines.select_bad_lines(parsed_df), output_dir / f"quarantine_{year}"
            ),
        ]
        run_concurrently(spark, writes)
    return read_exported_csv(target_dir, READING_SCHEMA)


def land_readings(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    year: int = DEFAULT_YEAR,
    yearly_csv: str | None = None,
) -> DataFrame:
    """Convert a year's CSV table to the Parquet table ``readings``, partitioned by year and month.

    If ``yearly_csv`` is omitted, the daily files are consolidated first. Rows without a valid
    timestamp go to ``quarantine_<year>``. Returns a monthly summary, with quarantined rows counted
    under a null month.
    """
    output_dir = resolve_output_folder(spark, output, "land_readings")
    if yearly_csv:
        yearly_df = read_table(
            spark, Inputs(paths={"readings": yearly_csv}), "readings"
        )
    else:
        yearly_df = consolidate_year_csv(
            spark, data, (output_dir / "csv").path, year=year
        )
    readings = yearly_df.select(*READING_COLUMNS)
    return land_by_month(
        readings, year, output_dir / "readings", output_dir / f"quarantine_{year}"
    )


def land_by_month(
    readings: DataFrame, source_year: int, table_dir: Location, quarantine_dir: Location
) -> DataFrame:
    """Write readings partitioned by event month and quarantine rows without a valid timestamp.

    A year's files always contain a few readings from other years. Each month is therefore
    subpartitioned by ``source_year``, and a load overwrites only that subpartition in the affected
    months.
    """
    reading_time = col("reading_time")
    timestamped_df = with_reading_time(readings).withColumns(
        {"year": F.year(reading_time), "month": month(reading_time)}
    )
    valid_df = rebalance_for_write(
        timestamped_df.filter(reading_time.isNotNull()).drop("reading_time"),
        _MONTH_PARTITION_COLUMNS,
    )
    valid_df = valid_df.withColumn("source_year", lit(source_year))
    summary = timestamped_df.groupBy(*_MONTH_PARTITION_COLUMNS).agg(
        count("*").alias("readings"),
        sum_or_zero("volume").alias("volume"),
        F.min(reading_time).alias("first_time"),
        F.max(reading_time).alias("last_time"),
    )
    writes = [
        lambda: write_parquet(
            valid_df,
            table_dir,
            [*_MONTH_PARTITION_COLUMNS, "source_year"],
            keep_others=True,
        ),
        lambda: write_parquet(
            timestamped_df.filter(reading_time.isNull()).select(readings.columns),
            quarantine_dir,
        ),
    ]
    with cached(timestamped_df):
        # Populate the cache with a single action first; concurrent actions would each parse the rows.
        monthly_summary = materialize(summary, "landed-months")
        run_concurrently(table_dir.spark, writes)
    return monthly_summary


def _find_compacted_days(source: Location) -> Location | None:
    """Return the compacted ``days`` directory if ``source`` is that directory or its parent, else None."""
    candidates = (source, source / "days") if source.is_folder() else ()
    return next(
        (
            path
            for path in candidates
            if path.last_name("district=*") and not is_parquet(path)
        ),
        None,
    )


def _nullify_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn("line", when(~col("good"), col("line")))


def _overwrite_quarantine(
    parsed_df: DataFrame, summary: DataFrame, target_dir: Location
) -> None:
    """Overwrite quarantine partitions for the days in ``summary``, clearing those with no bad lines left."""
    spark = target_dir.spark
    if target_exists := target_dir.exists():
        partition_path = regexp_replace("_metadata.file_path", "/[^/]*$", "").alias(
            "folder"
        )
        existing_df = read_parquet(
            target_dir, f"{lines.BAD_LINE_SCHEMA}, {_DAY_PARTITION_SCHEMA}"
        )
        existing_df = existing_df.select(
            *_DAY_PARTITION_COLUMNS, partition_path
        ).distinct()
        stale_partitions = existing_df.join(
            summary.filter(col("bad_lines") == 0), list(_DAY_PARTITION_COLUMNS)
        ).collect()
        clear_partition = partial(
            write_parquet, create_empty_df(spark, lines.BAD_LINE_SCHEMA)
        )
        run_concurrently(
            spark,
            [
                partial(clear_partition, Location(spark, unquote(row.folder)))
                for row in stale_partitions
            ],
        )
    # Write cost is per file, so set the partition count; AQE would coalesce this small dataset into one task.
    bad_lines = lines.select_bad_lines(parsed_df, *_DAY_PARTITION_COLUMNS).repartition(
        get_shuffle_partitions(spark), *_DAY_PARTITION_COLUMNS
    )
    export_parquet(
        bad_lines, target_dir, _DAY_PARTITION_COLUMNS, keep_others=target_exists
    )


def _repartition_by_output_file(
    readings: DataFrame, summary: DataFrame, rows_per_file: int | None
) -> DataFrame:
    num_partitions = get_shuffle_partitions(readings.sparkSession)
    if rows_per_file is None:
        return readings.select(*_DAY_PARTITION_COLUMNS, *READING_COLUMNS).repartition(
            num_partitions, *_DAY_PARTITION_COLUMNS
        )
    num_salt_buckets = ceil(col("readings") / rows_per_file).alias("shares")
    large_days = summary.filter(col("readings") > rows_per_file).select(
        *_DAY_PARTITION_COLUMNS, num_salt_buckets
    )
    salt = pmod(xxhash64("file_path", "line_no"), "shares")
    return (
        readings.join(large_days, list(_DAY_PARTITION_COLUMNS), "left")
        .repartition(num_partitions, *_DAY_PARTITION_COLUMNS, salt)
        .select(*_DAY_PARTITION_COLUMNS, *READING_COLUMNS)
    )
