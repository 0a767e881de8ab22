"""Locate and read input tables in any supported format."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from roadpulse.domain import STATION_RENAMES
from roadpulse.functions.paths import ARCHIVE_SUFFIX
from roadpulse.functions.times import parse_compact_date
from roadpulse.schemas import TABLE_SCHEMAS, require_columns
from roadpulse.sources.sinks import CSV_DIALECT
from roadpulse.sources.storage import Location

# Glob patterns for the file-based tables, which hold one row per file.
FILE_PATTERNS = {
    "daily_archives": f"*{ARCHIVE_SUFFIX}",
    "unpacked_files": "*.csv",
    "daily_files": "*.csv",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Inputs:
    """The locations of a job's input tables.

    Attributes:
        folder: contains each table as ``<name>.parquet``, ``<name>.csv`` or ``<name>``.
        paths: path overrides, keyed by table name.
        built_in_renames: use the two known station renames instead of a ``station_aliases`` table.
    """

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    built_in_renames: bool = False


InputSource = Inputs | str
"""A job's inputs; a string is shorthand for ``Inputs(folder=...)``."""


def find(spark: SparkSession, data: InputSource, table_name: str) -> Location | None:
    """Return the table's file or folder, or None if ``data`` has no such table."""
    inputs = data if isinstance(data, Inputs) else Inputs(str(data))
    if table_name in inputs.paths:
        return Location(spark, str(inputs.paths[table_name]))
    if inputs.folder is not None:
        for suffix in (".parquet", ".csv", ""):
            candidate = Location(spark, str(inputs.folder)) / f"{table_name}{suffix}"
            if candidate.exists():
                return candidate
    return None


def locate(spark: SparkSession, data: InputSource, table_name: str) -> Location:
    """Return the table's file or folder, raising ``FileNotFoundError`` if it does not exist."""
    source = find(spark, data, table_name)
    if source is None or not source.exists():
        raise FileNotFoundError(f"there is no table {table_name} in {data}")
    return source


def read_table(spark: SparkSession, data: InputSource, table_name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema."""
    if (
        table_name == "station_aliases"
        and isinstance(data, Inputs)
        and data.built_in_renames
    ):
        renames = {
            "old_id": list(STATION_RENAMES),
            "new_id": list(STATION_RENAMES.values()),
        }
        return spark.createDataFrame(pa.table(renames))
    return conform_to_schema(read_source_table(spark, data, table_name), table_name)


def read_months(
    spark: SparkSession, data: InputSource, get_dates: Callable[[], Iterable[dt.date]]
) -> DataFrame:
    """Read ``readings``, pruned to the monthly partitions covering the dates from ``get_dates``.

    Pruning applies only if the table is partitioned by the ``year`` and ``month`` of the reading
    time. Other layouts, such as partitioning by archive date, are read in full.
    """
    df = read_source_table(spark, data, "readings")
    if {"year", "month"} <= set(df.columns) and "archive_date" not in df.columns:
        months = sorted({100 * day.year + day.month for day in get_dates()})
        df = df.where((100 * col("year") + col("month")).isin(months))
    return conform_to_schema(df, "readings")


def read_source_table(
    spark: SparkSession, data: InputSource, table_name: str, *extra_columns: Column
) -> DataFrame:
    """Read an input table with its source columns.

    Any table may be Parquet. File-based tables may also be folders of raw files, and all other
    tables may be CSV with a header.

    Args:
        extra_columns: columns to add to a Parquet or CSV table; they may reference ``_metadata``.
    """
    source = locate(spark, data, table_name)
    if is_parquet(source):
        return spark.read.parquet(source.path).select("*", *extra_columns)
    if table_name in FILE_PATTERNS:
        return _read_files(spark.read, source, table_name).unionByName(
            list_empty_files(source, table_name)
        )
    return _read_csv(source, table_name, extra_columns)


def read_table_stream(folder: Location, table_name: str) -> DataFrame:
    """Stream a table from the files arriving in ``folder``, reading each file once.

    File-based tables arrive as raw files, and all others as Parquet. A file must be fully written
    before it is renamed to its final name.
    """
    reader = create_stream_reader(folder.spark)
    if table_name in FILE_PATTERNS:
        return conform_to_schema(_read_files(reader, folder, table_name), table_name)
    return reader.schema(TABLE_SCHEMAS[table_name].ddl).parquet(
        folder.path, recursiveFileLookup=True
    )


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that does not skip files over a week older than the newest one."""
    return spark.readStream.option("maxFileAge", "36500d")


def list_empty_files(folder: Location, table_name: str) -> DataFrame:
    """Return a row for each zero-byte file in ``folder``; Spark lists but never scans these."""
    spark = folder.spark
    files_df = _load_files(folder.spark.read, folder, table_name)
    # Keep the listing in the JVM, where Spark's file index already holds it.
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(files_df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listed_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    listed_df = listed_df.select(
        relative_file_path(folder, col("value")).alias("file_path")
    )
    scanned_df = files_df.select(
        relative_file_path(folder, col("_metadata.file_path")).alias("file_path")
    )
    return listed_df.join(scanned_df, "file_path", "left_anti").select(
        "file_path",
        lit(None).cast("timestamp").alias("fetched_at"),
        lit(b"").alias("payload"),
        lit("").alias("body"),
    )


def relative_file_path(root: Location, uri: Column) -> Column:
    """Convert a file ``uri`` at or below ``root`` to a path relative to the parent of ``root``."""
    full_path = url_decode(replace(uri, lit("+"), lit("%2B")))
    parent_depth = (
        len([component for component in root.uri().split("/") if component]) - 1
    )
    return regexp_replace(full_path, rf"\A(?:[^/]+/+){{{parent_depth}}}", "")


def is_parquet(source: Location) -> bool:
    """Return whether ``source`` is a Parquet file or a folder of Parquet files."""
    if source.path.rstrip("/").endswith(".parquet"):
        return True
    return (source.first_data_file() or "").endswith(".parquet")


def conform_to_schema(
    df: DataFrame, table_name: str, also: Sequence[str] = ()
) -> DataFrame:
    """Rename, cast and select columns to match the table schema; raise if required ones are missing.

    Columns outside the schema, including row indexes and partition columns, are dropped unless
    listed in ``also``.
    """
    df = _normalize_column_names(df, table_name)
    source_types = dict(df.dtypes)
    target_types = {
        name: dtype
        for name, dtype in TABLE_SCHEMAS[table_name].types.items()
        if name in source_types
    }
    return df.select(
        *[
            _cast_column(name, source_types[name], target_types[name])
            for name in target_types
        ],
        *also,
    )


def _normalize_column_names(df: DataFrame, table_name: str) -> DataFrame:
    schema = TABLE_SCHEMAS[table_name]
    names = [schema.headers.get(column, column.lower()) for column in df.columns]
    if names != df.columns:
        df = df.toDF(*names)
    require_columns(df, schema.required, table_name)
    return df


def _cast_column(name: str, source_type: str, target_type: str) -> Column | str:
    if source_type == target_type:
        return name
    value = col(name)
    if target_type == "date":
        value = coalesce(
            parse_compact_date(value), value.cast("string").try_cast("date")
        )
    elif source_type == "string" and target_type in ("int", "bigint"):
        # Spreadsheets and pandas write integers as 1.0 in columns with missing values.
        value = regexp_replace(value, r"\.0+\z", "")
    return value.try_cast(target_type).alias(name)


def _read_csv(
    source: Location, table_name: str, extra_columns: Sequence[Column]
) -> DataFrame:
    """Read each CSV file using its own header and union the results by column name.

    Spark would apply one file's header to all files, so a first pass groups them by header and by
    whether they contain multiline quoted values, which make a file unsplittable.
    """
    spark = source.spark
    has_unbalanced_quotes = (
        length("value") - length(replace("value", lit('"')))
    ) % 2 == 1
    file_groups_df = (
        spark.read.text(source.path)
        .select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
        )
        .withColumn("place", struct("_metadata.file_block_start", "place"))
        .groupBy("file_path")
        .agg(
            min_by("value", "place").alias("header"),
            bool_or(has_unbalanced_quotes).alias("wraps"),
        )
        .groupBy("header", "wraps")
        .agg(collect_list("file_path"))
    )
    dfs = []
    for _, is_multiline, uris in file_groups_df.collect():
        reader = spark.read.options(**CSV_DIALECT, multiLine=is_multiline)
        if source.is_folder():
            reader = reader.option("basePath", source.path)
        df = reader.csv([unquote(uri) for uri in uris])
        columns_to_add = list(extra_columns)
        if table_name == "pre_holiday_readings" and "extract_name" not in df.columns:
            columns_to_add.append(
                substring_index("_metadata.file_name", ".", 1).alias("extract_name")
            )
        dfs.append(_normalize_column_names(df.select("*", *columns_to_add), table_name))
    if not dfs:
        raise FileNotFoundError(f"there is no CSV file with a header in {source.path}")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _load_files(
    reader: DataFrameReader | DataStreamReader, folder: Location, table_name: str
) -> DataFrame:
    binary_reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return binary_reader.load(
        folder.path, recursiveFileLookup=True, pathGlobFilter=FILE_PATTERNS[table_name]
    )


def _read_files(
    reader: DataFrameReader | DataStreamReader, folder: Location, table_name: str
) -> DataFrame:
    """Recursively read one row per non-empty file; ``file_path`` starts with the folder's name.

    The path comes from the file metadata, so filtering on it skips files without opening them.
    """
    return _load_files(reader, folder, table_name).select(
        relative_file_path(folder, col("_metadata.file_path")).alias("file_path"),
        col("modificationTime").alias("fetched_at"),
        col("content").alias("payload"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
