"""Write tables as Parquet or CSV, and run reports as JSON."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from roadpulse.operators.distribution import get_max_partition_bytes
from roadpulse.sources.storage import Location, create_scratch_folder

log = logging.getLogger(__name__)

# Standard CSV. Spark's writer would otherwise trim text, escape with backslashes or drop NULs.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {
    "lineSep": "\n",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # The parser would otherwise allocate a million-character buffer for every file.
    "inputBufferSize": str(64 * 1024),
}


def read_parquet(source: Location, schema: StructType | str) -> DataFrame:
    """Read Parquet with ``schema``; partition columns keep their declared position and type."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        source.spark.read.schema(struct_type)
        .parquet(source.path)
        .select(*struct_type.names)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    ]
    return spark.range(1).select(null_columns).filter(lit(False))


def write_parquet(
    table: DataFrame,
    target: Location,
    folders: Sequence[str] = (),
    *,
    keep_others: bool = False,
) -> DataFrame:
    """Overwrite ``target`` with ``table`` as Parquet and return the resulting dataset.

    Args:
        folders: columns to partition the output by.
        keep_others: use dynamic partition overwrite, replacing only the partitions in ``table``.
    """
    export_parquet(table, target, folders, keep_others=keep_others)
    return read_parquet(target, table.schema)


def export_parquet(
    table: DataFrame,
    target: Location,
    folders: Sequence[str] = (),
    *,
    keep_others: bool = False,
) -> None:
    """Write like ``write_parquet``, but skip the read-back to avoid listing every partition."""
    _writer(table, folders, keep_others).parquet(target.path)


def export_csv(
    table: DataFrame,
    target: Location,
    folders: Sequence[str] = (),
    *,
    keep_others: bool = False,
) -> None:
    """Write ``table`` as CSV with a header in each file. See ``write_parquet`` for arguments."""
    _writer(table, folders, keep_others).options(**CSV_DIALECT).csv(
        target.path, lineSep="\n"
    )


def export_header_only_csv(
    folders: DataFrame, columns: Sequence[str], target: Location
) -> None:
    """Overwrite each partition listed in ``folders`` with a header-only CSV file."""
    headers = folders.select("*", *[lit(name).alias(name) for name in columns])
    _writer(headers, folders.columns, keep_others=True).csv(target.path, lineSep="\n")


def read_exported_csv(source: Location, schema: StructType | str) -> DataFrame:
    """Read the output of ``export_csv``, failing on a header mismatch or malformed line.

    Parsing in ``multiLine`` mode is much cheaper than parsing line by line, but makes a file
    unsplittable, so only files larger than one input split are parsed line by line.
    """
    reader = source.spark.read.schema(schema).options(
        **CSV_DIALECT, **_CSV_READ_OPTIONS
    )
    multiline_df = reader.csv(source.path, multiLine=True)
    is_large = col("_metadata.file_size") > get_max_partition_bytes(source.spark)
    # This check only uses the file listing, so it does not open files that a later filter prunes.
    if multiline_df.filter(is_large).rdd.getNumPartitions() == 0:
        return multiline_df
    splittable_df = reader.csv(source.path, multiLine=False)
    return multiline_df.filter(~is_large).unionByName(splittable_df.filter(is_large))


def rebalance_for_write(table: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Rebalance ``table`` by its partition columns before a write to avoid small files.

    Unlike ``repartition``, a rebalance splits a skewed partition across as many tasks as needed.
    """
    return table.hint("rebalance", *folders)


def materialize(
    table: DataFrame, purpose: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Write ``table`` to shared scratch storage and read it back, so it is computed only once.

    The copy survives executor loss, truncates the lineage, and gives the planner an accurate size.
    """
    target = create_scratch_folder(table.sparkSession, purpose)
    table.write.mode("append").partitionBy(*folders).parquet(target.path)
    return read_parquet(target, table.schema)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist ``table`` for reuse within the block; lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def table_shape(table: DataFrame) -> dict[str, int]:
    """Return the row and column counts of ``table``."""
    return {"rows": table.count(), "columns": len(table.columns)}


def write_report(output: Location, **metrics: Any) -> None:
    """Log a run's metrics and write them to ``report.json`` in its output folder."""
    log.info("%s: %s", output.path, json.dumps(metrics, default=str))
    (output / "report.json").write_json(metrics)


def _writer(
    table: DataFrame, folders: Sequence[str], keep_others: bool
) -> DataFrameWriter:
    writer = table.write.mode("overwrite").partitionBy(*folders)
    return writer.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
