"""Exactly-once incremental ingestion of an append-only table across runs.

A ledger records the row count and checksum of every ingested file, and rows in new files are
treated as new. If ingested files were rewritten or compacted, their rows must still be present
and unchanged, either at the start of the same files or as the earliest received rows. Only then
are the remaining rows treated as new.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    regexp_replace,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadpulse.operators.distribution import short_scans
from roadpulse.sources.sinks import create_empty_df, read_parquet
from roadpulse.sources.storage import Location, OwnedFolder
from roadpulse.sources.stored import AppendTable
from roadpulse.sources.tables import (
    InputSource,
    conform_to_schema,
    is_parquet,
    locate,
    relative_file_path,
    read_source_table,
)

_LEDGER_SCHEMA = "file string, version string, rows bigint, checksum decimal(38), last_received timestamp_ntz"
_METADATA_COLUMNS = {
    "_uri": "file_path",
    "_size": "file_size",
    "_modified": "file_modification_time",
}
_LINEAGE_COLUMNS = (*_METADATA_COLUMNS, "file", "version", "row")
# Readings compress so well that a default-sized row group would take one task minutes to process.
_ROWS_PER_ROW_GROUP = 100_000


class ChangedInputError(ValueError):
    """Raised when the input is not an append-only extension of what an output was built from."""


class Batch(NamedTuple):
    """A batch of staged rows. Batches are numbered from 0 across all runs."""

    number: int
    location: Location
    schema: StructType

    def read(self) -> DataFrame:
        return read_parquet(self.location, self.schema)

    def reveal(self) -> bool:
        """Publish a pending batch to streams on the staging folder; return whether it was moved."""
        if is_pending := self.location.exists():
            self.location.publish_as(
                self.location.parent.parent / f"delivery-{self.number}"
            )
        return is_pending


class IncrementalIngestor:
    """Manages the ingestion ledger and staged batches for one output.

    Rows are staged in batches and count as ingested once the ledger commits them. Callers must
    process all ``batches`` before ingesting more, and must skip batch numbers already processed.
    """

    def __init__(self, folder: Location) -> None:
        self.staged = folder / "staged"
        self._ledger = AppendTable(folder / "ledger", _LEDGER_SCHEMA)
        self._own: OwnedFolder | None = None

    def batches(self) -> list[Batch]:
        """Return the batches from the latest ledger commit, in order."""
        last_commit = self._ledger.last_commit()
        return [
            Batch(
                last_commit["first"] + offset,
                self.staged / folder,
                StructType.fromJson(last_commit["schema"]),
            )
            for offset, folder in enumerate(last_commit.get("folders", []))
        ]

    def take(self, df: DataFrame, ledger_entries: DataFrame | None = None) -> None:
        """Stage ``df`` by its integer ``batch`` and commit ``ledger_entries`` as the new ledger."""
        last_commit = self._ledger.last_commit()
        self._own = OwnedFolder(self.staged, "take")
        # The underscore prefix hides the batches from streaming readers of the folder.
        pending_path = f"{self._own.name}/_waiting"
        writer = df.write.option("parquet.block.row.count.limit", _ROWS_PER_ROW_GROUP)
        # Keep scan partitions small, since each task sorts all its rows by batch before writing.
        with short_scans(df.sparkSession):
            writer.partitionBy("batch").parquet((self.staged / pending_path).path)
        batch_numbers = (
            int(name.split("=")[1])
            for name in (self.staged / pending_path).names("batch=*")
        )
        self._ledger.append(
            (
                create_empty_df(df.sparkSession, _LEDGER_SCHEMA)
                if ledger_entries is None
                else ledger_entries
            ),
            first=last_commit.get("first", 0) + len(last_commit.get("folders", [])),
            folders=[
                f"{pending_path}/batch={number}" for number in sorted(batch_numbers)
            ],
            schema=df.drop("batch").schema.jsonValue(),
        )

    def take_new_rows(
        self,
        data: InputSource,
        table_name: str,
        assign_batches: Callable[[DataFrame], DataFrame],
        *,
        in_order: bool = False,
        repeats_harmless: bool = False,
    ) -> None:
        """Ingest any new rows from ``table_name``, without reopening unchanged ingested files.

        Args:
            assign_batches: transforms the new rows into the rows to stage, with a ``batch`` column.
            in_order: raise if any new row was received before the latest ingested row.
            repeats_harmless: re-ingest changed files instead of raising, which may duplicate rows.
        """
        spark = self.staged.spark
        source = locate(spark, data, table_name)
        metadata = [
            col(f"_metadata.{field}").alias(alias)
            for alias, field in _METADATA_COLUMNS.items()
        ]
        file_path = regexp_replace(
            relative_file_path(source, col("_uri")), "^[^/]*", ""
        )
        version = concat_ws(" ", "_size", unix_micros("_modified"))
        file_keys = file_path.alias("file"), version.alias("version")
        row_index = col("_metadata.row_index") if is_parquet(source) else lit(0)
        raw_rows = read_source_table(
            spark, data, table_name, *metadata, row_index.alias("row")
        )
        source_rows = new_rows = conform_to_schema(
            raw_rows.select("*", *file_keys), table_name, also=_LINEAGE_COLUMNS
        )

        last_batch = self._ledger.last_commit()["batch"]
        unchanged_entries = ledger = self._ledger.read_batch(last_batch)
        if last_batch >= 0:
            files = spark.read.format("binaryFile").load(source.path)
            listing = files.select(*metadata).select(*file_keys)
            unprocessed_files = listing.join(
                ledger, listing.columns, "left_anti"
            ).collect()
            if not unprocessed_files:
                return
            unchanged_entries = ledger.join(listing, listing.columns, "left_semi")
            source_rows = new_rows = source_rows.filter(
                col("file").isin([entry.file for entry in unprocessed_files])
            )
            if not repeats_harmless:
                new_rows = _exclude_ingested_rows(
                    source_rows, ledger.join(listing, listing.columns, "left_anti")
                )
            if in_order:
                _validate_arrival_order(new_rows, ledger)
        # Decoding a path is more expensive than hashing a row, so do it once per file.
        new_entries = _totals(source_rows, *_METADATA_COLUMNS).select(
            *file_keys, "rows", "checksum", "last_received"
        )
        self.take(
            assign_batches(new_rows.drop(*_LINEAGE_COLUMNS)),
            unchanged_entries.unionByName(new_entries),
        )

    def release(self) -> None:
        """Delete the batches staged by this run. Call this after they have been processed."""
        if self._own:
            self._own.remove()
            self._own = None


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    received_at = col("received_at") if "received_at" in df.columns else lit(None)
    data_columns = [column for column in df.columns if column not in _LINEAGE_COLUMNS]
    return df.groupBy(*keys).agg(
        count("*").alias("rows"),
        F.sum(xxhash64(*data_columns).cast("decimal(38)")).alias("checksum"),
        F.max(received_at.cast("timestamp_ntz")).alias("last_received"),
    )


def _exclude_ingested_rows(df: DataFrame, replaced_entries: DataFrame) -> DataFrame:
    """Drop rows already ingested from replaced files; raise if they are missing or changed."""
    ingested_totals = replaced_entries.agg(F.sum("rows"), F.sum("checksum")).first()
    if not ingested_totals[0]:
        return df
    joined = df.join(
        replaced_entries.select("file", col("rows").alias("taken")), "file", "left"
    )
    candidate_predicates = [col("row") < coalesce("taken", lit(0)), lit(True)]
    if "received_at" in df.columns:
        candidate_predicates[1] = (
            col("received_at") <= replaced_entries.agg(F.max("last_received")).scalar()
        )
    for is_ingested in candidate_predicates:
        if (
            _totals(joined.filter(is_ingested).select(df.columns)).first()[:2]
            == ingested_totals
        ):
            return joined.filter(~is_ingested).select(df.columns)
    raise ChangedInputError(
        "rows that were taken earlier have changed or gone; use a new output"
    )


def _validate_arrival_order(new_rows: DataFrame, ledger: DataFrame) -> None:
    if not new_rows.filter(
        col("received_at") < ledger.agg(F.max("last_received")).scalar()
    ).isEmpty():
        raise ChangedInputError(
            "new rows were received before the last ones; use a new output"
        )
