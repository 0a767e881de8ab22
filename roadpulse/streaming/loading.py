"""Consumers that ingest incoming archives and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when
from pyspark.sql.streaming import DataStreamWriter

from roadpulse.functions.times import date_of
from roadpulse.operators.distribution import (
    BROADCAST_LIMIT_BYTES,
    repartition_by_input_size,
    size_in_bytes,
)
from roadpulse.operators.merging import READING_KEY
from roadpulse.sources import archives
from roadpulse.sources.sinks import (
    cached,
    rebalance_for_write,
    create_empty_df,
    read_parquet,
    write_parquet,
)
from roadpulse.sources.storage import Location
from roadpulse.sources.stored import MergeTable
from roadpulse.streaming.consumer import Consumer


class ArchiveLoader(Consumer):
    """Extracts a stream of downloaded archives into ``landed``, using the batch job's layout."""

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [
            self._to_files(
                archives.build_landing_rows(stream),
                "landed",
                archives.LANDING_PARTITION_COLUMNS,
            )
        ]

    def quarantine_empty(self, files_df: DataFrame) -> None:
        """Write zero-byte downloads, which the streaming source skips, to the ``empty`` table."""
        write_parquet(archives.build_landing_rows(files_df), self.folder / "empty")

    def landed(self) -> DataFrame:
        """Return all rows ingested so far, both accepted and quarantined."""
        landed_df = create_empty_df(self.folder.spark, archives.LANDING_SCHEMA)
        for location in filter(
            Location.exists, (self.folder / "landed", self.folder / "empty")
        ):
            landed_df = landed_df.unionByName(
                read_parquet(location, archives.LANDING_SCHEMA)
            )
        return landed_df

    def result(self) -> DataFrame:
        return archives.select_accepted_readings(self.landed())


class ReadingDeduplicator(Consumer):
    """Deduplicates cleaned readings into ``readings``, no matter how far apart duplicates arrive.

    ``dropDuplicates`` would need unbounded state. Instead, each batch is compared with the stored
    rows in only the date partitions it covers. For a small batch, a broadcast semi join filters
    those rows during the scan to avoid shuffling them all. A date partition is compacted once it
    spans too many folders.
    """

    IDENTITY = ("reading_time", "segment", "vehicle_type", "speed", "volume")

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self._table = MergeTable(
            folder / "readings",
            "reading_time timestamp_ntz, segment string, vehicle_type int, speed double,"
            " volume bigint",
            combine=None,
            part=date_of("reading_time"),
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [self._by_batch(stream.select(*self.IDENTITY), "readings", self._store)]

    def result(self) -> DataFrame:
        return self._table.read()

    def _store(self, readings_df: DataFrame, batch_id: int) -> None:
        with cached(
            readings_df.withColumn("day", date_of("reading_time"))
        ) as incoming_df:
            days = incoming_df.select(col("day").cast("string")).distinct().collect()
            existing_df = self._table.read(only=[row.day for row in days])
            if size_in_bytes(incoming_df) <= BROADCAST_LIMIT_BYTES:
                join_keys = list(READING_KEY)
                existing_df = existing_df.join(
                    broadcast(incoming_df.select(join_keys)), join_keys, "left_semi"
                )
            combined_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
            # Only incoming rows have a non-null day, so a group with no null days is a new reading.
            new_df = (
                repartition_by_input_size(combined_df, "reading_time", "segment")
                .groupBy(*self.IDENTITY)
                .agg(when(count("day") == count("*"), F.max("day")).alias("day"))
                .dropna(subset="day")
            )
            self._table.merge(rebalance_for_write(new_df, ["day"]), batch_id)
