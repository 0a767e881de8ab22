"""Base class and shared helpers for live feed consumers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from roadpulse.functions.times import minutes_interval
from roadpulse.operators.distribution import short_scans
from roadpulse.sources.intake import ChangedInputError
from roadpulse.sources.storage import Location

# A reading is on time if it arrives at most this long before or after its event time.
TOLERANCE_MINUTES = 60


class Consumer(ABC):
    """Base class for consumers that write a stream to tables under ``folder``."""

    needs_arrival_order = False
    """Whether rows must be ordered by arrival time across batches."""

    cars_only = False
    """Whether non-car readings are ignored and can therefore be filtered out upstream."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Return the writers for ``stream``. Start them with a trigger to run indefinitely."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def bind(self, source: str) -> None:
        """Record the input source. Reject a different source, as it could deliver duplicates."""
        source_file = self.folder / "source.json"
        if not source_file.exists():
            source_file.publish_json({"source": source})
        elif (bound_source := source_file.read_json()["source"]) != source:
            raise ChangedInputError(
                f"{self.folder.path} is fed from {bound_source}, not from {source}"
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all new data currently available in ``stream``, then stop."""
        writers, queries = self.writers(stream), []
        try:
            with short_scans(stream.sparkSession):
                for writer in writers:
                    queries.append(writer.trigger(availableNow=True).start())
                for query in queries:
                    query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def checkpoint(self, table_name: str) -> Location:
        """Return the checkpoint location of the query that writes to ``table_name``."""
        return self.folder / "checkpoints" / table_name

    def _to_files(
        self, df: DataFrame, table_name: str, partition_columns: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Build a writer that appends ``df`` to a Parquet table via the exactly-once file sink."""
        writer = (
            self._writer(df, table_name)
            .format("parquet")
            .partitionBy(*partition_columns)
        )
        return writer.option("path", (self.folder / table_name).path)

    def _by_batch(
        self,
        df: DataFrame,
        table_name: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` writer; ``write_batch`` must skip already processed batch IDs."""
        return self._writer(df, table_name).foreachBatch(write_batch)

    def _writer(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", self.checkpoint(table_name).path
        )


def is_timely() -> Column:
    """Check whether ``received_at`` is within ``TOLERANCE_MINUTES`` of ``reading_time``."""
    tolerance = minutes_interval(TOLERANCE_MINUTES)
    return (col("received_at") - col("reading_time")).between(-tolerance, tolerance)
