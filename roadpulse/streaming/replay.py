"""Replay a stored table's new rows to a consumer as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadpulse.sources.intake import IncrementalIngestor
from roadpulse.sources.tables import create_stream_reader
from roadpulse.streaming.consumer import Consumer


def replay(
    consumer: Consumer,
    schema: StructType,
    stage_batches: Callable[[IncrementalIngestor], object],
    transform: Callable[[DataFrame], DataFrame] = lambda stream: stream,
) -> None:
    """Process any batches pending from an earlier run, then those staged by ``stage_batches``.

    Batches are published one at a time, and each is consumed before the next is published, so the
    consumer never sees a partial or out-of-order batch. The staged data is deleted at the end.

    Args:
        schema: the schema of the staged rows.
        transform: applied to the stream of staged rows before it is passed to the consumer.
    """
    ingestor = IncrementalIngestor(consumer.folder / "intake")
    ingestor.staged.make_folder()
    reader = create_stream_reader(consumer.folder.spark).schema(schema)
    stream = transform(reader.parquet(ingestor.staged.path, recursiveFileLookup=True))

    def process_pending_batches() -> None:
        for batch in ingestor.batches():
            if batch.reveal():
                consumer.catch_up(stream)

    if ingestor.batches():
        consumer.catch_up(stream)
        process_pending_batches()
    stage_batches(ingestor)
    process_pending_batches()
    ingestor.release()
