"""Checkpointed stages that let a long-running job resume after an interruption."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadpulse.sources.sinks import read_parquet, write_parquet
from roadpulse.sources.storage import Location

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE.json"


class StagedPipeline:
    """A sequence of tables materialized under one folder, each built from upstream stages.

    A stage's completion marker is written only after its data, and records the build ID of the
    previous stage. A partially written stage is therefore rebuilt, as is everything downstream of a
    rebuilt stage or a changed input.
    """

    def __init__(self, folder: Location, inputs: Iterable[Location | None]) -> None:
        self._folder = folder
        self._built_on = "\n".join(source.fingerprint() for source in inputs if source)

    def save(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return the next stage's saved output, calling ``build`` only if it is missing or stale."""
        target = self._folder / name
        marker = (
            (target / COMPLETION_MARKER).read_json()
            if (target / COMPLETION_MARKER).exists()
            else None
        )
        if marker and marker["built_on"] == self._built_on:
            log.info("stage %s is complete; continuing from it", target.path)
            stage_df = read_parquet(target, StructType.fromJson(marker["schema"]))
        else:
            stage_df = write_parquet(build(), target, partition_columns)
            marker = {
                "build": uuid.uuid4().hex,
                "built_on": self._built_on,
                "schema": stage_df.schema.jsonValue(),
            }
            (target / COMPLETION_MARKER).publish_json(marker)
        self._built_on = marker["build"]
        return stage_df
