"""Parquet tables with exactly-once batch writes.

Each batch is written to its own folder and becomes visible once its commit file is published. An
interrupted write therefore leaves the table unchanged, and a batch whose ID is already committed is
skipped. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from roadpulse.sources.sinks import create_empty_df, read_parquet, write_parquet
from roadpulse.sources.storage import Location

# An updated partition is compacted if it is small, or if its pending deltas reach these thresholds.
SMALL_PART_BYTES = 256 * 1024 * 1024
MAX_WAITING_SHARE = 0.1
MAX_PENDING_BATCHES = 50
# Compacting an append-only partition only reduces its file count, so let a few folders accumulate.
MAX_APPENDED_FOLDERS = 8

_COMMITS_PER_FOLDER = 1000


class _BatchedTable:
    def __init__(self, folder: Location, schema: StructType | str) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._commits = folder / "_commits"

    def last_commit(self) -> dict[str, Any]:
        """Return the latest commit's metadata; ``batch`` is -1 if nothing has been committed."""
        for folder in reversed(self._commits.names("[0-9]*")):
            if name := (self._commits / folder).last_name("*.json"):
                return (self._commits / folder / name).read_json()
        return {"batch": -1}

    def _commit(self, batch: int, **metadata: Any) -> None:
        commit_path = f"{batch // _COMMITS_PER_FOLDER:09d}/{batch:012d}.json"
        (self._commits / commit_path).publish_json({"batch": batch, **metadata})


class AppendTable(_BatchedTable):
    """An append-only table."""

    def append(
        self, rows: DataFrame, batch: int | None = None, **metadata: Any
    ) -> None:
        """Append ``rows`` with batch ID ``batch`` (default: the next ID) and commit ``metadata``."""
        last_batch = self.last_commit()["batch"]
        batch = last_batch + 1 if batch is None else batch
        if batch > last_batch:
            target = self.folder / f"batch={batch}"
            write_parquet(rows.select(self.schema.names), target)
            self._commit(batch, **metadata)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        last_batch = self.last_commit()["batch"]
        if last_batch < 0:
            return create_empty_df(self.folder.spark, self.schema)
        read_schema = StructType([*self.schema, StructField("batch", LongType())])
        return (
            read_parquet(self.folder, read_schema)
            .filter(col("batch") <= last_batch)
            .drop("batch")
        )

    def read_batch(self, batch: int) -> DataFrame:
        """Read a single batch, returning an empty DataFrame if it is not committed."""
        if not 0 <= batch <= self.last_commit()["batch"]:
            return create_empty_df(self.folder.spark, self.schema)
        return read_parquet(self.folder / f"batch={batch}", self.schema)


class MergeTable(_BatchedTable):
    """A table with one row per key, where each batch rewrites only the affected partitions.

    Small updates to a large partition are stored as deltas and merged on read until enough have
    accumulated to compact it. This keeps a live feed from rewriting a month every five minutes.

    Args:
        combine: reduces rows with the table's schema to one per key. Applying it incrementally must
            give the same result as applying it once. Pass None if keys never repeat: batches are
            then appended, and a partition is compacted only once it spans too many folders.
        part: the partition expression, such as the month; it must depend only on the key.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] | None,
        part: Column,
    ) -> None:
        super().__init__(folder, schema)
        self._combine = combine
        self._part = part

    def merge(self, rows: DataFrame, batch: int | None = None, **metadata: Any) -> None:
        """Merge ``rows``, one per key, with batch ID ``batch`` (default: the next ID).

        New partitions are stored as is. ``metadata`` is committed with the batch and returned by
        ``last_commit``.
        """
        last_commit = self.last_commit()
        batch = last_commit["batch"] + 1 if batch is None else batch
        if batch <= last_commit["batch"]:
            return
        manifest = last_commit.get("parts", {})
        new_paths = self._write(rows, f"batch-{batch}/arrived")
        for part, path in new_paths.items():
            manifest.setdefault(part, []).append(path)
        to_compact = [
            path
            for part in new_paths
            if self._is_due(manifest[part])
            for path in manifest[part]
        ]
        if to_compact:
            compacted_df = (
                self._combine(self._read(to_compact))
                if self._combine
                else self._read(to_compact)
            )
            compacted_paths = self._write(compacted_df, f"batch-{batch}/merged")
            manifest |= {part: [path] for part, path in compacted_paths.items()}
        self._commit(batch, parts=manifest, **metadata)

    def read(self, only: Iterable[Any] | None = None) -> DataFrame:
        """Read the latest snapshot; ``only`` selects partitions without listing the others."""
        manifest = self.last_commit().get("parts", {})
        selected_parts = manifest if only is None else {f"part={part}" for part in only}
        path_groups = [
            paths for part, paths in manifest.items() if part in selected_parts
        ]
        if self._combine is None:
            return self._read(path for paths in path_groups for path in paths)
        compacted_df = self._read(paths[0] for paths in path_groups if len(paths) == 1)
        to_merge = [path for paths in path_groups if len(paths) > 1 for path in paths]
        return (
            compacted_df.unionByName(self._combine(self._read(to_merge)))
            if to_merge
            else compacted_df
        )

    def superseded(self) -> list[str]:
        """List the committed folders that are no longer referenced, for use by a retention job."""
        last_commit = self.last_commit()
        active_paths = {
            path for paths in last_commit.get("parts", {}).values() for path in paths
        }
        committed_paths = (
            f"{batch}/{step}/{part}"
            for batch in self.folder.names("batch-*")
            if int(batch.removeprefix("batch-")) <= last_commit["batch"]
            for step in (self.folder / batch).names("*")
            for part in (self.folder / batch / step).names("part=*")
        )
        return [
            (self.folder / path).path
            for path in committed_paths
            if path not in active_paths
        ]

    def _is_due(self, relative_paths: Sequence[str]) -> bool:
        """Return whether the partition stored in ``relative_paths`` needs compaction."""
        if len(relative_paths) <= (1 if self._combine else MAX_APPENDED_FOLDERS):
            return False
        base_size, *delta_sizes = (
            (self.folder / path).size() for path in relative_paths
        )
        return (
            base_size <= SMALL_PART_BYTES
            or sum(delta_sizes) >= MAX_WAITING_SHARE * base_size
            or len(delta_sizes) >= MAX_PENDING_BATCHES
        )

    def _read(self, relative_paths: Iterable[str]) -> DataFrame:
        paths = [(self.folder / path).path for path in relative_paths]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, relative_path: str) -> dict[str, str]:
        """Write ``rows`` and return each partition's path, relative to the table root."""
        target = self.folder / relative_path
        output_df = rows.select(*self.schema.names, self._part.alias("part"))
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("part").parquet(target.path)
        return {part: f"{relative_path}/{part}" for part in target.names("part=*")}
