"""Helpers for folders and small marker files on any file system that Spark can read."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rsplit("/", 1)[0])

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._open()
        return fs.getFileStatus(path).isDirectory()

    def make_folder(self) -> None:
        fs, path = self._open()
        fs.mkdirs(path)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of this folder's entries that match the glob ``pattern``."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def first_data_file(self) -> str | None:
        """Return the name of the first non-hidden file found at or below the path, if any."""
        fs, path = self._open()
        statuses = fs.listStatusIterator(path)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                file_name = (
                    (self / name).first_data_file() if status.isDirectory() else name
                )
                if file_name:
                    return file_name
        return None

    def size(self) -> int:
        """Return the total size in bytes of the files at or below the path."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when files are added under the path or it is overwritten."""
        fs, path = self._open()
        summary = fs.getContentSummary(path)
        modified_at = fs.getFileStatus(path).getModificationTime()
        return (
            f"{self.uri()} {summary.getFileCount()} {summary.getLength()} {modified_at}"
        )

    def read_json(self) -> Any:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        fs, path = self._open()
        stream = fs.create(path, True)
        try:
            stream.write(json.dumps(content, indent=2, default=str).encode())
        finally:
            stream.close()

    def publish_json(self, content: Any) -> None:
        """Create a new JSON file atomically, so readers never see a partial write."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_json(content)
        temp_file.publish_as(self)

    def publish_as(self, target: Location) -> None:
        """Rename a fully written file or folder to ``target``, which must not exist yet."""
        fs, path = self._open()
        if target.exists() or not fs.rename(path, target._open()[1]):
            raise FileExistsError(
                f"cannot publish {target.path}: is another writer at work?"
            )

    def _matches(self, pattern: str) -> Any:
        fs, path = (self / pattern)._open()
        return fs.globStatus(path) or ()

    def _open(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder:
    """A uniquely named folder that this run creates and can therefore safely delete."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = parent / self.name
        self.location.make_folder()

    def remove(self) -> None:
        fs, path = self.location._open()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        fs, path = self.location._open()
        fs.deleteOnExit(path)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors, as configured in ``spark.checkpoint.dir``.

    If no checkpoint directory is set, use a temporary folder in local mode and raise on a cluster.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="roadpulse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return Location(spark, folder)


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> Location:
    """Return ``output`` if given, otherwise a unique path for the job under the shared folder."""
    if output is not None:
        return Location(spark, str(output))
    folder = get_shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"
    log.info("%s stores its output in %s", job_name, folder.path)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a temporary folder under the shared folder that is deleted on application exit."""
    folder = OwnedFolder(get_shared_folder(spark), f"scratch-{purpose}")
    folder.remove_on_exit()
    return folder.location
