"""Read daily ``.tar.gz`` archives on the executors without extracting them to disk.

Python only iterates over the tar members; Spark splits and parses their lines. Extraction is
all-or-nothing, so each archive is read to the end before any of its text is emitted.
"""

from __future__ import annotations

import gzip
import io
import tarfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO, Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode_outer, month, when, year
from pyspark.sql.pandas.types import from_arrow_schema

from roadpulse.functions.paths import parse_archive_file_date
from roadpulse.schemas import READING_COLUMNS, READING_SCHEMA
from roadpulse.sources.lines import BAD_LINE, parse_lines, split_lines

OK = "ok"
BAD_NAME = "bad_name"
UNREADABLE = "unreadable"
ACCEPTED, QUARANTINED = "accepted", "quarantined"
LANDING_PARTITION_COLUMNS = ("outcome", "year", "month")
LANDING_SCHEMA = (
    f"file_path string, archive_date date, {READING_SCHEMA},"
    " problem string, member string, line string, outcome string, year int, month int"
)

# Text is emitted in chunks of roughly this size, split on line boundaries.
PIECE_BYTES = 1 << 20
# An archive with more text than this is decompressed a second time instead of buffered in memory.
BUFFER_BYTES = 64 << 20

# tarfile does not always raise a TarError for corrupt headers.
_READ_ERRORS = (
    tarfile.TarError,
    zlib.error,
    EOFError,
    OSError,
    ValueError,
    OverflowError,
    IndexError,
)
_UNPACKED_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "archive_date": pa.date32(),
        "member": pa.string(),
        "body": pa.string(),
        "status": pa.string(),
        "csv_members": pa.int64(),
        "skipped_members": pa.int64(),
    }
)


def build_landing_rows(archives: DataFrame) -> DataFrame:
    """Build landing table rows from a batch or streaming DataFrame of archives.

    Valid readings get the ``outcome`` accepted. Malformed lines and invalid archives are
    quarantined, with the reason in ``problem``. Partitioning by ``LANDING_PARTITION_COLUMNS``
    lets both be written in one pass and one commit.
    """
    quarantine_reason = when(~col("good"), BAD_LINE).when(
        col("status") != OK, col("status")
    )
    return (
        _parse_archive_lines(archives)
        .where((col("line") != "") | (col("status") != OK))
        .select(
            "file_path",
            "archive_date",
            *READING_COLUMNS,
            quarantine_reason.alias("problem"),
            when(~col("good"), col("member")).alias("member"),
            when(~col("good"), col("line")).alias("line"),
            when(col("good"), ACCEPTED).otherwise(QUARANTINED).alias("outcome"),
            year("archive_date").alias("year"),
            month("archive_date").alias("month"),
        )
    )


def select_accepted_readings(landing_rows: DataFrame) -> DataFrame:
    """Select the accepted readings from ``landing_rows``, with their archive path and date."""
    accepted = landing_rows.where(col("outcome") == ACCEPTED)
    return accepted.select("file_path", "archive_date", *READING_COLUMNS)


def select_quarantined_items(landing_rows: DataFrame) -> DataFrame:
    """Select the malformed lines and invalid archives from ``landing_rows``."""
    quarantined = landing_rows.where(col("outcome") == QUARANTINED)
    return quarantined.select("file_path", "archive_date", "problem", "member", "line")


def summarize_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's ``status``, plus its member and line counts if the status is ok."""
    is_ok = F.max("status") == OK
    return (
        _parse_archive_lines(archives)
        .groupBy("file_path", "archive_date")
        .agg(
            F.max("status").alias("status"),
            F.sum("csv_members").alias("csv_members"),
            F.sum("skipped_members").alias("skipped_members"),
            when(is_ok, count_if("good")).alias("good_lines"),
            when(is_ok, count_if(~col("good"))).alias("bad_lines"),
        )
    )


def check_archive_integrity(archives: DataFrame) -> DataFrame:
    """Return each archive's ``url`` and a ``sound`` flag, true if its payload is fully readable."""
    return archives.select("url", "payload").mapInArrow(
        _check_batches, "url string, sound boolean"
    )


def _parse_archive_lines(archives: DataFrame) -> DataFrame:
    """Return the parsed lines of valid archives, plus one status row for every archive."""
    archive_date = parse_archive_file_date(col("file_path")).alias("archive_date")
    unpacked = archives.select("file_path", archive_date, "payload").mapInArrow(
        _unpack_batches, from_arrow_schema(_UNPACKED_ARROW_SCHEMA)
    )
    lines = unpacked.withColumn("line", explode_outer(split_lines(col("body"))))
    return parse_lines(lines.drop("body"))


def _check_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        readable_flags = [
            _is_readable_archive(payload.as_py()) for payload in batch["payload"]
        ]
        yield pa.record_batch(
            {"url": batch["url"], "sound": pa.array(readable_flags, pa.bool_())}
        )


def _is_readable_archive(payload: bytes) -> bool:
    try:
        for _ in _iter_regular_members(payload):
            pass
    except _READ_ERRORS:
        return False
    return True


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_size = [], 0
    for batch in batches:
        for path, date, payload in zip(*batch.columns):
            archive_metadata = {"file_path": path.as_py(), "archive_date": date.as_py()}
            archive_rows = [{"status": BAD_NAME}]
            if date.is_valid:
                archive_rows = _unpack_archive(
                    payload.as_py(), date.as_py().isoformat().replace("-", "")
                )
            for row in archive_rows:
                rows.append(archive_metadata | row)
                buffered_size += len(row.get("body", ""))
                if buffered_size >= PIECE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _UNPACKED_ARROW_SCHEMA)
                    rows, buffered_size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _UNPACKED_ARROW_SCHEMA)


def _unpack_archive(payload: bytes, day_folder: str) -> Iterator[dict[str, Any]]:
    """Yield the archive's status row, then chunks of the day's CSV members if it is readable."""
    summary = {"status": OK, "csv_members": 0, "skipped_members": 0}
    buffered_chunks, total_bytes = [], 0
    try:
        for member, stream in _iter_regular_members(payload):
            if not _is_day_csv(member.name, day_folder):
                summary["skipped_members"] += 1
                continue
            summary["csv_members"] += 1
            total_bytes += member.size
            if total_bytes <= BUFFER_BYTES:
                buffered_chunks.extend(_iter_chunks(member.name, stream))
    except _READ_ERRORS:
        yield {"status": UNREADABLE}
        return
    yield summary
    if total_bytes <= BUFFER_BYTES:
        yield from buffered_chunks
        return
    for member, stream in _iter_regular_members(payload):
        if _is_day_csv(member.name, day_folder):
            yield from _iter_chunks(member.name, stream)


def _is_day_csv(member_name: str, day_folder: str) -> bool:
    return member_name.endswith(".csv") and day_folder in member_name.split("/")[:-1]


def _iter_chunks(member_name: str, stream: IO[bytes]) -> Iterator[dict[str, str]]:
    # Prefix later chunks with a newline so BOM stripping only applies at the start of the file.
    prefix = ""
    while chunk := stream.read(PIECE_BYTES) + stream.readline():
        yield {"member": member_name, "body": prefix + chunk.decode(errors="replace")}
        prefix = "\n"


def _iter_regular_members(
    payload: bytes,
) -> Iterator[tuple[tarfile.TarInfo, IO[bytes]]]:
    """Yield a gzipped tar's regular files; raise one of ``_READ_ERRORS`` if it is corrupt."""
    with gzip.GzipFile(fileobj=io.BytesIO(payload)) as stream:
        with tarfile.open(fileobj=stream, mode="r:", errors="replace") as archive:
            for member in archive:
                if member.size < 0:
                    raise tarfile.ReadError("member of negative size")
                if member.isfile():
                    yield member, archive.extractfile(member)
            stream.seek(archive.offset)
        # tarfile stops silently at a corrupt header, and gzip only verifies its checksum at EOF.
        if stream.read(tarfile.BLOCKSIZE).strip(b"\0"):
            raise tarfile.ReadError("damaged member header")
        while stream.read(PIECE_BYTES):
            pass
