"""Column expressions that extract dates and districts from source file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    get,
    greatest,
    lit,
    regexp_extract,
    size,
    split,
    substring,
    transform,
    when,
)

from roadpulse.functions.times import parse_compact_date

ARCHIVE_SUFFIX = ".tar.gz"
_DATE_OFFSET = -len("yyyyMMdd" + ARCHIVE_SUFFIX)


def is_archive_url(url: Column, year: int) -> Column:
    """Return whether ``url`` looks like a daily archive URL for ``year``."""
    return url.contains("tar.gz") & (substring(url, _DATE_OFFSET, 4) == f"{year:04d}")


def parse_archive_url_date(url: Column) -> Column:
    """Parse the date at the offset of a trailing ``yyyyMMdd.tar.gz``; null if it is invalid."""
    return parse_compact_date(substring(url, _DATE_OFFSET, 8))


def parse_archive_file_date(path: Column) -> Column:
    """Parse the date from a path ending in ``yyyyMMdd.tar.gz``; null for any other file."""
    return when(path.endswith(ARCHIVE_SUFFIX), parse_archive_url_date(path))


def parse_daily_file_date(path: Column) -> Column:
    """Parse the date from a file name of exactly ``yyyyMMdd.csv``; null for any other file."""
    return parse_compact_date(regexp_extract(path, r"(?:\A|/)(\d{8})\.csv\z", 1))


def extract_district(path: Column) -> Column:
    """Extract the district from a ``<delivery>/<district>/...`` path."""
    return get(split(path, "/"), 1)


def parse_folder_date(path: Column) -> Column:
    """Parse the date from the first folder below the district with a valid yyyyMMdd name."""
    parts = split(path, "/")
    folders = F.slice(parts, 3, greatest(size(parts) - 3, lit(0)))
    return get(array_compact(transform(folders, parse_compact_date)), 0)
