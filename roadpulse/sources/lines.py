"""Parse source CSV text into readings and flag malformed lines.

The feed neither quotes nor pads its fields, and a line that does not match the six-column reading
schema exactly must be quarantined rather than repaired. Spark's CSV reader is too permissive.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    instr,
    lit,
    nullif,
    posexplode,
    replace,
    split,
    struct,
    substr,
    when,
)

from roadpulse.functions.measures import is_finite
from roadpulse.functions.paths import (
    parse_daily_file_date,
    extract_district,
    parse_folder_date,
)
from roadpulse.operators.distribution import prevent_inlining
from roadpulse.schemas import READING_TYPES

BAD_LINE = "bad_line"
BAD_LINE_SCHEMA = "file_path string, line string"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_READING_LINE_PATTERN = (
    r"\A[^,]*+,[^,]*+,[^,]*+,(?:-?\d++)?,(?:-?\d++(?:\.\d++)?)?,(?:-?\d++)?\z"
)


def split_lines(body: Column) -> Column:
    """Strip any leading byte-order mark and split the text on LF or CRLF line endings."""
    text = when(body.startswith(_BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into the six reading columns and a ``good`` flag (null for empty lines).

    Empty fields become null, as do all fields of a malformed line.
    """
    line = col("line")
    fields = when(line.rlike(_READING_LINE_PATTERN), split(line, ","))
    raw_values = {
        name: nullif(get("fields", index), lit(""))
        for index, name in enumerate(READING_TYPES)
    }
    typed_values = {
        name: raw_values[name].try_cast(sql_type)
        for name, sql_type in READING_TYPES.items()
    }
    checks = [
        col("fields").isNotNull(),
        raw_values["vehicle_type"].isNull() | typed_values["vehicle_type"].isNotNull(),
        raw_values["speed"].isNull() | is_finite(typed_values["speed"]),
        raw_values["volume"].isNull() | typed_values["volume"].isNotNull(),
    ]
    reading_struct = struct([value.alias(name) for name, value in typed_values.items()])
    is_valid = when(line != "", col("reading").isNotNull())
    return (
        lines.withColumn("fields", prevent_inlining(fields))
        .withColumn(
            "reading",
            prevent_inlining(when(reduce(operator.and_, checks), reading_struct)),
        )
        .select(*lines.columns, "reading.*", is_valid.alias("good"))
    )


def select_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Select the lines that parsed successfully as readings."""
    return parsed_lines.filter("good").drop("line", "good")


def select_bad_lines(parsed_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``file_path``, ``line`` and ``extra_columns`` for each non-empty malformed line."""
    return parsed_lines.filter(~col("good")).select("file_path", "line", *extra_columns)


def parse_slot_files(files: DataFrame) -> DataFrame:
    """Parse the lines of headerless ``.csv`` files stored under district and date folders.

    Each line includes its ``file_path``, ``district``, ``archive_date`` and zero-based ``line_no``.
    An empty file produces one empty line.
    """
    path = col("file_path")
    csv_files = files.filter(path.endswith(".csv")).select(
        "file_path",
        "body",
        extract_district(path).alias("district"),
        parse_folder_date(path).alias("archive_date"),
    )
    lines = csv_files.filter(col("archive_date").isNotNull()).select(
        "file_path",
        "district",
        "archive_date",
        posexplode(split_lines(col("body"))).alias("line_no", "line"),
    )
    return parse_lines(lines)


def parse_daily_files(files: DataFrame, year: int) -> DataFrame:
    """Parse the ``yyyyMMdd.csv`` files for ``year``, dropping the header row and index column."""
    year_files = files.filter(F.year(parse_daily_file_date(col("file_path"))) == year)
    lines = year_files.select(
        "file_path", posexplode(split_lines(col("body"))).alias("line_no", "line")
    )
    line_without_index = substr("line", instr("line", ",") + 1)
    return parse_lines(
        lines.filter("line_no > 0").select(
            "file_path", line_without_index.alias("line")
        )
    )
