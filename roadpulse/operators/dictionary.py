"""Dictionary encoding of segments as dense integer codes for use in models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, substring

from roadpulse.operators.ranking import with_running_count

DICTIONARY_SCHEMA = "segment string, segment_code int"
UNKNOWN_SEGMENT = -1

# Segments with the same prefix (road, type and first position digit) are numbered in one block.
_BLOCK_PREFIX = 4


def assign_segment_codes(
    segments: DataFrame, order_by: Sequence[str] = (), first_code: int = 0
) -> DataFrame:
    """Add a consecutive ``segment_code`` to distinct segments, sorted by ``order_by``, then name."""
    block_key = struct(
        *order_by, substring("segment", 1, _BLOCK_PREFIX).alias("stretch")
    )
    ranked_df = with_running_count(
        segments.withColumn("rows", lit(1)), [], ["segment"], block_key
    )
    code = (col("running") - 1 + first_code).cast("int")
    return ranked_df.select(*segments.columns, code.alias("segment_code"))


def build_dictionary(df: DataFrame) -> DataFrame:
    """Assign zero-based codes to the distinct segments of ``df`` in code-point order."""
    return assign_segment_codes(df.select("segment").distinct())


def build_new_entries(dictionary: DataFrame, observed_segments: DataFrame) -> DataFrame:
    """Build entries for segments missing from ``dictionary``, using the next available codes.

    Args:
        observed_segments: one row per ``segment`` with ``first_month``, the month it first appeared.
    """
    new_segments = observed_segments.join(dictionary, "segment", "left_anti")
    new_entries = assign_segment_codes(
        new_segments, ["first_month"], first_code=dictionary.count()
    )
    return new_entries.select("segment", "segment_code", "first_month")


def encode_segments(df: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Add ``segment_code``, using -1 for segments missing from ``dictionary``.

    If no dictionary is given, one is built from ``df``. This scans ``df`` twice, so it should be
    materialized. The join has no broadcast hint because the dictionary grows with the road network;
    Spark broadcasts it automatically if its measured size allows.
    """
    if dictionary is None:
        dictionary = build_dictionary(df)
    joined_df = df.join(dictionary.select("segment", "segment_code"), "segment", "left")
    code = coalesce("segment_code", lit(UNKNOWN_SEGMENT))
    return joined_df.select(*df.columns, code.alias("segment_code"))
