"""Utilities for vectorized text processing over size-limited slices of Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from roadpulse.session import changed_settings

SLICE_BYTES = 1 << 20
# Estimated per-row overhead, which also limits the row count in a slice of very short texts.
_ROW_BYTES = 256

Kernel = Callable[[pa.Array], pa.Array]
"""A function that maps a slice of a column to one result per row."""


class TokenizedTexts(NamedTuple):
    """Flattened words of several texts; text i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(lists_of(self.values, self.bounds), " ")


def map_slices(
    values: Column,
    size_fn: Callable[[pa.Array], np.ndarray],
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel, created once per task by ``kernel_factory``, to slices of ``values``.

    Args:
        size_fn: returns each row's size in bytes, which counts toward the per-slice ``limit``.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for row_slice in slice_by_size(size_fn(batch), limit):
                yield kernel(batch[row_slice])

    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter that uses it.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def map_texts(
    text: Column | str, kernel_factory: Callable[[], Kernel], return_type: str
) -> Column:
    """Run ``map_slices`` on full texts, converting invalid UTF-8 to replacement characters."""
    return map_slices(to_valid_utf8(text), byte_lengths, kernel_factory, return_type)


def map_stateless(
    text: Column | str, kernel: Kernel, return_type: str, limit: int
) -> Column:
    """Like ``map_texts``, but apply a kernel that needs no setup to slices of ``limit`` bytes.

    All such columns in a projection share a Python worker, which receives each text only once.
    """

    def apply(batch: pa.Array) -> pa.Array:
        slices = slice_by_size(byte_lengths(batch), limit)
        return pa.concat_arrays([kernel(batch[row_slice]) for row_slice in slices])

    return arrow_udf(apply, return_type).asNondeterministic()(to_valid_utf8(text))


def to_valid_utf8(text: Column | str) -> Column:
    """Cast ``text`` to a string and replace invalid UTF-8 sequences."""
    return make_valid_utf8(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices that exceed ``limit`` bytes by at most one row."""
    starts = run_starts(bounds_from_sizes(sizes + _ROW_BYTES)[:-1] // limit)
    return [
        slice(*bounds) for bounds in pairwise([0, *starts[1:].tolist(), len(sizes)])
    ]


def limit_batch_size(spark: SparkSession, limit: int) -> AbstractContextManager:
    """Temporarily cap Arrow batch size so a batch usually fits in one slice of ``limit`` bytes."""
    max_bytes = limit * 7 // 8
    return changed_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes)}
    )


def release_memory() -> None:
    """Return unused Arrow memory to the OS so a reused worker does not hold it in later tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating null as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8(
    data: np.ndarray, bounds: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array from the byte buffer ``data`` and the offsets ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(bounds) - 1, buffers)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on ASCII whitespace. A null text yields no words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return TokenizedTexts(
        lists.flatten(),
        bounds_from_sizes(lists.value_lengths().fill_null(0).to_numpy()),
    )


def plain_words(texts: pa.Array, *, digits: bool) -> TokenizedTexts:
    """Tokenize into lowercase runs of Unicode letters, including 0-9 if ``digits`` is true."""
    allowed = (string.ascii_lowercase + string.digits * digits).encode()
    table = bytes(
        byte if byte in allowed or byte > 0x7F else 0x20 for byte in range(256)
    )
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    data, bounds = to_utf8(pc.utf8_lower(cleaned))
    return split_words(
        from_utf8(np.frombuffer(data.tobytes().translate(table), np.uint8), bounds)
    )


def lists_of(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def make_struct(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_ids_from_bounds(
    bounds: np.ndarray, dtype: type | np.dtype = np.int64
) -> np.ndarray:
    """Return the index of the run containing each position."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=dtype), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of ``starts`` and ``sizes``."""
    bounds = bounds_from_sizes(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` in ascending order and their counts."""
    sorted_keys = np.sort(keys)
    starts = run_starts(sorted_keys)
    return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """View each 8-byte sliding window of ``data`` as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
