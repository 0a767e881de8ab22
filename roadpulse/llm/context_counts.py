"""Next-byte counts per context, stored in a table that grows with the corpus.

A key packs the context hash into the upper 56 bits and the next byte into the lower 8, so sorting
groups keys by context. A key's logits are the log-odds of that byte's bits, each quantized to a
signed byte. Keys are shuffled as packed arrays, one per context shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.llm import texts as tx
from roadpulse.sources.sinks import materialize

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOGIT_STEPS = 12
COUNTS_SCHEMA = "shard bigint, keys binary, counts binary"

_BROADCAST_CANDIDATES_SCHEMA = (
    "keys binary, counts binary, logits binary, left_out binary"
)
_PRIOR_COUNT = 0.4
_MIN_TABLE_ROWS = 1 << 16
_MERGE_CHUNK_SIZE = 1 << 14
_MERGE_THRESHOLD_KEYS = 1 << 20
_FLUSH_THRESHOLD_KEYS = 1 << 21

KeyCounts = tuple[np.ndarray, np.ndarray]
"""Distinct keys in ascending order, and their counts."""


@dataclass(frozen=True)
class LogitTable:
    """In-memory hash table of logits. Keys are compared in full and never share an entry.

    Attributes:
        hashed: hash buckets, with one key and its logits per row; the row count is a power of two.
        factor: hash multiplier that maps keys to buckets.
        rest: overflow table for colliding entries, hashed with a different multiplier.
    """

    hashed: np.ndarray
    factor: int
    rest: LogitTable | None

    def __getstate__(self) -> tuple:
        return self._entries(), len(self.hashed), self.factor, self.rest

    def __setstate__(self, state: tuple) -> None:
        """Rebuild the table from its entries, since empty buckets are not broadcast.

        Reallocating the array through NumPy also lets it use huge pages.
        """
        entries, rows, factor, overflow = state
        hashed = np.full((rows, 2), 0, np.uint64)
        hashed[hash_to_rows(entries[:, 0], rows, factor)] = entries
        vars(self).update(hashed=hashed, factor=factor, rest=overflow)

    def _entries(self) -> np.ndarray:
        return self.hashed.compress(self.hashed[:, 0] | self.hashed[:, 1] != 0, axis=0)

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        logits: np.ndarray,
        rows: int = 0,
        factor: int = int(HASH_MULTIPLIER),
    ) -> LogitTable:
        """Build a table with ``rows`` buckets from distinct ``keys``.

        On a collision, the first key keeps the bucket and the others go to the overflow table.
        """
        rows = rows or max(1 << (2 * len(keys)).bit_length(), _MIN_TABLE_ROWS)
        buckets = hash_to_rows(keys, rows, factor)
        key_indices = np.arange(len(keys), dtype=np.int32)
        first_key_index = np.full(rows, len(keys), np.int32)
        np.minimum.at(first_key_index, buckets, key_indices)
        is_first = first_key_index[buckets] == key_indices
        hashed = np.zeros((rows, 2), np.uint64)
        hashed[buckets[is_first], 0], hashed[buckets[is_first], 1] = (
            keys[is_first],
            logits[is_first],
        )
        overflow = (
            None
            if is_first.all()
            else cls.of(
                keys[~is_first], logits[~is_first], factor=_next_hash_multiplier(factor)
            )
        )
        return cls(hashed, factor, overflow)

    def extended(self, keys: np.ndarray, logits: np.ndarray) -> LogitTable:
        """Return a table with ``keys`` added, sharing large levels and rebuilding small ones."""
        level = self.rest
        if level and len(level.hashed) > max(4 * len(keys), _MIN_TABLE_ROWS):
            return replace(self, rest=level.extended(keys, logits))
        while level:
            entries = level._entries()
            keys = np.append(entries[:, 0], keys)
            logits = np.append(entries[:, 1], logits)
            level = level.rest
        return replace(
            self, rest=self.of(keys, logits, factor=_next_hash_multiplier(self.factor))
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits for each key (0 if missing) and the missing keys."""
        buckets = hash_to_rows(keys, len(self.hashed), self.factor)
        stored_keys, logits = self.hashed.take(buckets, 0, mode="clip").T
        (miss_indices,) = (stored_keys != keys).nonzero()
        keys = keys[miss_indices]
        logits[miss_indices], missing_keys = (
            self.rest.find(keys) if self.rest and len(keys) else (0, keys)
        )
        return logits, missing_keys

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys missing from the table."""
        buckets = hash_to_rows(keys, len(self.hashed), self.factor)
        is_missing = self.hashed.take(buckets, 0, mode="clip")[:, 0] != keys
        (miss_indices,) = is_missing.nonzero()
        if self.rest and len(miss_indices):
            is_missing[miss_indices] = self.rest.lacks(keys[miss_indices])
        return is_missing


@dataclass(frozen=True)
class ContextCounts:
    """Key counts partitioned into ``shards``, with one row in ``table`` per non-empty shard."""

    table: DataFrame
    shards: int

    def commonest(self, rows: int) -> LogitTable:
        """Build a logit table of the most frequent keys, with at most ``rows // 2`` entries.

        Each shard selects candidates up to an equal quota. Only keys whose count exceeds the
        highest count excluded by any shard are kept.
        """
        select_candidates = partial(_select_most_frequent, rows // 2 // self.shards)
        candidates_df = self.table.mapInArrow(
            select_candidates, _BROADCAST_CANDIDATES_SCHEMA
        )
        keys, counts, logits, cutoffs = map(
            _unpack_binary, candidates_df.toArrow().columns
        )
        top_indices = np.argsort(counts)[::-1][
            : np.count_nonzero(counts > cutoffs.max(initial=0))
        ]
        return LogitTable.of(keys[top_indices], logits[top_indices], rows)

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Look up logits for ``(block, shard, keys)`` rows, returning ``(block, keys, logits)``."""
        cogrouped = requests.groupBy("shard").cogroup(self.table.groupBy("shard"))
        return cogrouped.applyInArrow(
            _look_up_in_shard, "block bigint, keys binary, logits binary"
        )


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray, *, in_runs: bool = False
) -> KeyCounts:
    """Sum counts by key. Set ``in_runs`` if the keys consist of a few sorted runs."""
    order = np.argsort(keys, stable=in_runs or bool((keys[:-1] <= keys[1:]).all()))
    return sum_adjacent_by_key(keys[order], counts[order])


def sum_adjacent_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts over each run of consecutive equal keys."""
    is_last = np.ones(len(keys), bool)
    is_last[:-1] = keys[:-1] != keys[1:]
    run_ends = np.flatnonzero(is_last)
    totals = counts.cumsum()[run_ends]
    return keys[run_ends], np.diff(totals, prepend=totals.dtype.type(0))


def compute_partial_counts(
    partials: Iterable[KeyCounts], shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's counts into ``COUNTS_SCHEMA`` rows, flushing when the buffer fills."""
    buffer, num_unmerged = [], 0
    for key_counts in partials:
        buffer.append(key_counts)
        num_unmerged += len(key_counts[0])
        if num_unmerged >= _MERGE_THRESHOLD_KEYS:
            buffer = [_merge_key_counts(buffer)]
            num_unmerged = 0
            if len(buffer[0][0]) >= _FLUSH_THRESHOLD_KEYS:
                yield from _slice_batch(pack_by_shard(shards, *buffer.pop()))
    if buffer:
        yield from _slice_batch(pack_by_shard(shards, *_merge_key_counts(buffer)))


def merge_partial_counts(partials_df: DataFrame, shards: int) -> ContextCounts:
    """Merge the ``compute_partial_counts`` output of all tasks and materialize the result."""
    merged_df = partials_df.groupBy("shard").applyInArrow(_sum_shard, COUNTS_SCHEMA)
    return ContextCounts(materialize(merged_df, "context-counts"), shards)


def pack_by_shard(
    shards: int, keys: np.ndarray, counts: np.ndarray | None = None
) -> pa.RecordBatch:
    """Pack ascending ``keys`` and optional ``counts`` into one row per shard."""
    shard_ids = ((keys >> 32) * np.uint64(shards) >> 32).view(np.int64)
    shard_starts = tx.run_starts(shard_ids)
    bounds = np.append(shard_starts, len(keys))
    columns = {"shard": shard_ids[shard_starts], "keys": _pack_binary(keys, bounds)}
    if counts is not None:
        columns["counts"] = _pack_binary(counts, bounds)
    return pa.record_batch(columns)


def merge_lookup_results(table: LogitTable, results: pa.Table) -> LogitTable:
    """Return ``table`` extended with the keys and logits from ``look_up`` results."""
    return table.extended(
        _unpack_binary(results["keys"]), _unpack_binary(results["logits"])
    )


def _next_hash_multiplier(factor: int) -> int:
    return factor * int(HASH_MULTIPLIER) % 2**64


def hash_to_rows(keys: np.ndarray, rows: int, factor: int) -> np.ndarray:
    """Hash each key to one of ``rows`` buckets (a power of two) using odd multiplier ``factor``."""
    hashes = keys * np.uint64(factor)
    hashes >>= 65 - rows.bit_length()
    return hashes.view(np.int64)


def _pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return tx.from_utf8(values.view(np.uint8), 8 * bounds, pa.binary())


def _unpack_binary(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def _slice_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [
        batch[row_slice]
        for row_slice in tx.slice_by_size(tx.byte_lengths(batch["keys"]))
    ]


def _merge_key_counts(partials: list[KeyCounts]) -> KeyCounts:
    """Merge partial counts one key range at a time so each chunk fits in the CPU cache."""
    if len(partials) == 1:
        return partials[0]
    split_keys = max((keys for keys, _ in partials), key=len)[
        _MERGE_CHUNK_SIZE::_MERGE_CHUNK_SIZE
    ]
    chunks = (
        zip(
            *(
                np.split(column, np.searchsorted(key_counts[0], split_keys))
                for column in key_counts
            )
        )
        for key_counts in partials
    )
    merged = [
        sum_by_key(*map(np.concatenate, zip(*runs)), in_runs=True)
        for runs in zip(*chunks)
    ]
    return tuple(map(np.concatenate, zip(*merged)))


def _sum_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = []
    for batch in batches:
        batch_counts = sum_by_key(
            _unpack_binary(batch["keys"]), _unpack_binary(batch["counts"]), in_runs=True
        )
        merged = [_merge_key_counts([*merged, batch_counts])]
        shard = batch["shard"][:1]
    ((keys, counts),) = merged
    yield pa.record_batch(
        {"shard": shard, "keys": [keys.tobytes()], "counts": [counts.tobytes()]}
    )


def _select_most_frequent(
    most: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            keys, counts = (
                _unpack_binary(batch[name][row : row + 1])
                for name in ("keys", "counts")
            )
            cutoff = np.sort(counts)[::-1][most : most + 1]
            is_frequent = counts > cutoff.max(initial=0)
            columns = (
                keys[is_frequent],
                counts[is_frequent],
                _compute_logits(keys, counts, keys[is_frequent]),
                cutoff,
            )
            names = ["keys", "counts", "logits", "left_out"]
            yield pa.record_batch([[column.tobytes()] for column in columns], names)


def _look_up_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
    query_keys, inverse = np.unique(
        _unpack_binary(requests["keys"]), return_inverse=True
    )
    logits = _compute_logits(
        _unpack_binary(shard["keys"]), _unpack_binary(shard["counts"]), query_keys
    )
    bounds = tx.bounds_from_sizes(tx.byte_lengths(requests["keys"]) // 8)
    return requests.drop_columns("shard").append_column(
        "logits", _pack_binary(logits[inverse], bounds)
    )


def _compute_logits(
    keys: np.ndarray, counts: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Compute smoothed logits for ``query_keys``, including unseen bytes and contexts."""
    prefix_sums = tx.bounds_from_sizes(counts)
    low = prefix_sums[np.searchsorted(keys, query_keys >> 8 << 8)]
    high = prefix_sums[np.searchsorted(keys, query_keys | 255, "right")]
    logits = np.empty((len(query_keys), 8), np.int8)
    # Each bit halves the range of byte values that share the query byte's prefix.
    for bit in range(8):
        prefix = query_keys >> 7 - bit
        middle = prefix_sums[np.searchsorted(keys, (prefix | 1) << 7 - bit)]
        is_set = prefix & 1 == 1
        log_odds = np.log(high - middle + _PRIOR_COUNT) - np.log(
            middle - low + _PRIOR_COUNT
        )
        logits[:, bit] = np.rint(
            np.where(is_set, log_odds, -log_odds) * LOGIT_STEPS
        ).clip(-127, 127)
        low = np.where(is_set, middle, low)
        high = np.where(is_set, high, middle)
    return logits.view(np.uint64).ravel()
