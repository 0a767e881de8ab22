"""Exact substring deduplication across documents using a sharded suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the smallest hash
among its shorter, fixed-length substrings, so equal windows have equal anchors. The corpus's suffix
array is sharded by anchor, so each shard can be sorted independently. Consecutive windows with the
same anchor are shuffled together as a *passage*.

Documents are shuffled once, into blocks, and each block runs two rounds of lookups:

1. Find the anchors that occur elsewhere. A window with a unique anchor cannot be a duplicate.
2. Find the windows of those passages that occur in an earlier document. Each shard sorts its
   passages' suffixes with the difference-cover algorithm and compares adjacent prefixes.

Hashes only determine where bytes are compared, so the result is exact. To prevent duplicates and
boilerplate from skewing a shard, a block looks up each distinct passage only once, and the windows
of a hot anchor are partitioned individually.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, sha2, xxhash64

from roadpulse.llm import texts as tx
from roadpulse.llm.suffix_array import suffix_array
from roadpulse.operators.distribution import get_shuffle_partitions
from roadpulse.sources.sinks import materialize

MIN_BYTES = 50
BLOCK_BYTES = 4 << 20
HOT_ANCHOR_PASSAGES = 16_384

_SHARDS_PER_BLOCK = 8
_PASSAGE_WINDOWS = 19
_HASH_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Records are packed into one row per (sender, address). Responses preserve request order.
_MESSAGE_SCHEMA = "topic string, address bigint, sender bigint, records binary"
_ANCHORS = "anchors"
_PASSAGES = "passages"
_COPIES = "copies"
_ANCHOR_RECORD = np.dtype([("hash", "<u4"), ("log2_passages", "u1")])
_SHARED, _CROWDED = 1, 2
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    crowded_passages: int = HOT_ANCHOR_PASSAGES,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Matching uses the full, original UTF-8 bytes of each text. Each output row has ``doc_id``,
    ``n_bytes``, ``spans`` (the maximal removed ranges, end exclusive) and the ``kept`` bytes, which
    may split a multi-byte character. Null texts are treated as empty. Duplicates within a document
    or between rows with the same id are not removed. Rows with a null id are excluded from matching
    and keep their full text. Other columns are ignored, and empty input produces empty output.

    Args:
        block_bytes: approximate number of text bytes a task holds in memory at once.
        crowded_passages: passage count at which an anchor is considered hot and its windows are
            partitioned individually.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    text = coalesce(col("text").cast("binary"), lit(b""))
    rows = docs.select(col("doc_id").cast("bigint"), text.alias("text"))
    rows = rows.withColumn("row_key", xxhash64("doc_id", "text"))
    digests = rows.select(
        "doc_id",
        "row_key",
        F.length("text").alias("n_bytes"),
        sha2("text", 256).alias("digest"),
    )
    digests = materialize(digests, "text-digests")
    size_in_blocks = (digests.agg(F.sum("n_bytes")).first()[0] or 1) / block_bytes
    steps = _DedupSteps(
        min_bytes,
        buckets=math.ceil(size_in_blocks),
        shards=math.ceil(size_in_blocks * _SHARDS_PER_BLOCK),
        crowded_passages=crowded_passages,
    )
    block = pmod(
        "row_key", lit(max(steps.buckets, get_shuffle_partitions(docs.sparkSession)))
    )
    blocks = rows.withColumn("block", block).groupBy("block")

    def map_blocks(
        step: Callable[[_Block], pa.Table], messages: DataFrame, schema: str
    ) -> DataFrame:
        cogrouped = blocks.cogroup(messages.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda left, right: step(_Block(steps, left, right)), schema
        )

    def run_lookup(
        messages: DataFrame, request_fn: Callable, handler: Callable
    ) -> DataFrame:
        requests = map_blocks(request_fn, messages, _MESSAGE_SCHEMA).groupBy("address")
        responses = requests.applyInArrow(lambda group: handler(group), _MESSAGE_SCHEMA)
        return messages.unionByName(responses, allowMissingColumns=True)

    duplicates = materialize(_find_exact_duplicates(digests, min_bytes), "later-copies")
    messages = duplicates.withColumns({"topic": lit(_COPIES), "address": block})
    messages = run_lookup(messages, _Block.ask_about_anchors, steps.count_anchors)
    messages = run_lookup(messages, _Block.ask_about_passages, steps.sort_shard)
    return map_blocks(_Block.cut, messages, _RESULT_SCHEMA)


def _find_exact_duplicates(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Find exact duplicates of earlier documents, which can be emptied without suffix sorting."""
    candidates = digests.filter(col("n_bytes") >= min_bytes)
    min_id = F.min("doc_id").alias("original")
    max_id = F.max("doc_id").alias("last")
    duplicate_digests = (
        candidates.groupBy("digest").agg(min_id, max_id).filter("original < last")
    )
    # Materialize first so Spark can split the skewed join when a text has very many duplicates.
    matched = candidates.join(materialize(duplicate_digests, "copied-texts"), "digest")
    return matched.filter(col("doc_id") > col("original")).select("doc_id", "row_key")


@dataclass(frozen=True)
class _DedupSteps:
    """Sizing parameters for a run, plus lookup handlers for anchor buckets and passage shards."""

    min_bytes: int
    buckets: int
    shards: int
    crowded_passages: int

    @property
    def windows(self) -> int:
        """Maximum windows per passage; also the number of candidate substrings for an anchor."""
        return min(_PASSAGE_WINDOWS, self.min_bytes - 7)

    @property
    def passage_record(self) -> np.dtype:
        """Record dtype for a passage: its zero-padded bytes, window count and ``doc_id``."""
        return np.dtype(
            [("passage", "u1", self.min_bytes + self.windows), ("doc_id", "<i8")]
        )

    def count_anchors(self, requests: pa.Table) -> pa.Table:
        """Return two flags per anchor: whether it occurs in other blocks and whether it is hot."""
        records = _decode_records(requests, _ANCHOR_RECORD)
        _, inverse, num_blocks = np.unique(
            records["hash"], return_inverse=True, return_counts=True
        )
        num_passages = np.bincount(inverse, 2.0 ** records["log2_passages"])
        flags = _SHARED * (num_blocks > 1) + _CROWDED * (
            num_passages >= self.crowded_passages
        )
        return _build_replies(requests, _ANCHOR_RECORD, flags[inverse].astype(np.uint8))

    def sort_shard(self, requests: pa.Table) -> pa.Table:
        """Return a bitmap per passage marking the windows that occur in an earlier document."""
        records = _decode_records(requests, self.passage_record)
        passages, inverse, doc_ids = _deduplicate_passages(
            records["passage"], records["doc_id"]
        )
        repeated = (
            self._earliest_documents(passages, doc_ids)[inverse]
            < records["doc_id"][:, None]
        )
        return _build_replies(
            requests, self.passage_record, np.packbits(repeated, axis=1)
        )

    def _earliest_documents(
        self, passages: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """For each window of each passage, return the smallest of ``doc_ids`` containing it."""
        count, width = passages.shape
        num_windows = passages[:, -1].astype(np.int64)
        ends = num_windows + self.min_bytes - 1
        # End each passage with a unique sentinel so suffix comparisons stop at its boundary.
        symbols = passages + np.int32(1)
        symbols[np.arange(count), ends] = 257 + np.arange(count)
        positions = np.flatnonzero(np.arange(width) <= ends[:, None])
        suffixes = positions[suffix_array(symbols.ravel()[positions])]
        suffixes = suffixes[(np.arange(width) < num_windows[:, None]).ravel()[suffixes]]

        prefixes = sliding_window_view(passages.ravel(), self.min_bytes)[suffixes]
        is_run_start = np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1))
        passage_idx, offset = np.divmod(suffixes, width)
        min_doc_ids = np.minimum.reduceat(
            doc_ids[passage_idx], np.flatnonzero(is_run_start)
        )
        earliest = np.full((count, self.windows), np.iinfo(np.int64).max)
        earliest[passage_idx, offset] = min_doc_ids[np.cumsum(is_run_start) - 1]
        return earliest


class _Anchors(NamedTuple):
    """A block's sorted distinct anchors and the runs of windows that map to each."""

    keys: np.ndarray
    which: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


class _Passages(NamedTuple):
    """A block's distinct passages, sorted by shard, and the offsets of their occurrences."""

    records: np.ndarray
    shards: np.ndarray
    which: np.ndarray
    starts: np.ndarray


class _Block:
    """A block's concatenated documents and the lookup responses it has received so far.

    Anchors and passages are recomputed in each round, which is cheaper than storing them.
    """

    def __init__(self, steps: _DedupSteps, rows: pa.Table, messages: pa.Table) -> None:
        self.steps, self.mail = steps, messages
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        data, self.bounds = tx.to_utf8(self.rows["text"].combine_chunks())
        self.size = len(data)
        self.data = np.append(data, np.zeros(steps.min_bytes + steps.windows, np.uint8))
        duplicates = messages.filter(pc.field("topic") == _COPIES)
        matches = [
            pc.is_in(self.rows[name], duplicates[name])
            for name in ("doc_id", "row_key")
        ]
        self.is_copy = pc.and_(*matches).to_numpy()

    def ask_about_anchors(self) -> pa.Table:
        keys, inverse, _, _ = self._anchors()
        records = np.empty(len(keys), _ANCHOR_RECORD)
        records["hash"] = keys.astype(np.uint32)
        records["log2_passages"] = np.ceil(np.log2(np.bincount(inverse)))
        return self._post(_ANCHORS, records, keys >> 32)

    def ask_about_passages(self) -> pa.Table:
        records, shards, _, _ = self._passages()
        return self._post(_PASSAGES, records, shards)

    def cut(self) -> pa.Table:
        """Merge duplicate windows and documents into spans; return them with the remaining text."""
        windows = self._repeated_windows()
        starts = np.sort(np.append(windows, self.bounds[:-1][self.is_copy]))
        ends = np.sort(
            np.append(windows + self.steps.min_bytes, self.bounds[1:][self.is_copy])
        )
        rows = self._rows_at(starts)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        rows = rows[is_boundary[:-1]]

        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [self.size]]
        )
        kept = self.data[: self.size][
            np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        ]
        span_bounds = np.searchsorted(rows, np.arange(len(self.bounds)))
        kept_bounds = self.bounds - tx.bounds_from_sizes(ends - starts)[span_bounds]
        spans = tx.make_struct(
            start=starts - self.bounds[rows], end=ends - self.bounds[rows]
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_bytes": np.diff(self.bounds),
                "spans": tx.lists_of(spans, span_bounds),
                "kept": tx.from_utf8(kept, kept_bounds, pa.binary()),
            }
        )

    def _anchors(self) -> _Anchors:
        length = self.steps.min_bytes
        num_hashes = self.steps.windows
        sizes = np.diff(self.bounds)
        is_eligible = self.rows["doc_id"].is_valid().to_numpy() & ~self.is_copy
        windows = np.maximum(sizes - length + 1, 0) * is_eligible
        is_window_start = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([windows, sizes - windows]).ravel(),
        )
        start_chunks = [np.zeros(0, np.int64)]
        hash_chunks = [np.zeros(0, np.uint64)]
        for offset in range(0, self.size, _HASH_CHUNK_SIZE):
            mask = is_window_start[offset : offset + _HASH_CHUNK_SIZE]
            data = self.data[offset : offset + len(mask) + length - 1]
            # Force hashes to be odd, reserving 0 for positions where no window starts.
            minimizers = (
                _sliding_min(
                    _hash_windows(data, length - num_hashes + 1) | 1, num_hashes
                )
                * mask
            )
            run_starts = tx.run_starts(minimizers)
            start_chunks.append(run_starts + offset)
            hash_chunks.append(minimizers[run_starts])
        starts = np.concatenate(start_chunks)
        hashes = np.concatenate(hash_chunks)
        valid = hashes != 0
        mixed = _mix(hashes[valid])
        keys = (mixed >> 32) % self.steps.buckets << 32 | mixed & 0xFFFFFFFF
        keys, inverse = np.unique(keys, return_inverse=True)
        return _Anchors(
            keys, inverse, starts[valid], np.diff(starts, append=self.size)[valid]
        )

    def _passages(self) -> _Passages:
        steps, anchors = self.steps, self._anchors()
        flags = self._answers(_ANCHORS).copy()
        rows = self._rows_at(anchors.starts)
        representative_row = np.empty(len(flags), np.int64)
        representative_row[anchors.which] = rows
        flags[anchors.which[rows != representative_row[anchors.which]]] |= _SHARED

        shared_runs = np.flatnonzero(flags[anchors.which] & _SHARED)
        max_windows = np.where(flags[anchors.which] & _CROWDED, 1, steps.windows)
        num_passages = -(-anchors.windows[shared_runs] // max_windows[shared_runs])
        run_idx = np.repeat(shared_runs, num_passages)
        offsets = (
            tx.concat_ranges(np.zeros_like(num_passages), num_passages)
            * max_windows[run_idx]
        )
        starts = anchors.starts[run_idx] + offsets
        num_windows = np.minimum(
            anchors.windows[run_idx] - offsets, max_windows[run_idx]
        )

        width = steps.min_bytes + steps.windows
        candidates = sliding_window_view(self.data, width)[starts]
        candidates[:, steps.min_bytes :] *= (
            np.arange(1, steps.windows + 1) < num_windows[:, None]
        )
        candidates[:, -1] = num_windows
        passages, inverse, doc_ids = _deduplicate_passages(
            candidates, self._doc_ids_at(starts)
        )

        anchor_idx = np.empty(len(passages), np.int64)
        anchor_idx[inverse] = anchors.which[run_idx]
        shard_keys = anchors.keys[anchor_idx]
        is_hot = flags[anchor_idx] & _CROWDED > 0
        shard_keys[is_hot] = _hash_windows(
            passages[is_hot].ravel(), steps.min_bytes, every=width
        )
        shards = _mix(shard_keys) % steps.shards
        order = np.argsort(shards, kind="stable")
        records = np.empty(len(order), steps.passage_record)
        records["passage"], records["doc_id"] = passages[order], doc_ids[order]
        return _Passages(records, shards[order], np.argsort(order)[inverse], starts)

    def _repeated_windows(self) -> np.ndarray:
        records, _, inverse, starts = self._passages()
        max_windows = self.steps.windows
        bitmaps = self._answers(_PASSAGES).reshape(-1, math.ceil(max_windows / 8))
        repeated = np.unpackbits(bitmaps, axis=1, count=max_windows).view(bool)[inverse]
        # Each response applies to the block's earliest document containing the passage. In later
        # documents, every window of that passage is a duplicate.
        is_later = self._doc_ids_at(starts) > records["doc_id"][inverse]
        repeated[is_later] = (
            np.arange(max_windows) < records["passage"][inverse[is_later], -1:]
        )
        occurrence_idx, offset = np.divmod(np.flatnonzero(repeated), max_windows)
        return starts[occurrence_idx] + offset

    def _rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def _doc_ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["doc_id"].fill_null(0).to_numpy()[self._rows_at(positions)]

    def _answers(self, topic: str) -> np.ndarray:
        return _decode_records(
            self.mail.filter(pc.field("topic") == topic).sort_by("sender"), np.uint8
        )

    def _post(
        self, topic: str, records: np.ndarray, sorted_addresses: np.ndarray
    ) -> pa.Table:
        starts = tx.run_starts(sorted_addresses)
        bounds = np.append(starts, len(records)) * records.itemsize
        return pa.table(
            {
                "topic": pa.repeat(topic, len(starts)),
                "address": sorted_addresses[starts].astype(np.int64),
                "sender": np.full(len(starts), self.number),
                "records": tx.from_utf8(records.view(np.uint8), bounds, pa.binary()),
            }
        )


def _decode_records(messages: pa.Table, dtype: np.dtype | type) -> np.ndarray:
    return tx.to_utf8(messages["records"].combine_chunks())[0].view(dtype)


def _build_replies(
    requests: pa.Table, request_dtype: np.dtype, responses: np.ndarray
) -> pa.Table:
    """Split ``responses`` into one reply per request message, addressed to its sender."""
    sizes = (
        tx.byte_lengths(requests["records"])
        // request_dtype.itemsize
        * responses[0].size
    )
    records = tx.from_utf8(responses.ravel(), tx.bounds_from_sizes(sizes), pa.binary())
    columns = [requests["topic"], requests["sender"], requests["address"], records]
    return pa.table(columns, ["topic", "address", "sender", "records"])


def _deduplicate_passages(
    passages: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct passages, the inverse indices and each passage's smallest ``doc_id``."""
    count, width = passages.shape
    encoded = tx.from_utf8(passages.ravel(), np.arange(count + 1) * width, pa.binary())
    encoded = encoded.dictionary_encode()
    inverse = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, np.ascontiguousarray(doc_ids))
    return tx.to_utf8(encoded.dictionary)[0].reshape(-1, width), inverse, min_doc_ids


def _hash_windows(data: np.ndarray, length: int, every: int = 1) -> np.ndarray:
    """Hash each full window of ``length`` bytes (at least 8), with a stride of ``every``."""
    words = tx.uint64_windows(data)
    count = max(len(data) - length + 1, 0)
    hashes = np.uint64(length)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = _mix(hashes ^ words[offset : offset + count : every])
    return hashes


def _mix(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    product ^= product >> 29
    return product


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
