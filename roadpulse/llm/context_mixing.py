"""A bit-level language model with online mixing of hashed contexts (based on Mahoney, 2005).

Each bit is predicted from several contexts: the last few bytes, and the current word prefix. The
counts behind these predictors come from all training texts. During scoring, predictions are mixed
in the logistic domain using gate-selected weights, and an adaptive probability map (APM) refines
the result. The weights and APM are updated online from prediction errors. Both are reset for every
text, so scores do not depend on how the rows are partitioned.

Each context has its own counts, in a table that grows with the corpus. Frequent entries are
broadcast, and each block of texts fetches the remaining entries it needs through a join.

Texts are normalized by lowercasing A-Z, trimming and collapsing whitespace, and adding an end marker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from roadpulse.llm import context_counts as cc
from roadpulse.llm import texts as tx
from roadpulse.operators.distribution import get_shuffle_partitions
from roadpulse.sources.sinks import materialize

_HISTORY_BYTES = 8
# Neither marker can occur in valid UTF-8.
_BEFORE_TEXT = b"\xfe" * _HISTORY_BYTES
_END_OF_TEXT = b"\xff"
_WORD_BREAK_TABLE = bytes(
    not (chr(b).isalnum() if b < 0x80 else b < 0xFE) for b in range(256)
)
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()

_HASH_CHUNK_SIZE = 1 << 16
_LOOKUP_CHUNK_SIZE = 1 << 19
_COUNT_CHUNK_SIZE = 1 << 23
# Each shard is one row, and multi-MB rows inflate executor memory usage.
_MIN_SHARDS = 256
_BLOCK_SCHEMA = "stream binary, bounds array<bigint>, rare array<struct<shard: bigint, keys: binary>>"
_SCORES_SCHEMA = "block bigint, place bigint, score double, bits_per_byte double"

_LANES = 256
_SORT_BUFFER_BYTES = 12 << 20
_NUM_GATES = 8
# Gate bits set when both the longest context and the word were seen in training.
_SEEN = 3
_MAX_LOGIT = 12
# The APM is piecewise linear, with knots at these logits and their negatives.
_KNOTS = (1, 3)

_KeyCounts = tuple[np.ndarray, np.ndarray]
"""Keys in any order, and their counts."""


@dataclass(frozen=True)
class MixingSettings:
    """Hyperparameters of the context-mixing model.

    Attributes:
        orders: context lengths in bytes (1 to 8, ascending), in addition to the word context.
        table_bits: frequent entries are broadcast in a hash table of ``2 ** table_bits`` (10 to 24)
            times 64 bytes. Controls how many entries need the join; does not affect scores.
        step_bytes: number of bytes of a text between updates to the weights and APM.
    """

    orders: tuple[int, ...] = (1, 3, 5)
    table_bits: int = 20
    step_bytes: int = 96
    mixer_rate: float = 0.004
    refiner_rate: float = 0.002

    def __post_init__(self) -> None:
        if not (
            10 <= self.table_bits <= 24
            and 1 <= min(self.orders) <= max(self.orders) <= 8
        ):
            raise ValueError(f"orders or table_bits out of range in {self}")


@dataclass(frozen=True)
class MixingModel:
    """A fitted model: ``counts`` for all contexts and ``logits`` for entries above a count threshold."""

    counts: cc.ContextCounts
    logits: Broadcast[cc.LogitTable]
    settings: MixingSettings

    def score(
        self, docs: DataFrame, carried: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``carried`` columns with ``score`` (log10 probability) and ``bits_per_byte``.

        Each ``text`` is scored in full. The end marker counts as a byte, and is the only byte of a
        null or empty text. All rows are returned in input order, including duplicates and rows
        with null IDs. Empty input produces empty output.
        """
        input_df = docs.select(
            struct(*carried).alias("carried"), tx.to_valid_utf8("text").alias("text")
        )
        carried_field = input_df.select(array("carried").alias("carried")).schema[
            "carried"
        ]
        build_blocks = partial(
            _build_blocks, self.logits, self.settings, self.counts.shards
        )
        blocks = input_df.mapInArrow(
            build_blocks, StructType.fromDDL(_BLOCK_SCHEMA).add(carried_field)
        )
        blocks = blocks.withColumn("block", monotonically_increasing_id())
        with tx.limit_batch_size(docs.sparkSession, _SORT_BUFFER_BYTES):
            blocks = materialize(blocks, "blocks")
        lookup_results = self.counts.look_up(blocks.select("block", inline("rare")))
        cogrouped = (
            blocks.drop("rare")
            .groupBy("block")
            .cogroup(lookup_results.groupBy("block"))
        )
        common, settings = self.logits, self.settings
        scores = cogrouped.applyInArrow(
            lambda block, rare: _score_block(common, settings, block, rare),
            StructType.fromDDL(_SCORES_SCHEMA).add(input_df.schema["carried"]),
        )
        ordered = materialize(scores, "mixing-scores").orderBy("block", "place")
        return ordered.select("carried.*", "score", "bits_per_byte")


def fit_mixing_model(
    docs: DataFrame, settings: MixingSettings = MixingSettings()
) -> MixingModel:
    """Fit the model by counting the bytes that follow each context in every ``text``.

    Each task computes partial counts, which are merged into shards, at least one per input
    partition. Empty input yields a model that assigns probability 0.5 to every bit.
    """
    spark = docs.sparkSession
    texts = docs.select(tx.to_valid_utf8("text").alias("text"))
    shards = max(
        _MIN_SHARDS, get_shuffle_partitions(spark), texts.rdd.getNumPartitions()
    )
    partial_counts = texts.mapInArrow(
        partial(_count_contexts, settings, shards), cc.COUNTS_SCHEMA
    )
    with tx.limit_batch_size(spark, _COUNT_CHUNK_SIZE):
        counts = cc.merge_partial_counts(partial_counts, shards)
    common = counts.commonest(rows=4 << settings.table_bits)
    return MixingModel(counts, spark.sparkContext.broadcast(common), settings)


def measure_texts(
    logits: cc.LogitTable, settings: MixingSettings, texts: pa.Array
) -> pa.Array:
    """Compute ``score`` and ``bits_per_byte`` for in-memory texts, given the logits of their keys."""
    return _score_texts(
        logits,
        settings,
        *_build_byte_stream(texts, padding=_HISTORY_BYTES + settings.step_bytes),
    )


def _score_texts(
    logits: cc.LogitTable,
    settings: MixingSettings,
    stream: np.ndarray,
    bounds: np.ndarray,
) -> pa.Array:
    """Score texts in vectorized lanes, longest first, reusing each finished lane for the next text."""
    sizes = np.diff(bounds) - _HISTORY_BYTES
    step = settings.step_bytes
    nats = np.zeros(len(sizes))
    active, pending = np.split(np.argsort(-sizes), [_LANES])
    mixers = Mixers(logits, settings, len(active))
    offsets = np.zeros_like(active)
    while len(active):
        remaining = sizes[active] - offsets
        # When few texts remain, batch the key lookups for several steps.
        lookahead = step * min(_LANES // len(active), -(-remaining.min() // step))
        windows = sliding_window_view(stream, _HISTORY_BYTES + lookahead)[
            bounds[active] + offsets
        ]
        nats[active] += mixers.read(windows, remaining)
        offsets += lookahead
        (finished,) = (offsets >= sizes[active]).nonzero()
        reused = finished[: len(pending)]
        idle = finished[len(pending) :]
        if len(reused):
            active[reused], offsets[reused], pending = (
                pending[: len(reused)],
                0,
                pending[len(reused) :],
            )
            mixers.restart(reused)
        if len(idle):
            active = np.delete(active, idle)
            offsets = np.delete(offsets, idle)
            mixers.drop(idle)
    return tx.make_struct(
        score=-nats / np.log(10), bits_per_byte=nats / np.log(2) / sizes
    )


class Mixers:
    """Online mixer state for a batch of texts, with one lane per text.

    The gate encodes whether the longest context and the word were seen in training, and whether a
    word is starting. Each gate value has its own weights per predictor and bit position.
    """

    def __init__(
        self, logits: cc.LogitTable, settings: MixingSettings, num_lanes: int
    ) -> None:
        self.logits, self.settings = logits, settings
        initial_weights = np.tile(
            np.float32([*settings.orders, max(settings.orders)])[:, None], _NUM_GATES
        )
        initial_weights[-2:] *= np.arange(_NUM_GATES) >> np.arange(2)[:, None] & 1
        initial_weights /= np.maximum(initial_weights.sum(axis=0), 1) * cc.LOGIT_STEPS
        self.trust = initial_weights[:, None, :, None]
        # Axes: (predictor, lane, gate, bit). Predictor comes first to keep its inputs contiguous.
        self.weights = np.tile(self.trust, (1, num_lanes, 1, 8))
        self.rate = np.float32(settings.mixer_rate / cc.LOGIT_STEPS**2)
        self.bends = np.zeros((num_lanes, 1, len(_KNOTS)), np.float32)
        self.of_pair = _build_bigram_logits(logits) if settings.orders[0] == 1 else None
        # Preallocate the buffers: allocating them on every step would cost as much as filling them.
        num_buffers = len(initial_weights) + 1 + len(_KNOTS)
        self.buffers = np.empty(
            (num_buffers, num_lanes * settings.step_bytes, 8), np.float32
        )

    def restart(self, lanes: np.ndarray) -> None:
        """Reset the weights and APM of the given ``lanes``."""
        self.weights[:, lanes], self.bends[lanes] = self.trust, 0

    def drop(self, lanes: np.ndarray) -> None:
        """Remove the given ``lanes``, shifting later lanes to fill the gaps."""
        active_lanes = np.delete(np.arange(len(self.bends)), lanes)
        self.weights, self.bends = (
            self.weights.take(active_lanes, axis=1),
            self.bends[active_lanes],
        )

    def read(self, windows: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Predict the next bytes of the first lanes, update their state, and return the loss in nats.

        Logits are signed towards the observed bit. Every stage is an odd function of the logits,
        so the probabilities of the two bit values sum to exactly 1.

        Args:
            windows: per lane, eight bytes of history followed by the bytes to predict.
            remaining: per lane, how many of the bytes to predict belong to the text.
        """
        packed, gates = self._predict(windows, remaining)
        size = gates.shape[1]
        step = self.settings.step_bytes
        chunks = (slice(start, start + step) for start in range(0, size, step))
        nats = sum(self._mix(packed[..., chunk], gates[:, chunk]) for chunk in chunks)
        padding_bits = 8 * np.maximum(size - remaining, 0)
        return nats - padding_bits * np.log(2)

    def _mix(self, packed: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Mix the predictions for one step, update the weights and APM, and return the log loss."""
        num_lanes, step = gates.shape
        buffers = self.buffers[:, : num_lanes * step].reshape(-1, num_lanes, step, 8)
        inputs = buffers[: len(packed)]
        mixed = buffers[len(packed)]
        scratch = buffers[-len(_KNOTS) :]
        rows = np.arange(num_lanes)[:, None] * _NUM_GATES + gates
        for predictor, (logits, weights) in enumerate(zip(inputs, self.weights)):
            logits[:] = packed[predictor].view(np.int8).reshape(logits.shape)
            term = weights.reshape(-1, 8).take(
                rows, 0, scratch[0] if predictor else mixed, mode="clip"
            )
            term *= logits
            if predictor:
                mixed += term
        inv_prob, error = self._refine(
            mixed.reshape(num_lanes, -1), scratch.reshape(-1, num_lanes, 8 * step)
        )
        inputs *= error.reshape(mixed.shape)
        self._learn(inputs, gates)

        # Take one logarithm per eight bits; their product needs float64 to avoid overflow.
        return np.log(inv_prob.reshape(num_lanes, 8, -1).prod(axis=1, dtype=float)).sum(
            axis=1
        )

    def _predict(
        self, windows: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return packed logits by predictor, lane and byte (0 past the text's end), and the gates."""
        use_bigrams = int(self.of_pair is not None)
        keys, gates = _keys(windows, self.settings, skipped=use_bigrams)
        packed = np.empty((len(self.weights), *gates.shape), np.uint64)
        packed[use_bigrams:] = self.logits.find(keys.ravel())[0].reshape(keys.shape)
        if use_bigrams:
            bigrams = np.ndarray(
                gates.shape, "<u2", windows, _HISTORY_BYTES - 1, (windows.shape[1], 1)
            )
            self.of_pair.take(bigrams, out=packed[0], mode="clip")
        (ending_lanes,) = (remaining < gates.shape[1]).nonzero()
        packed[:, ending_lanes] *= (
            np.arange(gates.shape[1]) < remaining[ending_lanes, None]
        )
        for predictor in (-1, -2):
            gates = (
                gates + gates + (packed[predictor].astype(np.uint8) != 0).view(np.uint8)
            )
        return packed, gates

    def _refine(
        self, mixed: np.ndarray, ramps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply and update the APM. Return 1 / p and 1 - p for each bit with probability p.

        ``mixed`` is overwritten. ``ramps`` is scratch space for one array of that shape per knot.
        """
        coefficients = self.bends[: len(mixed)]
        knots = np.float32(_KNOTS)
        mixed.clip(-_MAX_LOGIT, _MAX_LOGIT, out=mixed)
        for knot, ramp in zip(knots, ramps):
            mixed.clip(-knot, knot, out=ramp)
        mixed += (coefficients @ ramps.swapaxes(0, 1))[:, 0]
        error = np.exp(np.negative(mixed, out=mixed), out=mixed)
        inv_prob = error + 1
        error /= inv_prob
        coefficients[:, 0] += (
            self.settings.refiner_rate / knots**2 * np.vecdot(ramps, error).T
        )
        return inv_prob, error

    def _learn(self, gradients: np.ndarray, gates: np.ndarray) -> None:
        """Apply ``gradients`` (by predictor, lane, byte and bit) to the weights of each byte's gate.

        Most bytes follow contexts seen in training, so other gates are summed only where they occur.
        """
        all_gates = np.arange(_NUM_GATES, dtype=np.uint8)
        seen_gates = slice(_SEEN, None, _SEEN + 1)
        unseen_gates = all_gates[all_gates & _SEEN != _SEEN]
        one_hot = (gates[:, None] == all_gates[seen_gates, None]).astype(np.float32)
        self.weights[:, : len(gates), seen_gates] += self.rate * (one_hot @ gradients)
        lanes = np.flatnonzero((gates & _SEEN != _SEEN).any(axis=1))
        if len(lanes):
            one_hot = (gates[lanes, None] == unseen_gates[:, None]).astype(np.float32)
            self.weights[:, lanes[:, None], unseen_gates] += self.rate * (
                one_hot @ gradients[:, lanes]
            )


def _build_bigram_logits(logits: cc.LogitTable) -> np.ndarray:
    """Build the logit table for an order-1 first predictor, indexed by little-endian byte pair."""
    bigrams = np.arange(1 << 16, dtype=np.uint64)
    return logits.find(_hash_contexts(bigrams & 255, 0, bigrams >> 8))[0].copy()


def _build_byte_stream(
    texts: pa.Array, padding: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize and concatenate texts, append ``padding`` zeros, and return the bytes and offsets."""
    chunks, sizes = [], []
    for rows in tx.slice_by_size(tx.byte_lengths(texts)):
        trimmed = pc.ascii_trim_whitespace(
            texts[rows].cast("string").fill_null("")
        ).cast("binary")
        delimited = pc.binary_join_element_wise(
            _BEFORE_TEXT, trimmed, _END_OF_TEXT, b""
        )
        data = np.frombuffer(
            tx.to_utf8(delimited)[0].tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        # Collapse consecutive spaces into one.
        keep_mask = data != ord(" ")
        keep_mask[1:] |= keep_mask[:-1]
        chunks.append(data[keep_mask])
        sizes.append(np.diff(np.flatnonzero(chunks[-1] == _END_OF_TEXT[0]), prepend=-1))
    return np.concatenate([*chunks, np.zeros(padding, np.uint8)]), tx.bounds_from_sizes(
        np.hstack(sizes)
    )


def _extract_contexts(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the eight-byte history, its word mask and the next byte for each lane and position.

    The most recent byte is the least significant, so a bitmask selects a context. The word mask
    ends at the most recent word break.
    """
    num_lanes, width = windows.shape

    def pack_history(data: bytes | np.ndarray) -> np.ndarray:
        history = np.ndarray(
            (num_lanes, width - _HISTORY_BYTES), ">u8", data, strides=(width, 1)
        )
        return history.astype(np.uint64)

    breaks = pack_history(windows.tobytes().translate(_WORD_BREAK_TABLE))
    return (
        pack_history(windows),
        (breaks - 1) & ~breaks,
        windows[:, _HISTORY_BYTES:].astype(np.uint64),
    )


def _word_mask(history: np.ndarray) -> np.ndarray:
    """Return a bitmask selecting the bytes since the last word break in each ``history``."""
    breaks = np.frombuffer(history.tobytes().translate(_WORD_BREAK_TABLE), np.uint64)
    return (breaks - 1) & ~breaks


def _keys(
    windows: np.ndarray, settings: MixingSettings, skipped: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys by context (omitting the first ``skipped``), lane and byte, and word-start flags."""
    history, word_mask, next_bytes = _extract_contexts(windows)
    masks = [*(256**order - 1 for order in settings.orders[skipped:]), word_mask]
    contexts = np.empty((len(masks), *history.shape), np.uint64)
    for predictor, (context, mask) in enumerate(zip(contexts, masks), skipped):
        _hash_contexts(
            np.bitwise_and(history, mask, out=context), predictor, next_bytes
        )
    return contexts, (word_mask == 0).view(np.uint8)


def _widest_context_keys(window: np.ndarray, settings: MixingSettings) -> np.ndarray:
    """Return the key of each byte's widest context: either the highest order or the word."""
    history, word_mask, next_bytes = map(np.ravel, _extract_contexts(window[None]))
    order_mask = 256 ** max(settings.orders) - 1
    predictor = int(np.argmax(settings.orders))
    history &= word_mask | order_mask
    # Adding this offset produces the word predictor's hash instead.
    word_offset = np.uint64(
        (len(settings.orders) - predictor) * int(cc.HASH_MULTIPLIER) % 2**64
    )
    history += (word_mask >= order_mask) * word_offset
    return _hash_contexts(history, predictor, next_bytes)


def _hash_contexts(
    contexts: np.ndarray, predictor: int, next_bytes: np.ndarray
) -> np.ndarray:
    """Hash ``contexts`` into keys for the given ``predictor`` index, in place."""
    contexts += (predictor + 1) * int(cc.HASH_MULTIPLIER) % 2**64
    contexts *= cc.HASH_MULTIPLIER
    contexts &= 2**64 - 256
    contexts |= next_bytes
    return contexts


def _iter_windows(stream: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield ``stream`` in chunks of up to ``size`` bytes, each prefixed with its history."""
    for start in range(0, len(stream) - _HISTORY_BYTES, size):
        yield stream[start : start + _HISTORY_BYTES + size]


def _count_stream_keys(
    stream: np.ndarray, settings: MixingSettings
) -> Iterator[_KeyCounts]:
    """Count the keys in ``stream``, excluding start-of-text markers, which are never predicted."""
    for window in _iter_windows(stream, _COUNT_CHUNK_SIZE):
        for keys, counts in _count_window_keys(window, settings):
            is_predicted = keys.astype(np.uint8) != _BEFORE_TEXT[0]
            yield keys[is_predicted], counts[is_predicted]


def _count_window_keys(
    window: np.ndarray, settings: MixingSettings
) -> Iterator[_KeyCounts]:
    """Count short contexts before hashing and long contexts after hashing.

    Up to seven context bytes and the next byte fit in a uint64, with the most recent byte most
    significant. Sorting these n-grams for the longest such context also sorts the shorter ones, and
    gives the counts of words that start within it.
    """
    short_orders = list(
        takewhile(lambda order: order < _HISTORY_BYTES, settings.orders)
    )
    chunks = _iter_windows(window, _HASH_CHUNK_SIZE)
    yield _tally(
        np.concatenate(
            [
                keys
                for c in chunks
                for keys in _long_context_keys(c, settings, short_orders)
            ]
        )
    )
    ngrams = tx.uint64_windows(window)[1:]
    counts = None
    for predictor, order in sorted(enumerate(short_orders), key=lambda pair: -pair[1]):
        ngrams = ngrams & (2**64 - 256 ** (7 - order))
        is_longest = counts is None
        ngrams, counts = (
            _tally(ngrams) if is_longest else cc.sum_adjacent_by_key(ngrams, counts)
        )
        history = ngrams.byteswap() >> 8
        next_bytes = ngrams >> 56
        if is_longest:
            word_mask = _word_mask(history)
            short_words = np.flatnonzero(word_mask < 256**order - 1)
            keys = _hash_contexts(
                (history & word_mask)[short_words],
                len(settings.orders),
                next_bytes[short_words],
            )
            yield cc.sum_adjacent_by_key(keys, counts[short_words])
        yield _hash_contexts(history, predictor, next_bytes), counts


def _long_context_keys(
    window: np.ndarray, settings: MixingSettings, short_orders: list
) -> Iterator[np.ndarray]:
    """Yield keys for the orders and word contexts not covered by ``short_orders``."""
    history, word_mask, next_bytes = map(np.ravel, _extract_contexts(window[None]))
    for predictor, order in enumerate(
        settings.orders[len(short_orders) :], len(short_orders)
    ):
        yield _hash_contexts(history & 256**order - 1, predictor, next_bytes)
    long_words = np.flatnonzero(word_mask >= 256 ** max(short_orders, default=0) - 1)
    yield _hash_contexts(
        (history & word_mask)[long_words], len(settings.orders), next_bytes[long_words]
    )


def _find_rare_keys(
    common: cc.LogitTable, stream: np.ndarray, settings: MixingSettings
) -> np.ndarray:
    """Return the distinct keys in ``stream`` that are missing from ``common``, in ascending order.

    A byte's widest context has the lowest count, so if that key is common, all of its keys are.
    """
    rare = [np.zeros(0, np.uint64)]
    for window in _iter_windows(stream, _LOOKUP_CHUNK_SIZE):
        chunks = _iter_windows(window, _HASH_CHUNK_SIZE)
        is_missing = np.concatenate(
            [common.lacks(_widest_context_keys(chunk, settings)) for chunk in chunks]
        )
        (positions,) = (
            is_missing & (window[_HISTORY_BYTES:] != _BEFORE_TEXT[0])
        ).nonzero()
        if len(positions):
            keys, _ = _keys(
                sliding_window_view(window, _HISTORY_BYTES + 1)[positions], settings
            )
            rare.append(common.find(keys.ravel())[1])
    return _tally(np.concatenate(rare))[0]


def _tally(values: np.ndarray) -> cc.KeyCounts:
    """Return the distinct values and their counts. Sorts ``values`` in place to avoid a copy."""
    values.sort()
    starts = tx.run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def _count_contexts(
    settings: MixingSettings, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_counts = (
        cc.sum_by_key(keys, counts)
        for batch in batches
        for rows in tx.slice_by_size(tx.byte_lengths(batch["text"]), _COUNT_CHUNK_SIZE)
        for keys, counts in _count_stream_keys(
            _build_byte_stream(batch["text"][rows])[0], settings
        )
    )
    yield from cc.compute_partial_counts(key_counts, shards)
    tx.release_memory()


def _build_blocks(
    common: Broadcast[cc.LogitTable],
    settings: MixingSettings,
    shards: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each block of texts into one row, along with its keys that are missing from ``common``."""
    for batch in batches:
        for rows in tx.slice_by_size(
            tx.byte_lengths(batch["text"]), _SORT_BUFFER_BYTES
        ):
            stream, bounds = _build_byte_stream(
                batch["text"][rows], padding=_HISTORY_BYTES + settings.step_bytes
            )
            rare = _find_rare_keys(common.value, stream[: bounds[-1]], settings)
            list_columns = {
                "bounds": bounds,
                "rare": cc.pack_by_shard(shards, rare).to_struct_array(),
                "carried": batch["carried"][rows],
            }
            yield pa.record_batch(
                {"stream": [pa.compress(stream, "zstd", asbytes=True)]}
                | {
                    name: tx.lists_of(values, np.array([0, len(values)]))
                    for name, values in list_columns.items()
                }
            )
    tx.release_memory()


def _score_block(
    common: Broadcast[cc.LogitTable],
    settings: MixingSettings,
    block: pa.Table,
    rare: pa.Table,
) -> pa.Table:
    bounds = block["bounds"][0].values.to_numpy()
    carried = block["carried"][0].values
    size = int(bounds[-1]) + _HISTORY_BYTES + settings.step_bytes
    stream = np.frombuffer(
        pa.decompress(block["stream"][0].as_buffer(), size, "zstd"), np.uint8
    )
    scores = _score_texts(
        cc.merge_lookup_results(common.value, rare), settings, stream, bounds
    )
    tx.release_memory()
    positions = np.arange(len(carried))
    return pa.table(
        [
            np.full_like(positions, block["block"][0].as_py()),
            positions,
            *scores.flatten(),
            carried,
        ],
        ["block", "place", "score", "bits_per_byte", "carried"],
    )
