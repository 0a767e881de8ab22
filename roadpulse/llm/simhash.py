"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance search.

Distinct fingerprints are packed into tiles of equal popcount. Tile pairs whose popcounts differ by
more than the Hamming radius cannot contain a match and are skipped; the rest are compared bitwise.

To scale with the corpus, fingerprints are first partitioned by several blocking keys, chosen so
that any two within the radius share at least one group (Manku, Jain and Das Sarma, 2007). Blocking
changes which tiles are compared but does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadpulse.llm import texts as tx
from roadpulse.operators.components import connected_components, contract_chunks
from roadpulse.sources.sinks import materialize

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
TILE_ROWS = 1024
GROUP_ROWS = 16_384

_SEED = 42
_BLOCK_SHINGLES = 1 << 18
_STRIP_ROWS = 64
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_CELL_KEY = ["mask", "key", "ones"]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full ``text`` as a signed 64-bit integer.

    The text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words``
    consecutive words (or all words, if there are fewer) is joined with spaces and hashed with
    XXH64, seed 42. A bit is set if it is set in more than half of the hashes. Returns 0 for null
    text or text with no words.
    """
    return tx.map_texts(
        text, lambda: partial(_compute_fingerprints, shingle_words), "bigint"
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    See ``fingerprint`` and ``cluster_fingerprints``. Null and empty texts have fingerprint 0 and
    are clustered like any other. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints, "fingerprints"), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id are treated as one document, as are all rows with a null id.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, radius)
    ids_to_drop = clusters.filter(col("doc_id") != col("component_id")).select("doc_id")
    deduplicated = docs.join(ids_to_drop, "doc_id", "left_anti").select(docs["*"])
    duplicate_ids = clusters.groupBy("doc_id").count().filter(col("count") > 1)
    return (
        deduplicated
        if duplicate_ids.isEmpty()
        else deduplicated.dropDuplicates(["doc_id"])
    )


def cluster_fingerprints(
    df: DataFrame,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. They are
    deduplicated before comparison, but duplicate rows are preserved in the output. A row with a
    null id adds no edges; it gets the component of an identical fingerprint, or null if none exists.

    Args:
        tile_rows: approximate maximum number of fingerprints per tile.
        group_rows: target number of fingerprints per blocking group.
    """
    df = df.select("doc_id", "fingerprint")
    distinct = df.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    distinct = materialize(distinct, "distinct-fingerprints")
    masks = build_blocking_masks(math.ceil(distinct.count() / group_rows), radius)
    edges = (
        _candidate_tile_pairs(distinct, masks, radius, tile_rows)
        .mapInArrow(
            lambda pairs: contract_chunks(_compare_tiles(pairs, radius)),
            "node long, root long",
        )
        .filter(col("node") != col("root"))
        .toDF("node", "other")
    )
    components = connected_components(
        materialize(edges.distinct(), "fingerprint-links")
    )
    clusters = distinct.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return df.join(clusters, "fingerprint", "left").select(*df.columns, "component_id")


def build_blocking_masks(num_groups: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match on at least one.

    Each mask allows at least ``num_groups`` blocking keys. The bits are split into blocks, of which
    at most ``radius`` can differ, so some combination of all but ``radius`` blocks matches exactly.
    Returns a single zero mask if the radius is too large for blocking to help.
    """
    key_bits = max(num_groups - 1, radius + 1).bit_length()
    for key_blocks in range(1, key_bits + 1):
        width, num_blocks = math.ceil(key_bits / key_blocks), key_blocks + radius
        if width * num_blocks <= 63 and math.comb(num_blocks, radius) < 2**key_bits:
            block_masks = [
                ((1 << width) - 1) << (width * block) for block in range(num_blocks)
            ]
            return [sum(subset) for subset in combinations(block_masks, key_blocks)]
    return [0]


def _candidate_tile_pairs(
    distinct: DataFrame, masks: list[int], radius: int, tile_rows: int
) -> DataFrame:
    """Return tile pairs in the same blocking group whose popcounts differ by at most ``radius``."""
    keyed = distinct.withColumn("mask", explode(lit(masks))).withColumns(
        {
            "key": col("fingerprint").bitwiseAND(col("mask")),
            "ones": bit_count("fingerprint"),
        }
    )
    tile_counts = keyed.groupBy(_CELL_KEY).agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    tile_counts = materialize(tile_counts, "fingerprint-cells")
    tiles = (
        keyed.join(tile_counts, _CELL_KEY)
        .groupBy(*_CELL_KEY, pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(collect_list(struct("fingerprint", "node")).alias("members"))
        .withColumn("members", struct("members.fingerprint", "members.node"))
    )
    tiles = materialize(tiles, "fingerprint-tiles")
    probe_tiles = (
        tiles.withColumn("gap", explode(sequence(lit(0), lit(radius))))
        .withColumn("ones", col("ones") + col("gap"))
        .join(tile_counts, _CELL_KEY)
    )
    first_target_tile = when(col("gap") == 0, col("tile")).otherwise(0)
    probes = probe_tiles.select(
        *_CELL_KEY,
        explode(sequence(first_target_tile, col("tiles") - 1)).alias("tile"),
        col("members").alias("visitors"),
    )
    return probes.join(tiles, [*_CELL_KEY, "tile"]).select("visitors", "members")


def _compare_tiles(
    pairs: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        for left_tile, right_tile in zip(batch["visitors"], batch["members"]):
            left, left_nodes = (
                column.values.to_numpy() for column in left_tile.values()
            )
            right, right_nodes = (
                column.values.to_numpy() for column in right_tile.values()
            )
            matches = []
            for start in range(0, len(left), _STRIP_ROWS):
                distances = np.bitwise_count(
                    (left[start : start + _STRIP_ROWS, None] ^ right).view(np.uint64)
                )
                matches.append(np.flatnonzero(distances <= radius) + start * len(right))
            left_idx, right_idx = np.divmod(np.concatenate(matches), len(right))
            src = left_nodes[left_idx]
            dst = right_nodes[right_idx]
            if (is_edge := src != dst).any():
                edges = np.array([src[is_edge], dst[is_edge]], np.int64)
                yield pa.record_batch(list(edges), ["node", "other"])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, bounds = tx.split_words(texts)
    buffer = tx.to_utf8(tx.TokenizedTexts(words, np.array([0, len(words)])).joined())[
        0
    ].tobytes()
    word_starts = tx.bounds_from_sizes(tx.byte_lengths(words) + 1)
    widths = np.minimum(np.diff(bounds), shingle_words)
    num_shingles = np.where(widths, np.diff(bounds) - widths + 1, 0)
    rows = tx.run_ids_from_bounds(tx.bounds_from_sizes(num_shingles))
    first_words = tx.concat_ranges(bounds[:-1], num_shingles)
    bit_counts = np.zeros((len(texts), 8, 8))
    for start in range(0, len(rows), _BLOCK_SHINGLES):
        row, first = (
            values[start : start + _BLOCK_SHINGLES] for values in (rows, first_words)
        )
        ends = word_starts[first + widths[row]] - 1
        slices = map(slice, word_starts[first].tolist(), ends.tolist())
        hashes = map(
            xxhash.xxh64_intdigest, map(buffer.__getitem__, slices), repeat(_SEED)
        )
        hash_bytes = np.fromiter(hashes, "<u8", len(row)).view(np.uint8).reshape(-1, 8)
        for byte_idx, values in enumerate(hash_bytes.T):
            counts = np.bincount(row * 256 + values, minlength=256 * len(texts))
            bit_counts[:, byte_idx] += counts.reshape(-1, 256) @ _BITS_OF_BYTE.astype(
                float
            )
    bits = 2 * bit_counts.reshape(-1, 64) > num_shingles[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())
