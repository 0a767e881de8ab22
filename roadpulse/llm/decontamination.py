"""Benchmark decontamination: detect training documents that contain benchmark items.

Questions and answers are split into sections and indexed with BM25. Every passage of every document
is used as a query to retrieve all sections that score above a threshold. Each candidate item is
then verified by measuring the exact word overlap of its question, its answer and their
concatenation with the text around that passage. Long n-grams are also looked up directly,
regardless of the passage's BM25 score.

Matching ignores case and punctuation. The index terms are word bigrams, since texts in the same
language share most of their unigrams.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    floor,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from roadpulse.llm import texts as tx
from roadpulse.llm.wand import InvertedIndex
from roadpulse.sources.sinks import materialize

SHARD_WORDS = 2_000_000

_TERM_WORDS = 2
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_MAX_SCORE = 1_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_METRIC_COLUMNS = ("score", "question_overlap", "answer_overlap")
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), **dict.fromkeys(_METRIC_COLUMNS, pa.float64())})
)


@dataclass(frozen=True)
class LeakSettings:
    """Retrieval and verification settings for leak detection.

    Attributes:
        section_words: Maximum words per section. Passages are twice this long and use it as their
            stride, so a copied section is always fully contained in one passage.
        min_score: BM25 threshold, as a fraction of a section's score against itself.
        run_words: N-gram size for overlap. A word overlaps if it is part of a shared n-gram.
        min_overlap: Fraction of words that must overlap for a question or answer to match.
        min_words: Minimum total words in the matched parts for an item to count as leaked. A short
            answer therefore counts only alongside its question, and shorter items never count. An
            item also counts as leaked if its concatenated question and answer reach
            ``min_overlap``. That check includes matching words aligned with a shared n-gram, so a
            substitution reduces the overlap by only one word.
        long_run_words: Size of a shared n-gram that counts as a leak on its own. It can be anywhere
            in a plain-text item, but must span the question/answer boundary in a paired item.
    """

    section_words: int = 64
    min_score: float = 0.5
    run_words: int = 5
    min_overlap: float = 0.8
    min_words: int = 8
    k1: float = 1.2
    b: float = 0.75
    long_run_words: int = 13


@dataclass(frozen=True)
class BenchmarkIndex:
    """The items and postings of a benchmark, broadcast in shards of bounded size."""

    shards: list[Broadcast]
    settings: LeakSettings

    def leaks(self, text: Column | str) -> Column:
        """Return an array of the benchmark items leaked into ``text``, sorted by id.

        Each element has ``item_id``, its best ``score``, ``question_overlap`` and
        ``answer_overlap`` (null for a part with no words). Null or empty text yields an empty
        array. Long texts are not truncated.
        """
        factories = [
            partial(_create_searcher, shard, self.settings) for shard in self.shards
        ]
        return_type = from_arrow_type(_LEAKS_ARROW_TYPE).simpleString()
        return sort_array(
            concat(*[tx.map_texts(text, factory, return_type) for factory in factories])
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaks`` for every row, including duplicates and null ids.

        Other columns are ignored. Empty input yields an empty DataFrame.
        """
        return docs.select("doc_id", self.leaks("text").alias("leaks"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Filter out contaminated rows without a shuffle, preserving all columns."""
        return docs.where(size(self.leaks("text")) == 0)


def index_benchmark(
    items: DataFrame,
    settings: LeakSettings = LeakSettings(),
    shard_words: int = SHARD_WORDS,
) -> BenchmarkIndex:
    """Build and broadcast a sharded BM25 index of benchmark items.

    For plain-text items, the first half of the words is treated as the question and the rest as the
    answer. Null texts are treated as empty and rows are deduplicated. An empty benchmark matches
    nothing.

    Args:
        items: Rows with ``item_id`` and either ``question`` and ``answer``, or ``text``.
        shard_words: Approximate maximum words per broadcast shard. Weights are computed over all
            items, so sharding does not affect the results.
    """
    is_paired = {"question", "answer"} <= set(items.columns)
    if is_paired:
        parts = [_tokenize_and_hash("question"), _tokenize_and_hash("answer")]
    else:
        items = items.select("item_id", _tokenize_and_hash("text").alias("words"))
        midpoint = ceil(size("words") / 2).cast("int")
        parts = [
            F.slice("words", 1, midpoint),
            F.slice("words", midpoint + 1, midpoint),
        ]
    items = items.select(col("item_id").cast("bigint"), *parts).distinct()
    keyed_items = items.select("*", monotonically_increasing_id())
    items = materialize(
        keyed_items.toDF("item_id", "question", "answer", "item"), "items"
    )
    total_words = items.agg(F.sum(size("question") + size("answer"))).first()[0] or 1
    postings = materialize(_build_postings(items, settings), "postings")
    num_shards = math.ceil(total_words / shard_words)
    shard_filters = [
        pmod(xxhash64("item"), lit(num_shards)) == shard for shard in range(num_shards)
    ]
    broadcast = items.sparkSession.sparkContext.broadcast
    tables = (
        (items.where(in_shard).toArrow(), postings.where(in_shard).toArrow())
        for in_shard in shard_filters
    )
    return BenchmarkIndex(
        [broadcast((*shard, is_paired)) for shard in tables], settings
    )


def _build_postings(items: DataFrame, settings: LeakSettings) -> DataFrame:
    """Compute BM25 weights per term and section, normalised to the same total for each section."""
    # Parts too short to leak on their own are verified but not indexed, unless none is longer.
    min_part_words = least(
        lit(settings.min_words), greatest(size("question"), size("answer"))
    )
    parts = F.filter(
        array("question", "answer"), lambda part: size(part) >= min_part_words
    )
    items = items.where(size("question") + size("answer") >= settings.min_words)
    bigrams = items.select("item", posexplode(parts).alias("part", "words")).select(
        "item",
        "part",
        size("words").alias("size"),
        posexplode(_index_terms("words")).alias("position", "term"),
    )
    sections_per_part = ceil(col("size") / (settings.section_words - _TERM_WORDS + 1))
    section_index = floor(col("position") * sections_per_part / col("size"))
    section_terms = bigrams.withColumn("section", 2 * section_index + col("part"))
    term_counts = materialize(
        section_terms.groupBy("item", "section", "term").count(), "term-counts"
    )
    total_sections, total_terms = term_counts.agg(
        count_distinct("item", "section"), F.sum("count")
    ).first()

    k1 = settings.k1
    b = settings.b
    section_window = Window.partitionBy("item", "section")
    idf = log1p((total_sections - count("*") + 0.5) / (count("*") + 0.5))
    relative_length = (
        F.sum("count").over(section_window) * total_sections / (total_terms or 1)
    )
    saturated_tf = (
        col("count") * (k1 + 1) / (col("count") + k1 * (1 - b + b * relative_length))
    )
    return (
        term_counts.join(term_counts.groupBy("term").agg(idf.alias("rarity")), "term")
        .withColumn("weight", col("rarity") * saturated_tf)
        .withColumn(
            "impact",
            ceil(_MAX_SCORE * col("weight") / F.sum("weight").over(section_window)),
        )
        .select("term", "item", "section", "impact")
    )


class _ShardSearcher:
    """Task-local searcher for one shard of the benchmark index."""

    def __init__(
        self,
        items: pa.Table,
        postings: pa.Table,
        is_paired: bool,
        settings: LeakSettings,
    ) -> None:
        self.items = items.sort_by("item")
        self.settings = settings
        term, item, section, impact = (
            column.to_numpy() for column in postings.sort_by("item")
        )
        item = np.searchsorted(self.items["item"].to_numpy(), item)
        section_keys, entries = np.unique(item << 32 | section, return_inverse=True)
        self.item_of_entry = section_keys >> 32
        self.index = InvertedIndex(term, entries, impact)
        self.postings = term, section, impact
        self.posting_bounds = np.searchsorted(item, np.arange(len(items) + 1))
        self.runs, self.item_of_run = self._long_runs(is_paired)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, bounds = _hash_words(texts)
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        ngram_hits = self._quoted(words, bounds)
        bm25_hits = {
            (row, item): hit for row, item, *hit in self._retrieve(words, bounds)
        }
        for row, item in bm25_hits.keys() | ngram_hits.keys():
            text = words[bounds[row] : bounds[row + 1]]
            match_starts = ngram_hits.get((row, item), set())
            starts, score = bm25_hits.get((row, item)) or (
                [],
                self._score(text, item, match_starts),
            )
            overlaps = self._verify(
                text, item, np.unique([*starts, *match_starts]), bool(match_starts)
            )
            if overlaps:
                leaks[row].append(
                    (self.items["item_id"][item].as_py(), score, *overlaps)
                )
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _parts(self, item: int) -> list[np.ndarray]:
        return [
            self.items[name][item].values.to_numpy() for name in ("question", "answer")
        ]

    def _long_runs(self, is_paired: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted hashes and item indices of the n-grams that count as leaks on their own."""
        ngram_size = self.settings.long_run_words
        ngrams_by_item = []
        for question, answer in map(self._parts, range(len(self.items))):
            ngrams = _hash_ngrams(np.append(question, answer), ngram_size)
            boundary_ngrams = ngrams[
                max(len(question) - ngram_size + 1, 0) : len(question)
            ]
            ngrams_by_item.append(np.unique(boundary_ngrams if is_paired else ngrams))
        ngrams = np.concatenate([np.zeros(0, np.int64), *ngrams_by_item])
        order = np.argsort(ngrams)
        return (
            ngrams[order],
            tx.run_ids_from_bounds(tx.bounds_from_sizes([*map(len, ngrams_by_item)]))[
                order
            ],
        )

    def _quoted(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (row, item) pair sharing a long n-gram to the offsets of matching passages."""
        if not len(self.runs):
            return {}
        ngram_size = self.settings.long_run_words
        stride = self.settings.section_words
        ngrams = _hash_ngrams(words, ngram_size)
        lower_bounds = np.searchsorted(self.runs[:-1], ngrams)
        positions = np.flatnonzero(self.runs[lower_bounds] == ngrams)
        rows = np.searchsorted(bounds, positions, "right") - 1
        match_counts = (
            np.searchsorted(self.runs, ngrams[positions], "right")
            - lower_bounds[positions]
        )
        match_counts *= positions + ngram_size <= bounds[rows + 1]
        items = self.item_of_run[
            tx.concat_ranges(lower_bounds[positions], match_counts)
        ]
        starts = (positions - bounds[rows]) // stride * stride
        ngram_hits = defaultdict(set)
        for row, item, start in zip(
            rows.repeat(match_counts), items, starts.repeat(match_counts)
        ):
            ngram_hits[row, item].add(start)
        return ngram_hits

    def _score(self, words: np.ndarray, item: int, starts: set[int]) -> float:
        """Return the item's best unthresholded score over these passages and their predecessors."""
        stride = self.settings.section_words
        item_slice = slice(*self.posting_bounds[item : item + 2])
        term, section, impact = (column[item_slice] for column in self.postings)
        best_score = 0
        for start in starts | {max(start - stride, 0) for start in starts}:
            passage_terms = _hash_ngrams(
                words[start : start + 2 * stride + _TERM_WORDS - 1], _TERM_WORDS
            )
            best_score = np.bincount(
                section, impact * np.isin(term, passage_terms)
            ).max(initial=best_score)
        return min(best_score / _MAX_SCORE, 1.0)

    def _retrieve(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield (row, item, passage offsets, best score) for each BM25 candidate."""
        stride = self.settings.section_words
        posting_lists = self.index.lists_of(_hash_ngrams(words, _TERM_WORDS))
        positions = np.flatnonzero(posting_lists >= 0)
        rows = np.searchsorted(bounds, positions, "right") - 1
        in_bounds = positions + _TERM_WORDS <= bounds[rows + 1]
        positions = positions[in_bounds]
        text_starts = bounds[rows[in_bounds]]
        # Passages are identified by their start offset. They overlap, so each term belongs to two.
        passage_starts = positions - (positions - text_starts) % stride
        passages = np.append(
            passage_starts, np.maximum(passage_starts - stride, text_starts)
        )
        threshold = max(math.ceil(self.settings.min_score * _MAX_SCORE), 1)
        passage, entry, score = self.index.search(
            passages, np.tile(posting_lists[positions], 2), threshold
        ).T

        rows = np.searchsorted(bounds, passage, "right") - 1
        items = self.item_of_entry[entry]
        pair_keys = rows * len(self.items) + items
        order = np.lexsort((passage, pair_keys))
        for hits in np.split(order, tx.run_starts(pair_keys[order]))[1:]:
            row = rows[hits[0]]
            best_score = min(score[hits].max() / _MAX_SCORE, 1.0)
            yield row, items[hits[0]], passage[hits] - bounds[row], best_score

    def _verify(
        self, words: np.ndarray, item: int, starts: np.ndarray, has_long_match: bool
    ) -> list[float | None]:
        """Return the question and answer overlaps around the passages, or ``[]`` if not a leak."""
        settings = self.settings
        min_overlap = self.settings.min_overlap
        parts = self._parts(item)
        margin = sum(map(len, parts))
        window_size = 2 * (settings.section_words + margin)
        clusters = np.split(
            starts - margin, np.flatnonzero(np.diff(starts) > window_size) + 1
        )
        contexts = [
            words[max(cluster[0], 0) : cluster[-1] + window_size]
            for cluster in clusters
        ]
        overlaps = [
            _overlap_ratio(part, contexts, settings.run_words) for part in parts
        ]
        matched_lengths = [
            len(p) for p, ratio in zip(parts, overlaps) if (ratio or 0) >= min_overlap
        ]
        if has_long_match or sum(matched_lengths) >= settings.min_words:
            return overlaps
        combined_overlap = _aligned_overlap(
            np.concatenate(parts), contexts, settings.run_words
        )
        return overlaps if combined_overlap >= min_overlap else []


def _create_searcher(shard: Broadcast, settings: LeakSettings) -> _ShardSearcher:
    return _ShardSearcher(*shard.value, settings)


def _overlap_ratio(
    part: np.ndarray, texts: list[np.ndarray], ngram_size: int
) -> float | None:
    return (
        float(np.mean(_coverage_mask(part, texts, ngram_size))) if len(part) else None
    )


def _coverage_mask(
    part: np.ndarray, texts: list[np.ndarray], ngram_size: int
) -> np.ndarray:
    """Return a mask of the words in ``part`` covered by an n-gram shared with any of ``texts``."""
    n = min(ngram_size, len(part))
    is_shared = np.isin(
        _hash_ngrams(part, n), np.concatenate([_hash_ngrams(t, n) for t in texts])
    )
    return np.convolve(is_shared, np.ones(n)) > 0


def _aligned_overlap(
    item_words: np.ndarray, texts: list[np.ndarray], ngram_size: int
) -> float:
    """Return the fraction of words in shared n-grams or matched by the best n-gram alignment."""
    n = min(ngram_size, len(item_words))
    is_covered = _coverage_mask(item_words, texts, ngram_size)
    item_ngrams = _hash_ngrams(item_words, n)
    best_overlap = 0.0
    order = np.argsort(item_ngrams)
    for text in texts:
        text_ngrams, padded = _hash_ngrams(text, n), np.pad(text, len(item_words))
        lo, hi = (
            np.searchsorted(item_ngrams, text_ngrams, side, order)
            for side in ("left", "right")
        )
        shifts = (
            tx.run_ids_from_bounds(tx.bounds_from_sizes(hi - lo))
            - order[tx.concat_ranges(lo, hi - lo)]
        )
        for start in np.unique(shifts) + len(item_words):
            best_overlap = max(
                best_overlap,
                np.mean(
                    is_covered | (padded[start : start + len(item_words)] == item_words)
                ),
            )
    return best_overlap


def _tokenize_and_hash(text_col: str) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        return tx.lists_of(*_hash_words(texts))

    return tx.map_texts(text_col, lambda: hash_batch, "array<bigint>")


def _index_terms(words_col: str) -> Column:
    """Return the index terms (bigram hashes) for an array column of word hashes."""

    def kernel(word_lists: pa.Array) -> pa.Array:
        terms = [_hash_ngrams(row.values.to_numpy(), _TERM_WORDS) for row in word_lists]
        return pa.array(terms, pa.list_(pa.int64()))

    return arrow_udf(kernel, "array<bigint>")(words_col)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text bounds. Scripts without spaces are tokenized by character."""
    spaced_texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    words, bounds = tx.plain_words(spaced_texts, digits=True)
    dict_encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, dict_encoded.dictionary.to_pylist()), np.uint64
    )
    return hashes.view(np.int64)[dict_encoded.indices.to_numpy()], bounds


def _hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive word hashes."""
    hashes = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes = hashes * _HASH_MULTIPLIER + words[offset : offset + len(hashes)].view(
            np.uint64
        )
    return hashes.view(np.int64)
