"""Unigram model with additive smoothing, used as a baseline for language models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from roadpulse.llm import texts as tx
from roadpulse.operators.distribution import (
    TASK_BYTES,
    get_shuffle_partitions,
    size_in_bytes,
)
from roadpulse.sources.sinks import materialize

SMOOTHING = 0.5
COMMON_WORDS = 1 << 18

_END_TOKEN = ""
_COMMON_WORD_BYTES = 32
_SLICE_BYTES = 12 << 20
_PARTIAL_SCORE_SCHEMA = (
    "n_words bigint, n_common bigint, log_counts double, rare array<string>"
)


@dataclass(frozen=True)
class UnigramModel:
    """A table with the ``count`` of each training ``word``, plus corpus totals.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Each text also contributes one
    end-of-text token.
    """

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    texts: int

    def commonest(self, max_words: int) -> DataFrame:
        """Return the counts of up to ``max_words`` of the most frequent short words.

        Ties that straddle the limit are excluded. The cutoff comes from a histogram of the counts,
        so no task has to sort the vocabulary.
        """
        short_words = self.counts.filter(octet_length("word") <= _COMMON_WORD_BYTES)
        histogram = short_words.groupBy("count").agg(count("*").alias("words"))
        top_counts = histogram.orderBy(desc("count")).limit(max_words + 1).toArrow()
        excluded_counts = top_counts["count"].to_numpy()[
            top_counts["words"].to_numpy().cumsum() > max_words
        ]
        return short_words.filter(col("count") > int(excluded_counts.max(initial=0)))

    def score(
        self,
        docs: DataFrame,
        passthrough_cols: Sequence[Column | str] = ("doc_id",),
        max_common_words: int = COMMON_WORDS,
    ) -> DataFrame:
        """Return ``passthrough_cols`` plus ``n_tokens``, ``n_known`` and ``base_score`` per row.

        The score is the log10 probability of the whole text; a null or empty text has only the
        end-of-text token. Duplicate rows are preserved and get the same score.

        Args:
            passthrough_cols: column names or expressions, evaluated in the same pass over the texts.
            max_common_words: maximum number of frequent short words to broadcast. The remaining
                words are looked up with a join, which therefore has no hot keys.
        """
        shared = docs.sparkSession.sparkContext.broadcast(
            self.commonest(max_common_words).toArrow()
        )
        kernel = partial(_score_common, shared)
        partial_score = tx.map_stateless(
            "text", kernel, _PARTIAL_SCORE_SCHEMA, _SLICE_BYTES
        )
        scores_df = docs.select(
            struct(*passthrough_cols).alias("carried"), partial_score.alias("part")
        )
        scores_df = scores_df.select(
            "carried", "part.*", monotonically_increasing_id().alias("row")
        )
        with tx.limit_batch_size(docs.sparkSession, _SLICE_BYTES):
            scores_df = materialize(scores_df, "common-word-scores")
        # A shuffle hash join avoids sorting the words, but needs small vocabulary partitions.
        use_hash_join = (
            size_in_bytes(self.counts)
            <= get_shuffle_partitions(docs.sparkSession) * TASK_BYTES // 2
        )
        rare_scores_df = (
            scores_df.select("row", explode("rare").alias("word"))
            .join(
                self.counts.hint("shuffle_hash") if use_hash_join else self.counts,
                "word",
            )
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(1 + col("count") / SMOOTHING)).alias("gain"),
            )
        )
        n_tokens = col("n_words") + 1
        log_counts = (
            col("log_counts") + col("gain") + math.log10(self.texts + SMOOTHING)
        )
        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        return (
            scores_df.join(rare_scores_df, "row", "left")
            .fillna(0, ["n_rare", "gain"])
            .select(
                "carried.*",
                n_tokens.alias("n_tokens"),
                (col("n_common") + col("n_rare") + min(self.texts, 1)).alias("n_known"),
                (log_counts - n_tokens * log_total).alias("base_score"),
            )
        )


def fit_unigram_model(docs: DataFrame) -> UnigramModel:
    """Fit a unigram model on ``text``. The vocabulary stays distributed regardless of its size."""
    counts = (
        docs.select(tx.to_valid_utf8("text").alias("text"))
        .mapInArrow(_count_words, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    with tx.limit_batch_size(docs.sparkSession, _SLICE_BYTES):
        counts = materialize(counts, "word-counts")
    n_end_tokens = F.sum(when(col("word") == _END_TOKEN, col("count")))
    totals = counts.agg(F.sum("count"), count("*"), n_end_tokens).first()
    return UnigramModel(counts, *(total or 0 for total in totals))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in tx.slice_by_size(tx.byte_lengths(batch["text"]), _SLICE_BYTES):
            word_counts = tx.split_words(batch["text"][row_slice]).values.value_counts()
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])
        yield pa.record_batch({"word": [_END_TOKEN], "count": [batch.num_rows]})


def _score_common(shared: Broadcast[pa.Table], texts: pa.Array) -> pa.Array:
    """Score each text using only the broadcast vocabulary and list its out-of-vocabulary words."""
    vocab = shared.value
    words, bounds = tx.split_words(texts)
    counts = np.append(vocab["count"].to_numpy(), 0)
    word_ids = (
        pc.index_in(words, vocab["word"].combine_chunks())
        .fill_null(len(vocab))
        .to_numpy()
    )
    log_counts = np.bincount(
        tx.run_ids_from_bounds(bounds),
        np.log10(counts + SMOOTHING)[word_ids],
        len(texts),
    )
    is_rare = word_ids == len(vocab)
    rare_bounds = tx.bounds_from_sizes(is_rare)[bounds]
    return tx.make_struct(
        n_words=np.diff(bounds),
        n_common=np.diff(bounds - rare_bounds),
        log_counts=log_counts.astype(float),
        rare=tx.lists_of(words.filter(is_rare), rare_bounds),
    )
