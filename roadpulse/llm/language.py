"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadpulse.llm import texts as tx

UNDETERMINED = "und"
MODEL_LIMIT_BYTES = 256 << 20
_BLOCK_CHARACTERS = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHashing:
    """Feature hashing of character n-grams of size 1 to ``longest`` into ``2 ** bits`` buckets.

    N-grams are extracted from the text's lowercased letters, with one space around each word.
    """

    longest: int = 4
    bits: int = 18

    def sparse_counts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the sparse text-by-bucket counts in (row, bucket, count) blocks, sorted by row."""
        words = tx.plain_words(texts, digits=False).joined()
        padded = pc.binary_join_element_wise(" ", words, " ", "")
        encoded = tx.to_utf8(padded)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(encoded, "<u4")
        key_type = np.promote_types(
            np.uint32, np.min_scalar_type(len(texts) << self.bits)
        )
        rows = tx.run_ids_from_bounds(
            tx.bounds_from_sizes(pc.utf8_length(padded).to_numpy()), key_type
        )
        for start in range(0, len(code_points), _BLOCK_CHARACTERS):
            block = slice(start, start + _BLOCK_CHARACTERS + self.longest - 1)
            keys, counts = tx.tally(
                self._keys(code_points[block], rows[block] << self.bits)
            )
            yield keys >> self.bits, keys & ((1 << self.bits) - 1), counts

    def _keys(self, code_points: np.ndarray, row_prefixes: np.ndarray) -> np.ndarray:
        keys = []
        hashes = np.ones(len(code_points), np.uint32)
        for offset in range(min(self.longest, len(code_points))):
            size = min(len(code_points) - offset, _BLOCK_CHARACTERS)
            hashes = (hashes[:size] ^ hashes[:size] >> 15) + code_points[
                offset : offset + size
            ]
            hashes *= _HASH_MULTIPLIER
            is_same_row = row_prefixes[:size] == row_prefixes[offset : offset + size]
            keys.append((row_prefixes[:size] | hashes >> (32 - self.bits))[is_same_row])
        return np.concatenate(keys)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with log priors and a language-by-bucket log-probability matrix."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hashing: NgramHashing

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the predicted language ``lang_pred`` and its posterior ``score``.

        Uses only ``text``, without truncation. Predicts ``und`` with score 0 if the text is null or
        has no letters, or if the model is empty. Ties go to the language that sorts first.
        Duplicate rows and null ids are preserved. Empty input yields an empty DataFrame.
        """
        broadcast_matrix = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        classify = partial(_classify, self.languages, self.log_priors, self.hashing)
        prediction: Column = tx.map_texts(
            "text",
            lambda: partial(classify, broadcast_matrix.value),
            "lang_pred string, score double",
        )
        return docs.select("doc_id", prediction.alias("best")).select(
            "doc_id", "best.*"
        )


def fit_language_model(
    docs: DataFrame, hashing: NgramHashing = NgramHashing(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on all rows with non-null ``text`` and ``lang``, including duplicates.

    Counts are pre-aggregated within each task, so a dominant language does not skew the shuffle.
    Model size depends only on the number of languages and is checked against ``MODEL_LIMIT_BYTES``.
    """
    labelled_docs = docs.select(
        tx.to_valid_utf8("text").alias("text"), col("lang").cast("string")
    )
    max_languages = MODEL_LIMIT_BYTES // (8 << hashing.bits)
    doc_counts = sorted(
        labelled_docs.dropna(subset="lang")
        .groupBy("lang")
        .count()
        .take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages do not fit in a model; use fewer bits"
        )
    languages = [language for language, _ in doc_counts]
    cell_counts = (
        labelled_docs.dropna()
        .mapInArrow(
            partial(_count_ngrams, languages, hashing), "cell bigint, count bigint"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << hashing.bits))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    # Skip unobserved buckets: they carry no signal, and smoothing would favour the rarest language.
    is_observed = counts.any(axis=0)
    smoothed = counts[:, is_observed] + smoothing
    log_probs = np.zeros(counts.shape, np.float32)
    log_probs[:, is_observed] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    fitted_indices = np.flatnonzero(counts.any(axis=1))
    log_priors = np.log([float(doc_counts[index]["count"]) for index in fitted_indices])
    return LanguageModel(
        [languages[i] for i in fitted_indices],
        log_priors,
        log_probs[fitted_indices],
        hashing,
    )


def _count_ngrams(
    languages: list[str], hashing: NgramHashing, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(languages) << hashing.bits, np.int64)
    for batch in batches:
        for row_slice in tx.slice_by_size(tx.byte_lengths(batch["text"])):
            chunk = batch[row_slice]
            language_indices = pc.index_in(
                chunk["lang"], pa.array(languages, chunk["lang"].type)
            )
            language_offsets = (
                language_indices.to_numpy().astype(np.int64) << hashing.bits
            )
            for row, bucket, count in hashing.sparse_counts(chunk["text"]):
                np.add.at(totals, language_offsets[row] + bucket, count)
    nonzero_cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": nonzero_cells, "count": totals[nonzero_cells]})


def _classify(
    languages: list[str],
    log_priors: np.ndarray,
    hashing: NgramHashing,
    matrix: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    predictions = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages:
        log_joint = np.tile(log_priors[:, None], len(texts))
        for row, bucket, count in hashing.sparse_counts(texts):
            row_starts = tx.run_starts(row)
            log_joint[:, row[row_starts]] += np.add.reduceat(
                matrix.take(bucket, 1) * count, row_starts, 1
            )
        rows_with_letters = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        predictions[rows_with_letters] = log_joint.argmax(axis=0)[rows_with_letters]
        scores[rows_with_letters] = (
            1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)[rows_with_letters]
        )
    return tx.make_struct(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(predictions), score=scores
    )
