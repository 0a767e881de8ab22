"""Document quality classification using gradient-boosted trees over text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from roadpulse.llm import texts as tx
from roadpulse.llm.boosting import BoostingSettings, Forest, fit_forest

ACCEPT_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 100_000

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "separators": b"|/\\-_=~",
    "symbols": b"#$%&*+@^",
    "brackets": b"()[]{}<>",
    "punctuation": string.punctuation.encode(),
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
STATISTICS = (
    *("bytes", "byte_entropy", *_BYTE_CLASSES),
    *("words", "word_length", "short_words", "long_words", "commonest_word"),
    *("repeated_words", "repeated_word_pairs", "repeated_word_triples"),
    *("line_length", "finished_lines", "repeated_lines"),
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier, small enough (a few kilobytes) to serialize with each task."""

    forest: Forest

    def probability(self, text: Column | str) -> Column:
        """Return the probability that the full ``text`` is high quality. Null counts as empty."""
        forest = self.forest

        def kernel(texts: pa.Array) -> pa.Array:
            return pa.array(forest.probability(text_statistics(texts)))

        return tx.map_texts(text, lambda: kernel, "double")

    def score(self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) per row.

        The score depends only on ``text``. Duplicate rows and null ids are preserved, and empty
        input produces empty output.
        """
        scored = docs.select("doc_id", self.probability("text").alias("score"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def accepted(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, keeping all columns. Does not shuffle."""
        return docs.filter(self.probability("text") >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1, joined on ``doc_id``) from the text.

    Other label values and null ids are ignored. A document with conflicting labels gets the lower
    one. If there are no valid labels, every text scores 0.5.

    Args:
        max_training_rows: maximum number of labelled documents to train on, sampled by id hash.
            Limits both the broadcast labels and the features collected to the driver.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    features = tx.map_texts("text", lambda: _statistics_lists, "array<float>")
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", struct("label", features.alias("statistics")).alias("example")
        )
        .groupBy("doc_id")
        .agg(F.min("example").alias("example"))
        .select("doc_id", "example.*")
        .toArrow()
        .sort_by("doc_id")
    )
    x_train = (
        pc.list_flatten(examples["statistics"]).to_numpy().reshape(-1, len(STATISTICS))
    )
    return QualityModel(fit_forest(x_train, examples["label"].to_numpy(), settings))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a feature matrix with one row of ``STATISTICS`` per text.

    Apart from the byte and word counts, features are means or fractions. All are 0 for empty text.
    """
    features = (
        _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )
    return np.column_stack([features[name] for name in STATISTICS]).astype(np.float32)


def _statistics_lists(texts: pa.Array) -> pa.Array:
    lists = pa.FixedSizeListArray.from_arrays(
        text_statistics(texts).ravel(), len(STATISTICS)
    )
    return lists.cast(pa.list_(pa.float32()))


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = tx.to_utf8(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, bounds[1:-1])]
    )
    freqs = counts / np.maximum(np.diff(bounds), 1)[:, None]
    return {
        "bytes": np.diff(bounds),
        "byte_entropy": -(freqs * np.log2(np.where(counts, freqs, 1))).sum(axis=1),
        **{
            name: freqs[:, list(members)].sum(axis=1)
            for name, members in _BYTE_CLASSES.items()
        },
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, bounds = tx.split_words(texts)
    lengths = tx.byte_lengths(words)
    codes = _dictionary_encode(words)
    duplicate_word_fraction, top_word_fraction = _ngram_repetition(codes, bounds, 1)
    return {
        "words": np.diff(bounds),
        "word_length": _mean_per_text(lengths, bounds),
        "short_words": _mean_per_text(lengths <= 3, bounds),
        "long_words": _mean_per_text(lengths >= 16, bounds),
        "commonest_word": top_word_fraction,
        "repeated_words": duplicate_word_fraction,
        "repeated_word_pairs": _ngram_repetition(codes, bounds, 2)[0],
        "repeated_word_triples": _ngram_repetition(codes, bounds, 3)[0],
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    split = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim_whitespace(split.flatten())
    non_empty = tx.byte_lengths(lines) > 0
    bounds = tx.bounds_from_sizes(non_empty)[
        tx.bounds_from_sizes(split.value_lengths().to_numpy())
    ]
    lines = lines.filter(non_empty)
    data, offsets = tx.to_utf8(lines)
    return {
        "line_length": _mean_per_text(np.diff(offsets), bounds),
        "finished_lines": _mean_per_text(
            np.isin(data[offsets[1:] - 1], list(b'.!?"')), bounds
        ),
        "repeated_lines": _ngram_repetition(_dictionary_encode(lines), bounds, 1)[0],
    }


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _mean_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(tx.bounds_from_sizes(values)[bounds]) / np.maximum(
        np.diff(bounds), 1
    )


def _ngram_repetition(
    codes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate n-gram fraction and most frequent n-gram fraction."""
    sizes = np.maximum(np.diff(bounds) - n + 1, 0)
    starts = tx.concat_ranges(bounds[:-1], sizes)
    radix = int(codes.max(initial=0)) + 1
    rows = keys = tx.run_ids_from_bounds(tx.bounds_from_sizes(sizes))
    for offset in range(n):
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + codes[starts + offset]
    # The row index is the most significant part of each key, so sorted keys still align with rows.
    key_starts = tx.run_starts(np.sort(keys))
    max_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_counts, rows[key_starts], np.diff(key_starts, append=len(keys)))
    duplicate_counts = sizes - np.bincount(rows[key_starts], minlength=len(sizes))
    return duplicate_counts / np.maximum(sizes, 1), max_counts / np.maximum(sizes, 1)
