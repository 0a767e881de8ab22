from __future__ import annotations

import math
import pickle
import random
import zlib
from collections import Counter
from dataclasses import replace
from functools import cache, partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from roadpulse.llm import context_counts as cc
from roadpulse.llm import context_mixing
from roadpulse.llm import texts as tx
from roadpulse.llm.context_mixing import (
    Mixers,
    MixingSettings,
    fit_mixing_model,
    measure_texts,
)
from roadpulse.llm.unigrams import fit_unigram_model
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text

SMALL_SETTINGS = MixingSettings(table_bits=16)


def make_unigram_scorer(training_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        log_probability = math.fsum(
            math.log10((count + 0.5) / total) for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(log_probability, rel=1e-9),
        )

    return score


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(
        make_documents(spark, [(i, generate_text(i, 300)) for i in range(200)]),
        SMALL_SETTINGS,
    )


@cache
def all_logits(model):
    """Return a local logit lookup over all of the model's counts, with no broadcast or join."""
    table = model.counts.table.orderBy("shard").toArrow()
    keys = cc._unpack_binary(table["keys"])
    counts = cc._unpack_binary(table["counts"])
    return SimpleNamespace(
        find=lambda query_keys: (
            cc._compute_logits(keys, counts, query_keys),
            query_keys[:0],
        )
    )


def bits_per_byte(model, texts, **overrides):
    metrics = measure_texts(
        all_logits(model), replace(SMALL_SETTINGS, **overrides), pa.array(texts)
    )
    return metrics.field("bits_per_byte").to_pylist()


@pytest.mark.parametrize("common_words", [3, 1000])
def test_unigram_scores_match_brute_force(spark, common_words):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80) for seed in range(20)),
        "X x École",
    ]
    texts = [*training_texts, generate_text(99, 200_000), "unseen ÉCOLE"]
    rows = [*enumerate(texts), (0, None), (None, "x")]
    scored_df = fit_unigram_model(
        make_documents(spark, enumerate(training_texts))
    ).score(make_documents(spark, rows), ["doc_id", "text"], common_words)
    reference_score = make_unigram_scorer(training_texts)
    actual = scored_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert all(row[2:] == reference_score(row.text) for row in actual)


def test_most_common_words_respect_limit(spark):
    unigrams = fit_unigram_model(
        make_documents(spark, [(1, "a a a b b c c " + f"{'x' * 33} " * 9)])
    )
    words_by_limit = {
        n: sorted(row.word for row in unigrams.commonest(n).collect())
        for n in (0, 2, 3, 9)
    }
    assert words_by_limit == {
        0: [],
        2: ["a"],
        3: ["a", "b", "c"],
        9: ["", "a", "b", "c"],
    }


def test_next_byte_probabilities_sum_to_one_after_online_learning(model):
    text = np.frombuffer(generate_text(500, 80).encode(), np.uint8)
    mixers = Mixers(all_logits(model), SMALL_SETTINGS, 256)
    remaining = np.full(256, 1000)
    for start in (0, 96):
        mixers.read(np.tile(text[start : start + 104], (256, 1)), remaining)
    continuations = np.column_stack([np.tile(text[192:200], (256, 1)), np.arange(256)])
    nats = mixers.read(continuations.astype(np.uint8), remaining)
    assert np.exp(-nats).sum() == pytest.approx(1, abs=1e-4)


def test_in_domain_loss_is_low_and_online_learning_reduces_out_of_domain_loss(model):
    in_domain = generate_text(777, 2000)
    shuffled = "".join(random.Random(1).sample(in_domain, len(in_domain)))
    online_loss = bits_per_byte(model, [in_domain, shuffled])
    frozen_loss = bits_per_byte(
        model, [in_domain, shuffled], mixer_rate=0, refiner_rate=0
    )
    assert online_loss[0] < 2.5 and online_loss[1] > 4
    assert online_loss[1] < frozen_loss[1] - 0.5


def test_score_is_independent_of_other_rows(spark, model):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n, n) for n in range(150)),
                generate_text(5, 30_000),
            ]
        )
    ]
    rows += [rows[20], (None, "x")]
    scored_rows = model.score(make_documents(spark, rows)).collect()
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(scored_rows, rows):
        assert row.score < 0
        assert row.bits_per_byte == pytest.approx(
            bits_per_byte(model, [text or ""])[0], rel=1e-5
        )


def extract_bit_contexts(text):
    """Yield (context, bit prefix, bit) tuples for each byte, grouped by its four contexts.

    Assumes ``text`` contains only plain words that need no normalization.
    """
    data = b"\xfe" * 8 + text.encode() + b"\xff"
    for offset in range(8, len(data)):
        history, bits = data[offset - 8 : offset], f"{data[offset]:08b}"
        word = history.replace(b"\xfe", b" ").split(b" ")[-1]
        contexts = [*enumerate([history[-1:], history[-3:], history[-5:], word])]
        yield [
            [(context, bits[:n], bits[n] == "1") for n in range(8)]
            for context in contexts
        ]


@pytest.mark.parametrize("table_bits", [10, 16])
def test_context_counts_are_exact_regardless_of_broadcast_size(spark, table_bits):
    letters = "a b c d e f g h i j k l m n o p q r s t u v w é 漢"
    texts = [generate_text(seed, 100, letters).replace(".", "") for seed in range(24)]
    training_texts = texts[:20]
    eval_texts = [*texts[17:], "zzz", ""]
    counts = Counter(
        b
        for t in training_texts
        for byte in extract_bit_contexts(t)
        for c in byte
        for b in c
    )

    def logit(context, prefix, bit):
        odds = (counts[context, prefix, bit] + 0.4) / (
            counts[context, prefix, not bit] + 0.4
        )
        return max(-127, min(127, round(12 * math.log(odds)))) / 12

    def reference_score(text):
        logits = np.array(
            [
                [[logit(*b) for b in c] for c in byte]
                for byte in extract_bit_contexts(text)
            ]
        )
        weights = np.where(
            logits[..., :1] != 0, [[1], [3], [5], [5]], [[1], [3], [0], [0]]
        )
        return -np.log10(
            1 + np.exp(-(weights * logits).sum(axis=1) / weights.sum(axis=1))
        ).sum()

    frozen_settings = MixingSettings(
        table_bits=table_bits, mixer_rate=0, refiner_rate=0
    )
    fitted_model = fit_mixing_model(
        make_documents(spark, enumerate(training_texts)), frozen_settings
    )
    actual = [
        row.score
        for row in fitted_model.score(
            make_documents(spark, enumerate(eval_texts))
        ).collect()
    ]
    assert actual == pytest.approx(
        [reference_score(text) for text in eval_texts], rel=1e-4
    )


def test_score_is_finite_when_all_predictors_are_wrong():
    worst_case_logits = SimpleNamespace(
        find=lambda keys: (
            np.full(8 * len(keys), -127, np.int8).view(np.uint64),
            keys[:0],
        )
    )
    metrics = measure_texts(
        worst_case_logits, SMALL_SETTINGS, pa.array([generate_text(1, 5000), "x"])
    )
    assert all(-math.inf < score < 0 for score in metrics.field("score").to_pylist())


def test_udfs_with_different_batch_limits_share_one_python_worker(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS)]
    length_col = tx.map_stateless(
        "text", lambda texts: pc.utf8_length(texts), "int", limit=300
    )
    kernel = partial(measure_texts, model.logits.value, SMALL_SETTINGS)
    metrics_col = tx.map_stateless(
        "text", kernel, "score double, bits_per_byte double", 12 << 20
    )
    result_df = make_documents(spark, rows).select(
        length_col.alias("length"), metrics_col
    )
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert [row.length for row in result_df.collect()] == [
        None,
        *map(len, EDGE_CASE_TEXTS[1:]),
    ]


def test_untrained_models_predict_uniform_probabilities(spark):
    empty_df = make_documents(spark, [])
    docs_df = make_documents(spark, [(1, "Two  words")])
    mixing_model = fit_mixing_model(empty_df, SMALL_SETTINGS)
    unigrams = fit_unigram_model(empty_df)
    assert mixing_model.score(docs_df).first()[1:] == pytest.approx(
        (-80 * math.log10(2), 8), rel=1e-4
    )
    assert unigrams.score(docs_df).first()[1:] == (3, 0, pytest.approx(0))
    assert (
        mixing_model.score(empty_df).collect()
        == unigrams.score(empty_df).collect()
        == []
    )


@pytest.mark.parametrize("orders", [(1, 3, 5), (2, 7, 8), (8,)])
def test_repeated_contexts_are_preaggregated_with_exact_counts(orders):
    settings = MixingSettings(orders=orders)
    stream, _ = context_mixing._build_byte_stream(
        pa.array([*EDGE_CASE_TEXTS, "a\0b", generate_text(1, 3000)] * 20)
    )
    all_keys = context_mixing._keys(stream[None], settings)[0].ravel()
    keys, counts = map(
        np.concatenate, zip(*context_mixing._count_stream_keys(stream, settings))
    )
    expected = tx.tally(all_keys[all_keys & 255 != 0xFE])
    assert all(map(np.array_equal, cc.sum_by_key(keys, counts), expected))
    assert len(keys) < len(all_keys) / 10


def test_logit_table_lookup_is_exact_at_high_load_factor():
    keys = np.random.default_rng(1).integers(1, 2**63, 300_000).astype(np.uint64)
    common, rare, absent = np.split(keys, [280_000, 290_000])
    logits, missing_keys = (
        cc.LogitTable.of(common, ~common, 1024).extended(rare, ~rare).find(keys)
    )
    assert np.array_equal(logits, np.concatenate([~common, ~rare, 0 * absent]))
    assert np.array_equal(missing_keys, absent)


def test_pickled_logit_table_omits_empty_rows():
    keys = np.random.default_rng(2).integers(1, 2**63, 5000).astype(np.uint64)
    serialized = pickle.dumps(cc.LogitTable.of(keys, ~keys, 1 << 18))
    assert len(serialized) < 20 * len(keys)
    assert np.array_equal(pickle.loads(serialized).find(keys)[0], ~keys)


def test_broadcast_contains_all_keys_above_count_threshold(model):
    table = model.counts.table.toArrow()
    keys = cc._unpack_binary(table["keys"])
    counts = cc._unpack_binary(table["counts"])
    is_excluded = np.isin(keys, model.counts.commonest(rows=4096).find(keys)[1])
    assert 0 < np.count_nonzero(~is_excluded) <= 2048
    assert counts[is_excluded].max() < counts[~is_excluded].min()


@pytest.mark.parametrize("orders", [(1, 3, 5), (1,), (2, 7, 8), (8,), (5, 2)])
def test_one_lookup_per_byte_finds_every_rare_key(orders):
    settings = MixingSettings(orders=orders)
    training_stream, _ = context_mixing._build_byte_stream(
        pa.array([*EDGE_CASE_TEXTS, generate_text(1, 5000)])
    )
    partial_counts = map(
        np.concatenate,
        zip(*context_mixing._count_stream_keys(training_stream, settings)),
    )
    keys, counts = cc.sum_by_key(*partial_counts)
    common = keys[counts > 2]
    stream, _ = context_mixing._build_byte_stream(
        pa.array([*EDGE_CASE_TEXTS, generate_text(2, 100_000)])
    )
    all_keys = context_mixing._keys(stream[None], settings)[0].ravel()
    rare = context_mixing._find_rare_keys(
        cc.LogitTable.of(common, ~common), stream, settings
    )
    assert np.array_equal(rare, np.setdiff1d(all_keys[all_keys & 255 != 0xFE], common))


def test_counting_does_not_sort_short_word_bytes_twice(monkeypatch):
    sizes, original_tally = [], context_mixing._tally
    monkeypatch.setattr(
        context_mixing,
        "_tally",
        lambda values: sizes.append(len(values)) or original_tally(values),
    )
    stream, _ = context_mixing._build_byte_stream(pa.array([generate_text(1, 5000)]))
    partial_counts = list(context_mixing._count_stream_keys(stream, SMALL_SETTINGS))
    assert sum(counts.sum() for _, counts in partial_counts) == 4 * (len(stream) - 8)
    assert sum(sizes) < 1.5 * len(stream)


def test_packing_short_texts_with_long_text_adds_no_steps(model, monkeypatch):
    texts = [
        generate_text(0, 200),
        *(generate_text(seed, 3 + seed % 20) for seed in range(600)),
    ]
    unbatched_losses = [bits_per_byte(model, [text])[0] for text in texts[::61]]
    refine_calls, original_refine = [], Mixers._refine
    monkeypatch.setattr(
        Mixers,
        "_refine",
        lambda *args: refine_calls.append(args) or original_refine(*args),
    )
    assert bits_per_byte(model, texts)[::61] == pytest.approx(
        unbatched_losses, rel=1e-6
    )
    assert len(refine_calls) == math.ceil(
        (len(texts[0]) + 1) / SMALL_SETTINGS.step_bytes
    )


def test_byte_stream_normalizes_case_and_whitespace():
    texts = [*EDGE_CASE_TEXTS, "A\x0b\x0cB\r\n\x1cC\x85 É\t"]
    expected = [
        b"\xfe" * 8 + b" ".join((t or "").encode().lower().split()) + b"\xff"
        for t in texts
    ]
    stream, offsets = context_mixing._build_byte_stream(pa.array(texts))
    assert [part.tobytes() for part in np.split(stream, offsets[1:-1])] == expected


def test_large_partial_counts_are_merged_exactly_and_emitted_in_small_batches():
    rng = np.random.default_rng(3)
    keys = rng.integers(1, 600_000, 900_000).astype(np.uint64) * cc.HASH_MULTIPLIER
    partial_counts = map(tx.tally, np.split(keys, [0, 10, 500_000]))
    batches = list(cc.compute_partial_counts(partial_counts, shards=256))
    actual = (
        cc._unpack_binary(pa.Table.from_batches(batches)[name])
        for name in ("keys", "counts")
    )
    assert all(map(np.array_equal, actual, tx.tally(keys)))
    assert max(batch.nbytes for batch in batches) < 3 << 20
