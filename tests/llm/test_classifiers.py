from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr
from roadpulse.llm.boosting import fit_forest
from roadpulse.llm.language import NgramHashing, fit_language_model
from roadpulse.llm.quality import STATISTICS, fit_quality_model, text_statistics
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text

SYLLABLES = {"aa": "ta re on in", "bb": "ku zi pf mö", "cc": "да ли то ну"}
LANGUAGE_COLUMNS = "doc_id long, text string, lang string"


def held_out_accuracy(predictions, labels, is_correct_expr):
    held_out = predictions.filter("held_out").join(labels, "doc_id")
    return held_out.agg(avg(expr(is_correct_expr).cast("int"))).first()[0]


def test_counts_each_ngram_once_in_long_text():
    texts = ["Ab, 12 c", None, "xy " * 60_000]
    totals = [Counter(), Counter(), Counter()]
    for block in NgramHashing(longest=3, bits=22).sparse_counts(pa.array(texts)):
        for row, bucket, count in zip(*block):
            totals[row][bucket] += count
    for padded, bucket_counts in zip([" ab c ", "  ", " " + texts[2]], totals):
        ngrams = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(bucket_counts.values()) == sorted(ngrams.values())


def test_language_model_predicts_language_or_und_for_text_without_letters(spark):
    rows = [
        (i, generate_text(i, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(20)
    ]
    rows += [(90, None, "only null texts"), (91, "no label", None)]
    model = fit_language_model(make_documents(spark, rows, LANGUAGE_COLUMNS))
    assert model.languages == list(SYLLABLES)
    cases = [
        (generate_text(99, 5, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    cases += [(text, "und") for text in (None, "", "12 ?! 😀")]
    cases += [
        (
            generate_text(1, 2000, SYLLABLES["aa"])
            + generate_text(2, 300_000, SYLLABLES["bb"]),
            "bb",
        )
    ]
    predictions = model.predict(
        make_documents(spark, [(None, text) for text, _ in cases * 2])
    ).collect()
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases * 2]
    assert all(0.9 < row.score <= 1 or row[1:] == ("und", 0) for row in predictions)


def test_language_model_handles_ties_and_empty_input(spark):
    tied_docs = make_documents(
        spark, [(1, "same", "zz"), (2, "same", "yy")], LANGUAGE_COLUMNS
    )
    assert fit_language_model(tied_docs).predict(tied_docs).first()[1:] == ("yy", 0.5)
    untrained_model = fit_language_model(tied_docs.limit(0))
    assert untrained_model.predict(tied_docs).first()[1:] == ("und", 0)
    assert untrained_model.predict(tied_docs.limit(0)).collect() == []


def test_forest_learns_xor_and_matches_manual_tree_traversal():
    samples = np.random.default_rng(1).random((3000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)).astype(float)
    forest = fit_forest(samples[:2000], labels[:2000])
    probabilities = forest.probability(samples[2000:])
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.97
    for sample, probability in zip(samples[2000:2020], probabilities):
        margin = forest.bias
        for feature, threshold, leaves in zip(
            forest.feature, forest.threshold, forest.leaf_value
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if sample[feature[node]] > threshold[node] else 1)
            margin += leaves[node - len(feature)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_match_hand_computed_values():
    stats = text_statistics(pa.array(["go on.", "Go on.\n\nGo on.\nhalt 1!", None]))
    stats_by_name = dict(zip(STATISTICS, stats[1]))
    expected = {"bytes": 22, "upper_case": 2 / 22, "words": 6, "word_length": 16 / 6}
    expected |= {
        "repeated_words": 2 / 6,
        "repeated_word_pairs": 1 / 5,
        "repeated_word_triples": 0,
    }
    expected |= {"commonest_word": 2 / 6, "repeated_lines": 1 / 3, "finished_lines": 1}
    assert {name: stats_by_name[name] for name in expected} == pytest.approx(expected)
    assert not stats[2].any()


def test_quality_model_trains_on_bounded_sample_with_dirty_labels(spark):
    rows = [
        (i, generate_text(i, 20 + i).replace(" ", " " if i % 2 else "## "))
        for i in range(200)
    ]
    labels = [(i, i % 2) for i in range(150)] + [
        (0, 1),
        (3, None),
        (None, 1),
        (5, 7),
        (999, 0),
    ]
    labels = make_documents(spark, labels, "doc_id long, quality int")
    docs = make_documents(spark, [*rows, rows[199], (201, generate_text(1, 300_000))])
    model = fit_quality_model(docs, labels, max_training_rows=60)
    assert model.accepted(docs).collect() == docs.filter("doc_id % 2 = 1").collect()
    edge_case_scores = model.score(
        make_documents(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    ).collect()
    assert [row.predicted for row in edge_case_scores] == [
        int(1 >= row.score >= 0.7) for row in edge_case_scores
    ]
    assert fit_quality_model(docs, labels.limit(0)).score(docs).first()[1:] == (0.5, 0)
    assert model.score(docs.limit(0)).collect() == []
