from __future__ import annotations

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from roadpulse.llm.decontamination import LeakSettings, index_benchmark
from roadpulse.llm.wand import InvertedIndex
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text


def surround_with_text(seed, passage):
    return f"{generate_text(seed, seed % 130)} {passage} {generate_text(seed + 1, 90)}"


def collect_leaks(spark, index, texts):
    leaks_by_doc = dict(index.find(make_documents(spark, enumerate(texts))).collect())
    return [leaks_by_doc[doc_id] for doc_id in range(len(texts))]


@pytest.mark.parametrize("block_postings", [1, 4, 64])
@pytest.mark.parametrize("threshold", [1, 150, 300, 10_000])
def test_wand_matches_exhaustive_scoring(block_postings, threshold):
    rng = np.random.default_rng(threshold)
    impacts = rng.integers(1, 100, (60, 200)) * (
        rng.random((60, 200)) < rng.random((60, 1)) ** 3
    )
    query_term_mask = rng.random((50, 60)) < 0.2
    terms, entries = impacts.nonzero()
    index = InvertedIndex(terms, entries, impacts[terms, entries], block_postings)
    queries, query_terms = query_term_mask.nonzero()
    posting_list_ids = index.lists_of(query_terms)
    hits = index.search(
        queries[posting_list_ids >= 0],
        posting_list_ids[posting_list_ids >= 0],
        threshold,
    )
    scores = query_term_mask @ impacts
    expected = [
        [*pair, scores[tuple(pair)]] for pair in np.argwhere(scores >= threshold)
    ]
    assert sorted(hits.tolist()) == expected


@pytest.mark.parametrize("shard_words", [150, 10**6])
def test_detects_question_and_answer_leaks(spark, shard_words):
    question = generate_text(1001, 20)
    answer = generate_text(1002, 12)
    long_question = generate_text(1003, 300)
    cjk_question = "甲乙丙丁戊己庚辛壬癸"
    items = [
        (1, question, answer),
        (2, long_question, "42"),
        (3, None, ""),
        (4, "too short", "to tell"),
    ]
    items += [(5, cjk_question, None), items[0]]
    benchmark = make_documents(
        spark, items, "item_id long, question string, answer string"
    )
    cases = {
        surround_with_text(1, f"{question} {answer}"): [(1, 1, 1)],
        surround_with_text(63, question.upper().replace(" ", ",\n")): [(1, 1, 0)],
        surround_with_text(120, answer): [(1, 0, 1)],
        surround_with_text(5, f"{long_question} Answer: 42"): [(2, 1, 1)],
        surround_with_text(6, "42 too short to tell"): [],
        surround_with_text(7, " ".join(reversed(question.split()))): [],
        surround_with_text(8, " ".join(question.split()[:15]) + " stop"): [],
        surround_with_text(9, " ".join(question.split()[:16]) + " stop"): [(1, 0.8, 0)],
        f"前文{cjk_question}后文": [(5, 1, None)],
        f"{generate_text(11, 250_000)} {question}": [(1, 1, 0)],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    leaks_by_doc = collect_leaks(
        spark, index_benchmark(benchmark, shard_words=shard_words), list(cases)
    )
    summary = [[(leak.item_id, *leak[2:]) for leak in leaks] for leaks in leaks_by_doc]
    assert summary == list(cases.values())


@pytest.mark.parametrize("plain", [True, False])
def test_detects_leaks_against_full_item_text(spark, plain):
    long_item = [f"w{n}" for n in range(59)]
    short_item = [f"v{n}" for n in range(20)]
    items = [(1, " ".join(long_item[:30]), " ".join(long_item[30:]))]
    items += [(2, " ".join(short_item[:10]), " ".join(short_item[10:]))]
    benchmark = spark.createDataFrame(
        items, "item_id long, question string, answer string"
    )
    if plain:
        benchmark = benchmark.selectExpr(
            "item_id", "concat_ws(' ', question, answer) AS text"
        )

    # Build synthetic near-duplicates of the short item.
    def replace_words_at(*positions):
        return [
            "other" if n in positions else word for n, word in enumerate(short_item)
        ]

    cases = [
        (long_item[7:53], [1]),
        (long_item[24:37], [1]),
        (long_item[24:36], []),
        (long_item[:24], [1]),
        (long_item[:13], [1] if plain else []),
        (long_item[-13:], [1] if plain else []),
        (replace_words_at(4, 14), [2]),
        (replace_words_at(5, 15), [2]),
        (replace_words_at(0, 1, 2, 15, 18, 19), []),
    ]
    texts = [
        surround_with_text(50 + n, " ".join(words))
        for n, (words, _) in enumerate(cases)
    ]
    adjacent_texts = [" ".join(long_item[22:30]), " ".join(long_item[30:38])] * 3
    leaks_by_doc = collect_leaks(
        spark, index_benchmark(benchmark), [*texts, *adjacent_texts]
    )
    expected = [ids for _, ids in cases] + [[]] * len(adjacent_texts)
    assert [[leak.item_id for leak in leaks] for leaks in leaks_by_doc] == expected
    assert leaks_by_doc[0][0][1:] == pytest.approx(
        (22 / 28, 23 / 30, 23 / 29), abs=1e-4
    )
    assert leaks_by_doc[1][0][1:] == pytest.approx((6 / 28, 6 / 30, 7 / 29), abs=1e-4)


def test_score_is_normalized_by_item_bm25_self_score(spark):
    items = [(1, "a b c d e", ""), (2, "d e f g h", "")]
    benchmark = spark.createDataFrame(
        items, "item_id long, question string, answer string"
    )
    index = index_benchmark(benchmark, LeakSettings(run_words=2, min_words=4))
    rare_idf = math.log(1 + 1.5 / 1.5)
    shared_idf = math.log(1 + 0.5 / 2.5)
    ((leak,),) = collect_leaks(spark, index, ["a b c d"])
    assert leak.score == pytest.approx(
        3 * rare_idf / (3 * rare_idf + shared_idf), abs=1e-5
    )


def test_clean_preserves_uncontaminated_rows_and_handles_empty_input(spark):
    item = generate_text(1001, 14)
    docs = make_documents(
        spark,
        [(1, surround_with_text(3, item)), (2, "fine"), (2, "fine"), (None, None)],
    )
    benchmark = make_documents(spark, [(None, item)], "item_id long, text string")
    index = index_benchmark(benchmark)
    assert index.clean(docs).collect() == docs.collect()[1:]
    assert index.find(docs.limit(0)).collect() == []
    assert index_benchmark(benchmark.limit(0)).clean(docs).count() == 4
