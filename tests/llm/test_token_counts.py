from __future__ import annotations

import base64
import random
from dataclasses import replace

import pytest
import tiktoken
from pyspark.sql.functions import col

from roadpulse.llm.token_counts import EDITS_SCHEMA, TokenCounter
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text

TEXT_FRAGMENTS = [
    "'",
    "re",
    "l",
    "'s",
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "é",
    "12",
    "!",
    "😀",
    "\x1c",
]
TEXT_FRAGMENTS += ["<|endoftext|>"]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load()


@pytest.fixture(scope="module")
def whole_count(counter):
    ranks = {
        base64.b64decode(t): int(r)
        for t, r in map(bytes.split, counter.ranks.splitlines())
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=counter.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def apply_counter_edits(spark, counter, counts_df, edits):
    edits_df = spark.createDataFrame(
        list(enumerate(edits)), f"doc_id long, edits {EDITS_SCHEMA}"
    )
    return counter.edit(counts_df.join(edits_df, "doc_id"), "edits")


def test_counts_match_full_text_encoding(spark, counter, whole_count):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300_000), "".join(TEXT_FRAGMENTS)]
    rows = [*enumerate(texts), (1, "twice"), (None, "no id")]
    actual = counter.count(make_documents(spark, rows)).collect()
    assert [row[:3] for row in actual] == [(*row, whole_count(row[1])) for row in rows]
    assert counter.count(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("leaf", [1, 16])
def test_persisted_counts_remain_exact_after_edits(
    spark, counter, whole_count, tmp_path, leaf
):
    rng = random.Random(leaf)
    counter = replace(counter, leaf_pre_tokens=leaf)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(120))) for _ in range(300)
    ]
    counts_df = counter.count(make_documents(spark, enumerate(texts)))
    for iteration in range(2):
        edits = [[] for _ in texts]
        for doc_id in rng.choices(range(len(texts)), k=1500):
            text = texts[doc_id]
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 1, 3, 200]), len(text))
            replacement = "".join(
                rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 300]))
            )
            edits[doc_id].append((start, end, replacement))
            texts[doc_id] = text[:start] + replacement + text[end:]
        apply_counter_edits(spark, counter, counts_df, edits).write.parquet(
            f"{tmp_path}/{iteration}"
        )
        counts_df = spark.read.parquet(f"{tmp_path}/{iteration}")
        for row in counts_df.collect():
            assert (row.text, row.n_tokens) == (
                texts[row.doc_id],
                whole_count(texts[row.doc_id]),
            )
            for sums in row.tree:
                assert sums[1 : len(sums) // 2] == [
                    a + b for a, b in zip(sums[2::2], sums[3::2])
                ]


def test_small_edit_to_long_text_is_recounted_incrementally(
    spark, counter, whole_count
):
    text = generate_text(2, 50_000)
    counts_df = counter.count(make_documents(spark, [(0, text)]))
    row = apply_counter_edits(
        spark, counter, counts_df, [[(100_000, 100_005, " new words ")]]
    ).first()
    assert (row.n_tokens_before, row.n_tokens) == (
        whole_count(text),
        whole_count(row.text),
    )
    assert 0 < row.n_recounted < 400


def test_handles_null_and_out_of_range_edits(spark, counter, whole_count):
    cases = [
        (None, None, None),
        (None, [(5, 9, "born")], "born"),
        ("some text", [None, (None, 3, "x")], "some text"),
        ("some text", [(-4, 4, None), (99, 120, "!")], " text!"),
        ("some text", [(4, 2, "how"), (0, None, "> ")], "> somehow text"),
        ("some text", [(0, 99, "")], ""),
    ]
    counts_df = counter.count(
        make_documents(spark, enumerate(case[0] for case in cases))
    )
    result_df = apply_counter_edits(
        spark, counter, counts_df, [case[1] for case in cases]
    ).orderBy(col("doc_id"))
    expected = [(case[2], whole_count(case[2])) for case in cases]
    assert [(row.text, row.n_tokens) for row in result_df.collect()] == expected
