from __future__ import annotations

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from roadpulse.llm.substrings import remove_repeated_substrings
from roadpulse.llm.suffix_array import suffix_array
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text


def brute_force_deduplicate(rows, min_bytes):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[start : start + min_bytes], doc_id)
    for doc_id, data in texts:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + min_bytes]] < doc_id
            ):
                duplicate_mask[start : start + min_bytes] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes


def run_deduplication(spark, rows, **options):
    result_rows = remove_repeated_substrings(
        make_documents(spark, rows), **options
    ).collect()
    return [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept))
        for r in result_rows
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 2**25]), max_size=80)
    | st.lists(st.integers(1, 2))
)
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_removes_only_duplicates_of_at_least_50_bytes(spark):
    shared = generate_text(1, 30)[:50]
    rows = [
        (1, f"<{shared}>"),
        (2, f"[[{shared}]"),
        (3, f"({shared[:49]})"),
        (4, shared * 2),
    ]
    assert sorted(run_deduplication(spark, rows)) == [
        (1, 52, [], rows[0][1].encode()),
        (2, 53, [(2, 52)], b"[[]"),
        (3, 51, [], rows[2][1].encode()),
        (4, 100, [(0, 100)], b""),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "block_bytes": 20_000, "crowded_passages": 3},
        {"min_bytes": 8},
        {"min_bytes": 17, "block_bytes": 50_000, "crowded_passages": 20},
    ],
)
def test_deduplication_matches_brute_force(spark, options):
    rng = random.Random(5)
    passages = [generate_text(seed, 25, "é ñ 漢 ta re on") for seed in range(5)]
    texts = [
        "".join(
            rng.choice(passages)[rng.randrange(40) :]
            + generate_text(rng.random(), rng.randrange(9))
            for _ in range(rng.randrange(5))
        )
        for _ in range(150)
    ]
    long_text = generate_text(9, 20_000)
    # A third text spans the boundary between these adjacent texts and must not count as a match.
    adjacent_texts = ["Q" * 20 + "0123456789" * 3, "abcdefghij" * 3 + "Z" * 20]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "a" * 70,
        "la " * 40,
        long_text,
        long_text[5:70_000] + "!",
        *adjacent_texts,
    ]
    rows = [*enumerate(texts, -20), (999, "".join(adjacent_texts)[20:80])]
    rows += [rows[3], (rows[4][0], passages[0]), (None, passages[1]), (None, None)]
    expected = brute_force_deduplicate(rows, options["min_bytes"])
    assert sorted(run_deduplication(spark, rows, **options), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input_and_empty_texts(spark):
    assert run_deduplication(spark, []) == []
    assert sorted(run_deduplication(spark, [(1, None), (2, "")])) == [
        (1, 0, [], b""),
        (2, 0, [], b""),
    ]
