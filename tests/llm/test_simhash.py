from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
import xxhash

from roadpulse.llm import simhash
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    components = {}
    for root in sorted(fingerprints):
        frontier = [] if root in components else [root]
        components.setdefault(root, root)
        for node in frontier:
            neighbours = [
                n
                for n in fingerprints
                if (fingerprints[n] ^ fingerprints[node]).bit_count() <= max_distance
            ]
            frontier += [n for n in neighbours if n not in components]
            components.update(dict.fromkeys(neighbours, root))
    return components


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one two three",
        "One  TWO\tthree four five",
        generate_text(1, 280_000),
    ]
    actual = simhash.cluster_near_duplicates(
        make_documents(spark, enumerate(texts))
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    assert {row.doc_id for row in actual if row.component_id == 0} == {0, 1, 2}


@pytest.mark.parametrize(
    "options", [{}, {"tile_rows": 16}, {"tile_rows": 4, "group_rows": 60}]
)
def test_connected_components_match_brute_force(spark, options):
    rng, values = random.Random(2), [0, 2**64 - 1]
    for _ in range(1200):
        mutated = flip_random_bits(rng, rng.choice(values), rng.randrange(7))
        values.append(rng.getrandbits(64) if rng.random() < 0.1 else mutated)
    fingerprints = dict(zip(rng.sample(range(-500, 5000), len(values)), values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    actual = simhash.cluster_fingerprints(fingerprints_df, **options).collect()
    assert {row.doc_id: row.component_id for row in actual} == reference_components(
        fingerprints
    )


@pytest.mark.parametrize("groups", [1, 6, 4096, 5000, 2_000_000, 100_000_000])
def test_near_duplicate_fingerprints_always_share_a_blocking_key(groups):
    rng = random.Random(groups)
    masks = simhash.build_blocking_masks(groups, 4)
    assert all(2 ** mask.bit_count() >= groups for mask in masks)
    for _ in range(2000):
        differing_bits = flip_random_bits(rng, 0, 4)
        assert any(not differing_bits & mask for mask in masks)


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = generate_text(3, 3000)
    other_text = generate_text(4, 50)
    rows = [
        (5, long_text + " end"),
        (2, long_text),
        (9, long_text.upper()),
        (7, other_text),
        (7, other_text),
        (None, "x y"),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        2,
        7,
        None,
    ]
    assert simhash.drop_near_duplicates(docs_df.limit(0)).collect() == []
