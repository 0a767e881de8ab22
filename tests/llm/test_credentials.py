from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
from roadpulse.llm.credentials import find_secrets, redact_secrets
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text

# All credentials, hosts and accounts in this file are fake test values.
FAKE_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "madeUp0Key1For2Tests3qwXZ+vnBH/jlRG78cio"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

STRONG_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_strong_spans(text, full_match=False):
    spans = [
        (kind, *match.span(0 if full_match else group))
        for kind, (pattern, group, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(spark, texts, **options):
    spans_by_doc = dict(
        find_secrets(make_documents(spark, enumerate(texts)), **options).collect()
    )
    return [
        [
            (span.kind, text[span.start : span.end], span.linked)
            for span in spans_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        f"a checksum {FAKE_SECRET_KEY} alone": [],
        "user=alice on https://db.example.com and 10.0.0.1": [],
        f"{FAKE_ACCESS_KEY_ID} with {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID, True),
            ("key", FAKE_SECRET_KEY, True),
        ],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID, False)
        ],
        f"[one]\n{FAKE_ACCESS_KEY_ID}\n[two]\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID, False)
        ],
        f"😀 {FAKE_SECRET_KEY} at 10.0.0.1:22": [
            ("key", FAKE_SECRET_KEY, True),
            ("address", "10.0.0.1:22", True),
        ],
        "user: bob\npwd: x!z": [("account", "bob", True), ("passcode", "x!z", True)],
        "pg://bob:s3c@db.example.com:5432/x": [
            ("url_user", "bob", True),
            ("url_password", "s3c", True),
            ("host", "db.example.com:5432", True),
        ],
        f'Token = "{FAKE_HEX_TOKEN}"': [
            ("assign", FAKE_HEX_TOKEN, False),
            ("hex", FAKE_HEX_TOKEN, False),
        ],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_max_link_distance_is_inclusive(spark):
    texts = [f"{FAKE_ACCESS_KEY_ID}{' ' * gap}{FAKE_SECRET_KEY}" for gap in (10, 11)]
    assert [len(spans) for spans in collect_findings(spark, texts, reach=10)] == [2, 1]


def test_strong_spans_match_regex_reference(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "PASSWD",
        "api_Key",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "abc",
        "é",
        "\n",
    ]
    fragments += [
        FAKE_HEX_TOKEN[:23],
        FAKE_HEX_TOKEN[:12],
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:19],
        FAKE_SECRET_KEY,
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000) + f" secret={FAKE_HEX_TOKEN}",
        f"{FAKE_ACCESS_KEY_ID} {FAKE_HEX_TOKEN} " * 5000,
    ]
    spans_by_doc = dict(find_secrets(make_documents(spark, enumerate(texts))).collect())
    for doc_id, text in enumerate(texts):
        spans = [
            (s.kind, s.start, s.end)
            for s in spans_by_doc[doc_id]
            if s.kind in STRONG_PATTERNS
        ]
        assert spans == reference_strong_spans(text)


def test_redaction_masks_merged_spans_and_preserves_other_text(spark):
    rows = [
        (1, f'é token="{FAKE_HEX_TOKEN}" end'),
        (1, FAKE_ACCESS_KEY_ID),
        (None, None),
        (3, "clean"),
        (3, "clean"),
    ]
    docs = make_documents(spark, rows)
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    expected = ['é token="[REDACTED]" end', "[REDACTED]", None, "clean", "clean"]
    assert [row.text for row in redacted.collect()] == expected
    assert [row.spans for row in find_secrets(redacted).collect()] == [[]] * 5
    assert find_secrets(docs.limit(0)).collect() == []
