"""Detect credentials in text by linking their parts.

A credential often has several parts: an identifier, a secret and an endpoint. Strong parts, such as
a password assignment, are always reported. Weak parts, such as a username, host or high-entropy
string, are harmless alone and are reported only when a complementary part occurs nearby in the same
scope. A scope is a paragraph or a ``[section]`` of a config file.
Scopes never cross documents, so parts are joined map-side, without a shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from roadpulse.llm.texts import map_texts

MAX_LINK_DISTANCE = 200
MASK = "[REDACTED]"
IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
_COMPLEMENTARY_ROLES = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]{1,64}\][ \t\r]*\n)")
_ENTROPY_THRESHOLD_BITS = 3.5

_SPANS_SCHEMA = (
    "array<struct<kind: string, role: string, start: bigint, end: bigint, linked: boolean,"
    " match_start: bigint>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": "string",
        "role": "string",
        "start": "int64",
        "end": "int64",
        "linked": "bool",
        "match_start": "int64",
    }
)


def looks_random(value: str) -> bool:
    """Return whether ``value`` has lowercase and uppercase letters, digits and high Shannon entropy."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_all_classes = all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return (
        has_all_classes
        and -sum(p * math.log2(p) for p in probabilities) >= _ENTROPY_THRESHOLD_BITS
    )


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of credential part. Matches are leftmost and non-overlapping.

    Attributes:
        pattern: a regex valid in both Python and RE2. The part is the last capture group, or the
            whole match if there are no groups.
        strong: report the part even without a complementary part.
        shortest: minimum part length. Shorter parts are dropped, as are those ``accepts`` rejects.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    shortest: int = 1
    accepts: Callable[[str], bool] = bool


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        shortest=6,
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    Rule("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|(?:account|client|key)_?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9@_.-]{{3,}})",
    ),
    Rule(
        "passcode",
        SECRET,
        rf"""(?i)(?:pass(?:word|wd|phrase)|pwd){_ASSIGNMENT_PATTERN}([^\s"',;\[]{{3,}})""",
    ),
    Rule("key", SECRET, r"[A-Za-z0-9+/]{28,}={0,2}", accepts=looks_random),
    Rule("url_user", IDENTIFIER, r"://([^\s:/@\[]+):[^\s/@]+@"),
    Rule("url_password", SECRET, r"://[^\s:/@]*:([^\s/@\[]+)@"),
    Rule(
        "host",
        ENDPOINT,
        r"://(?:[^\s/@]+@)?([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?::\d+)?)",
    ),
    Rule(
        "server",
        ENDPOINT,
        rf"(?i)(?:host|server|endpoint){_ASSIGNMENT_PATTERN}([\w-]+(?:\.[\w-]+)+)",
    ),
    Rule("address", ENDPOINT, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b"),
)


class _CredentialPart(NamedTuple):
    scope: int
    start: int
    end: int
    rule: Rule
    match_start: int


def secret_spans(
    text: Column | str, reach: int = MAX_LINK_DISTANCE, rules: Sequence[Rule] = RULES
) -> Column:
    """Return the credential spans in ``text``, ordered by start offset and then by rule order.

    Each span has ``kind``, ``role``, ``start`` and ``end`` (zero-based code points, end exclusive)
    and ``linked``: whether a complementary part is within ``reach`` characters in the same scope.
    ``match_start`` is the offset of the full match, including any label such as ``password=``. Weak
    parts contained in strong ones are omitted. Texts are scanned in full regardless of length; null
    or empty texts have no spans.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(texts, reach, rules), pa.list_(_SPAN_ARROW_TYPE))

    return map_texts(text, lambda: kernel, _SPANS_SCHEMA)


def find_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see ``secret_spans``) for every row, including duplicates.

    Other columns are dropped and null IDs are preserved. Empty input produces empty output.
    """
    return docs.select("doc_id", secret_spans("text", reach, rules).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    mask: str = MASK,
    reach: int = MAX_LINK_DISTANCE,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Replace credential spans in ``text`` with ``mask``, merging adjacent or overlapping spans.

    All rows are preserved. Texts without findings (including nulls) and all other columns are
    unchanged.
    """
    kernel = partial(_redact, mask=mask, reach=reach, rules=rules)
    return docs.withColumn("text", map_texts("text", lambda: kernel, "string"))


def _redact(texts: pa.Array, mask: str, reach: int, rules: Sequence[Rule]) -> pa.Array:
    redacted = texts.to_pylist()
    for row, spans in enumerate(_scan(texts, reach, rules)):
        segments, offset = [], 0
        for _, _, start, end, *_ in spans:
            if start > offset or not segments:
                segments.append(redacted[row][offset:start])
            offset = max(offset, end)
        if segments:
            redacted[row] = mask.join([*segments, redacted[row][offset:]])
    return pa.array(redacted, pa.string())


def _scan(texts: pa.Array, reach: int, rules: Sequence[Rule]) -> list[list[tuple]]:
    """Return the spans for each text, using Arrow's regex matcher to prefilter texts and rules."""
    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    rows = np.flatnonzero(
        _matches(texts, "|".join(f"(?:{rule.pattern})" for rule in rules))
    )
    candidates = texts.take(rows)
    match_matrix = np.array([_matches(candidates, rule.pattern) for rule in rules]).T
    for row, text, matches in zip(rows, candidates.to_pylist(), match_matrix):
        parts = _parts(text, [rule for rule, match in zip(rules, matches) if match])
        spans[row] = list(_filter_reported_parts(parts, reach))
    return spans


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _parts(text: str, rules: Sequence[Rule]) -> list[_CredentialPart]:
    scope_breaks = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    parts, strong_mask = [], np.zeros(len(text), bool)
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start >= rule.shortest and rule.accepts(text[start:end]):
                parts.append(
                    _CredentialPart(
                        bisect_right(scope_breaks, start),
                        start,
                        end,
                        rule,
                        match.start(),
                    )
                )
                strong_mask[start:end] |= rule.strong
    deduplicated = [
        p for p in parts if p.rule.strong or not strong_mask[p.start : p.end].all()
    ]
    return sorted(deduplicated, key=lambda part: part.start)


def _filter_reported_parts(parts: list[_CredentialPart], reach: int) -> Iterator[tuple]:
    """Semi-join parts with their complements on scope and distance, always keeping strong parts.

    A complement must end in the interval just before a part or start in the one just after it, so
    a string is never its own complement. Each interval is checked by binary search over sorted span
    boundaries, which avoids enumerating pairs however dense the parts are.
    """
    starts, ends = {}, {}
    for role in _COMPLEMENTARY_ROLES:
        starts[role] = [
            (part.scope, part.start) for part in parts if part.rule.role == role
        ]
        ends[role] = sorted(
            (part.scope, part.end) for part in parts if part.rule.role == role
        )
    for scope, start, end, rule, match_start in parts:
        linked = any(
            _any_between(ends[role], scope, start - reach, start)
            or _any_between(starts[role], scope, end, end + reach)
            for role in _COMPLEMENTARY_ROLES[rule.role]
        )
        if linked or rule.strong:
            yield rule.kind, rule.role, start, end, linked, match_start


def _any_between(
    boundaries: list[tuple[int, int]], scope: int, low: int, high: int
) -> bool:
    return bisect_left(boundaries, (scope, low)) < bisect_right(
        boundaries, (scope, high)
    )
