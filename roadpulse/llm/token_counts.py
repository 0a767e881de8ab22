"""Token counts that are kept up to date under edits without encoding the text again.

A byte-level BPE tokenizer cuts text into pre-tokens by a pattern and encodes each on its own. Every
document keeps a segment tree whose leaves are short runs of pre-tokens, and whose nodes hold the
characters and tokens below them. An edit finds its leaf by descending the character sums. The text
is scanned again from just before the edit until a cut coincides with an old one; only those leaves
and the sums above them change.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from roadpulse.llm import texts as tx
from roadpulse.llm.vocabularies import read_vocabulary

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDITS_SCHEMA = "array<struct<start: bigint, end: bigint, replacement: string>>"

_TREE_SCHEMA = (
    "n_tokens bigint, tree struct<characters: array<int>, tokens: array<int>>"
)
_CACHE_MAX_PRE_TOKENS = 1 << 18
_CACHE_MAX_PRE_TOKEN_LENGTH = 64
_OVERFLOW_FACTOR = 4


@dataclass(frozen=True)
class TokenCounter:
    """A vocabulary in the form of a ranks file, and how trees are kept for it.

    Attributes:
        pattern: cuts any text wholly into pre-tokens, and must not look behind.
        context: a cut must depend on fewer than this many characters after it.
        leaf_pre_tokens: the size of a new leaf.
    """

    ranks: bytes = field(repr=False)
    pattern: str = PRE_TOKEN_PATTERN
    context: int = 4
    leaf_pre_tokens: int = 16

    @classmethod
    def load(cls, path: str | None = None) -> TokenCounter:
        return cls(read_vocabulary(path, DEFAULT_RANKS))

    def count(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``text``, ``n_tokens`` and ``tree`` per row, to store and to ``edit``.

        Texts are counted whole; null and empty ones have no tokens, and the names of special tokens
        are ordinary text. Repeated rows and null ids are kept, other columns are ignored, and no
        rows give no rows.
        """
        counted = tx.map_texts(
            "text", lambda: _TreeEditor(self).build, _TREE_SCHEMA
        ).alias("counted")
        return docs.select("doc_id", "text", counted).select(
            "doc_id", "text", "counted.*"
        )

    def edit(self, counted: DataFrame, edits: Column | str) -> DataFrame:
        """The table that ``count`` would give after ``edits``.

        It also has ``n_tokens_before``, and ``n_recounted``: the characters that were scanned
        again.

        Args:
            counted: a result of ``count`` or of this method, with any further columns.
            edits: per row, an array of (start, end, replacement). They apply in order, each to the
                result of the last. Positions count code points from 0 and are moved into the text;
                an end that is null or before its start inserts, and a null replacement deletes. A
                null array, edit or start changes nothing, and a null text stays null until it
                gains characters.
        """
        changes = (
            (col(edits) if isinstance(edits, str) else edits)
            .cast(EDITS_SCHEMA)
            .alias("edits")
        )
        edited = tx.map_slices(
            struct(tx.to_valid_utf8("text").alias("text"), "tree", changes),
            lambda rows: tx.byte_lengths(rows.field("text")),
            lambda: _TreeEditor(self).edit,
            f"text string, {_TREE_SCHEMA}, n_recounted bigint",
        )
        before = col("n_tokens").alias("n_tokens_before")
        rows = counted.select("doc_id", before, edited.alias("edited"))
        return rows.select("doc_id", "edited.*", "n_tokens_before")


class SegmentTree:
    """Characters (row 0) and tokens (row 1) below each node; node i has children 2i and 2i+1."""

    def __init__(self, sums: np.ndarray) -> None:
        self.sums, self.width = sums, sums.shape[1] // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        tree = cls(np.zeros((2, 2 * width), np.int32))
        tree.assign(0, leaves)
        return tree

    @property
    def leaves(self) -> np.ndarray:
        return self.sums[:, self.width :]

    def locate(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and where that leaf starts."""
        node, start, characters = 1, 0, self.sums[0]
        while node < self.width:
            node *= 2
            if start + characters[node] <= position and characters[node + 1]:
                start = start + int(characters[node])
                node = node + 1
        return node - self.width, start

    def assign(self, first: int, leaves: np.ndarray) -> None:
        """Overwrite the leaves from ``first`` on, and the sums of just the nodes above them."""
        low = self.width + first
        high = self.width + first + leaves.shape[1]
        self.sums[:, low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[:, 2 * low : 2 * high]
            self.sums[:, low:high] = children[:, ::2] + children[:, 1::2]


class _TokenCountCache(dict):
    """The number of tokens of any pre-token; recent answers are remembered."""

    def __init__(self, ranks: bytes) -> None:
        lines = map(bytes.split, ranks.splitlines())
        merges = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self.encoding = tiktoken.Encoding(
            "pre-token", pat_str="(?s).+", mergeable_ranks=merges, special_tokens={}
        )

    def __missing__(self, pre_token: str) -> int:
        tokens = len(self.encoding.encode_ordinary(pre_token))
        if len(self) >= _CACHE_MAX_PRE_TOKENS:
            self.clear()
        if len(pre_token) <= _CACHE_MAX_PRE_TOKEN_LENGTH:
            self[pre_token] = tokens
        return tokens


class _TreeEditor:
    """Builds and edits the trees of one task."""

    def __init__(self, counter: TokenCounter) -> None:
        self.pattern = regex.compile(counter.pattern)
        self.tokens_of = _TokenCountCache(counter.ranks)
        self.context = counter.context
        self.leaf_size = counter.leaf_pre_tokens

    def build(self, texts: pa.Array) -> pa.Array:
        pre_tokens = (self.pattern.findall(text or "") for text in texts.to_pylist())
        trees = [
            SegmentTree.over(self._leaves(found, self.leaf_size))
            for found in pre_tokens
        ]
        return tx.make_struct(**_tree_columns(trees))

    def edit(self, rows: pa.Array) -> pa.Array:
        texts = rows.field("text").to_pylist()
        trees = []
        recounted = np.zeros(len(rows), np.int64)
        stored = zip(*rows.field("tree").flatten())
        for row, (sums, edits) in enumerate(
            zip(stored, rows.field("edits").to_pylist())
        ):
            text = texts[row] or ""
            tree = SegmentTree(np.array([part.values for part in sums]))
            for start, end, replacement in (
                edit.values() for edit in edits or () if edit
            ):
                if start is not None:
                    start = min(max(start, 0), len(text))
                    end = min(max(end or 0, start), len(text))
                    text = text[:start] + (replacement or "") + text[end:]
                    tree, characters = self._recount(text, tree, start, end)
                    recounted[row] += characters
            texts[row] = None if texts[row] is None and not text else text
            trees.append(tree)
        columns = _tree_columns(trees)
        return tx.make_struct(
            text=pa.array(texts, pa.string()), **columns, n_recounted=recounted
        )

    def _recount(
        self, text: str, tree: SegmentTree, start: int, end: int
    ) -> tuple[SegmentTree, int]:
        """Fit ``tree`` to ``text``, in which what was at ``start:end`` has been replaced."""
        growth = len(text) - int(tree.sums[0, 1])
        first, scan_from = tree.locate(max(start - self.context, 0))
        sizes = tree.leaves[0]
        stop = first
        old_cut = scan_from
        pre_tokens = []
        for match in self.pattern.finditer(text, scan_from):
            as_before = match.start() - growth
            while stop < tree.width and (old_cut < as_before or stop == first):
                old_cut = old_cut + int(sizes[stop])
                stop = stop + 1
            if old_cut == as_before >= end:
                break
            pre_tokens.append(match[0])
        else:
            stop = tree.width

        room = stop - first
        per_leaf = max(self.leaf_size, -(-len(pre_tokens) // room))
        if per_leaf <= _OVERFLOW_FACTOR * self.leaf_size:
            filled = self._leaves(pre_tokens, per_leaf)
            leaves = np.zeros((2, room), np.int32)
            leaves[:, : filled.shape[1]] = filled
            tree.assign(first, leaves)
        else:
            new = self._leaves(pre_tokens, self.leaf_size)
            leaves = np.hstack([tree.leaves[:, :first], new, tree.leaves[:, stop:]])
            tree = SegmentTree.over(leaves[:, leaves[0] > 0])
        return tree, sum(map(len, pre_tokens))

    def _leaves(self, pre_tokens: list[str], per_leaf: int) -> np.ndarray:
        measures = (len, self.tokens_of.__getitem__)
        sizes = [
            np.fromiter(map(measure, pre_tokens), np.int32) for measure in measures
        ]
        return np.add.reduceat(sizes, np.arange(0, len(pre_tokens), per_leaf), axis=1)


def _tree_columns(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    sums = np.hstack([tree.sums for tree in trees])
    bounds = tx.bounds_from_sizes([2 * tree.width for tree in trees])
    characters, tokens = (tx.lists_of(row, bounds) for row in sums)
    return {
        "n_tokens": sums[1, bounds[:-1] + 1].astype(np.int64),
        "tree": tx.make_struct(characters=characters, tokens=tokens),
    }
