"""SentencePiece encoding and decoding using the ``tokenizers`` library, with parity checks."""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from roadpulse.llm import texts as tx
from roadpulse.llm.piece_model import BYTE, CONTROL, MARKER, UNKNOWN, PieceModel
from roadpulse.llm.vocabularies import read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_BATCH_WORDS = 512
_CACHE_MAX_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 160
# Append to a serialized model to override its normalizer: no character map, prefix or trimming.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceCodec:
    """Codec backed by a serialized unigram or BPE model; each task builds its own tokenizer."""

    proto: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> PieceCodec:
        """Load a model file, failing fast if it is unsupported."""
        proto = read_vocabulary(path, DEFAULT_MODEL)
        PieceModel.parse(proto)
        return cls(proto)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each ``text`` in full, returning ``doc_id``, ``ids``, ``n_tokens`` and checks.

        ``parity`` is true if the ``sentencepiece`` library produces the same ids. ``round_trip`` is
        true if the ids decode to the original text, which fails if normalization changes the text
        or it contains a literal space marker. Null and empty texts yield no ids, and special tokens
        such as ``<s>`` are treated as plain text. Duplicate rows and null ids are preserved, and
        other columns are ignored. Empty input yields an empty DataFrame.
        """
        return_type = (
            "ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
        )
        encoded = tx.map_texts("text", lambda: _Backend(self.proto).encode, return_type)
        return docs.select("doc_id", encoded.alias("encoded")).select(
            "doc_id", "encoded.*"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, skipping control pieces.

        Null or empty arrays yield an empty string. Null or out-of-vocabulary ids decode as the
        unknown piece, and invalid UTF-8 becomes the Unicode replacement character.
        """
        return tx.map_slices(
            (col(ids) if isinstance(ids, str) else ids).cast("array<bigint>"),
            lambda id_lists: 4
            * id_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64),
            lambda: _Backend(self.proto).decode,
            "string",
        )


class _Backend:
    """Task-local tokenizers. Most words repeat, so encodings and parity results are cached."""

    def __init__(self, proto: bytes) -> None:
        # Match the encoding thread count to the task's CPU allocation (spark.task.cpus).
        self.threads = TaskContext.get().cpus()
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", str(self.threads > 1))
        self.model = PieceModel.parse(proto)
        self.normalizer, self.tokenizer = (
            self.model.normalizer(),
            self.model.tokenizer(),
        )
        self.by_word = self.model.words_are_independent
        self.separable = self.model.separable_bytes()
        self.kinds = np.array([piece.kind for piece in self.model.pieces])
        self.surfaces = self._surfaces()
        self.original = SentencePieceProcessor(model_proto=proto)
        self.original_for_words = SentencePieceProcessor(
            model_proto=proto + _IDENTITY_NORMALIZER_SPEC
        )
        self.word_ids: dict[str, bytes] = {}
        self.disputed: set[str] = set()
        self.remembered_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        raw_texts = texts.to_pylist()
        normalized = pa.array(
            map(self.normalizer.normalize_str, raw_texts), pa.string()
        )
        words, bounds = self._split(normalized)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_pylist()
        self._remember(unique_words)
        cached_ids = pa.array(list(map(self.word_ids.get, unique_words)), pa.binary())
        data, word_bounds = tx.to_utf8(cached_ids.take(dict_encoded.indices))
        ids = tx.lists_of(data.view(np.int32), word_bounds[bounds] // 4)

        is_mismatch = pc.is_in(
            dict_encoded.dictionary, pa.array(self.disputed, pa.string())
        )
        is_mismatch = is_mismatch.take(dict_encoded.indices).to_numpy(
            zero_copy_only=False
        )
        ids_match = np.diff(tx.bounds_from_sizes(is_mismatch)[bounds]) == 0
        normalization_matches = pc.equal(
            normalized, pa.array(self.original.normalize(raw_texts), pa.string())
        )
        return tx.make_struct(
            ids=ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            parity=pc.and_(normalization_matches, ids_match),
            round_trip=pc.equal(self.decode(ids), texts),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.kinds)), ids, np.argmax(self.kinds == UNKNOWN)
        )
        non_control_mask = self.kinds[ids] != CONTROL
        bounds = tx.bounds_from_sizes(non_control_mask)[
            tx.bounds_from_sizes(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        surface_indices = ids[non_control_mask]
        if self.model.add_prefix:
            surface_indices[bounds[:-1][np.diff(bounds) > 0]] += len(self.kinds)
        data, piece_bounds = tx.to_utf8(self.surfaces.take(surface_indices))
        texts = tx.from_utf8(data, piece_bounds[bounds], pa.binary()).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _surfaces(self) -> pa.Array:
        """Build a lookup table of decoded bytes per id, followed by the start-of-text variants."""
        pieces = self.model.pieces
        decoded = self.tokenizer.decode_batch(
            [[piece_id] for piece_id in range(len(pieces))]
        )
        surfaces = [
            bytes([int(piece.text[1:-1], 16)]) if piece.kind == BYTE else text.encode()
            for piece, text in zip(pieces, decoded)
        ]
        start_surfaces = [
            data[piece.text.startswith(MARKER) :]
            for piece, data in zip(pieces, surfaces)
        ]
        return pa.array(surfaces + start_surfaces, pa.binary())

    def _split(self, normalized: pa.Array) -> tx.TokenizedTexts:
        """Pre-tokenize texts into words, punctuation, etc. at boundaries no piece can span."""
        data, bounds = tx.to_utf8(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable.take(data[:-1] * np.intp(256) + data[1:])
        is_boundary[bounds] = True
        if self.by_word:
            byte0, byte1, byte2 = MARKER.encode()
            marker_offsets = np.flatnonzero(data == byte0)
            marker_offsets = marker_offsets[
                (data[marker_offsets + 1] == byte1)
                & (data[marker_offsets + 2] == byte2)
            ]
            is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]] = True
        split_offsets = np.flatnonzero(is_boundary)
        return tx.TokenizedTexts(
            tx.from_utf8(data, split_offsets), np.searchsorted(split_offsets, bounds)
        )

    def _remember(self, words: list[str]) -> None:
        if self.remembered_bytes > _CACHE_MAX_BYTES:
            self.word_ids, self.disputed, self.remembered_bytes = {}, set(), 0
        uncached_words = [word for word in words if word not in self.word_ids]
        for start in range(0, len(uncached_words), _BATCH_WORDS):
            batch = uncached_words[start : start + _BATCH_WORDS]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            actual_ids = [encoding.ids for encoding in encodings]
            reference_ids = self.original_for_words.encode(
                batch, num_threads=self.threads
            )
            self.disputed.update(
                word for word, a, b in zip(batch, actual_ids, reference_ids) if a != b
            )
            packed_ids = [array("i", ids).tobytes() for ids in actual_ids]
            self.word_ids.update(zip(batch, packed_ids))
            self.remembered_bytes += _CACHE_ENTRY_BYTES * len(batch) + 2 * sum(
                map(len, packed_ids)
            )
