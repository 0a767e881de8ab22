"""Convert a SentencePiece model file to a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

MARKER = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Far below any segmentation into normal pieces, so a literal "<0x41>" is not encoded as that byte.
_EXCLUDED_PIECE_SCORE = -1e12


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """Parsed vocabulary and encoding settings. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_prefix: bool
    trim_spaces: bool

    @classmethod
    def parse(cls, proto: bytes) -> PieceModel:
        """Parse a serialized model, accepting only unigram and BPE with leading space markers."""
        pieces, trainer_spec, normalizer_spec = [], {}, {}
        for field_number, message in _iter_protobuf_fields(proto):
            if field_number == 1:
                piece_fields = dict(_iter_protobuf_fields(message))
                (score,) = struct.unpack("<f", piece_fields.get(2, bytes(4)))
                pieces.append(
                    Piece(piece_fields[1].decode(), score, piece_fields.get(3, NORMAL))
                )
            elif field_number in (2, 3):
                (trainer_spec if field_number == 2 else normalizer_spec).update(
                    _iter_protobuf_fields(message)
                )
        algorithm = trainer_spec.get(3, UNIGRAM)
        whitespace_as_suffix = trainer_spec.get(24)
        escape_whitespaces = normalizer_spec.get(5, 1)
        if (
            not pieces
            or algorithm not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not escape_whitespaces
        ):
            raise ValueError(
                "only unigram and BPE models with leading markers are supported"
            )
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(trainer_spec.get(35)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(2, b""),
            add_prefix=bool(normalizer_spec.get(3, 1)),
            trim_spaces=bool(normalizer_spec.get(4, 1)),
        )

    @property
    def words_are_independent(self) -> bool:
        """True if no piece spans a word and the space markers that start the next word."""
        return not any(MARKER in piece.text.lstrip(MARKER) for piece in self.pieces)

    def separable_bytes(self) -> np.ndarray:
        """Return a 256x256 mask of byte pairs that form a character boundary no piece can span.

        All false without byte fallback, since consecutive unknown characters fuse into one piece.
        """
        separable = np.full((256, 256), self.byte_fallback)
        texts = [
            piece.text for piece in self.pieces if piece.kind not in (CONTROL, BYTE)
        ]
        data = np.frombuffer(b"\xff".join(map(str.encode, texts)), np.uint8)
        separable[data[:-1], data[1:]] = separable[:, 0x80:0xC0] = False
        return separable

    def normalizer(self) -> normalizers.Normalizer:
        """Build a normalizer that maps characters, optionally trims spaces and adds markers."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trim_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +|(?<= ) +"), ""))
        if self.add_prefix:
            steps.append(normalizers.Prepend(MARKER))
        steps.append(normalizers.Replace(" ", MARKER))
        if self.trim_spaces:
            steps.append(normalizers.Replace(Regex(rf"{MARKER}+\z"), ""))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that encodes ``normalizer`` output and decodes ids to plain text."""
        tokens = [
            self._name(piece_id, piece) for piece_id, piece in enumerate(self.pieces)
        ]
        unk_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        if self.algorithm == UNIGRAM:
            scores = [
                p.score if p.kind == NORMAL else _EXCLUDED_PIECE_SCORE
                for p in self.pieces
            ]
            model = models.Unigram(
                list(zip(tokens, scores)), unk_id, self.byte_fallback
            )
        else:
            model = models.BPE(
                {token: piece_id for piece_id, token in enumerate(tokens)},
                self._merges(),
                cache_capacity=0,
                unk_token=tokens[unk_id],
                fuse_unk=True,
                byte_fallback=self.byte_fallback,
            )
        tokenizer = Tokenizer(model)
        token_kinds = [(token, piece.kind) for token, piece in zip(tokens, self.pieces)]
        tokenizer.add_special_tokens(
            [token for token, kind in token_kinds if kind == CONTROL]
        )
        tokenizer.add_tokens(
            [
                AddedToken(token, normalized=False)
                for token, kind in token_kinds
                if kind == USER_DEFINED
            ]
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Metaspace(MARKER, prepend_scheme="never"),
                decoders.ByteFallback(),
            ]
        )
        return tokenizer

    def _name(self, piece_id: int, piece: Piece) -> str:
        """Return the vocabulary token for a piece.

        Unknown and control tokens contain a space so that they never match normalized text.
        """
        if piece.kind == UNKNOWN:
            return self.unknown_surface
        return f"control {piece_id}" if piece.kind == CONTROL else piece.text

    def _merges(self) -> list[tuple[str, str]]:
        """Derive the BPE merge rules from the vocabulary, ordered by descending score.

        SentencePiece breaks ties by merging the leftmost pair, so it keeps extending the most
        recently merged piece. Sorting longer left parts first reproduces this.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        ranked_merges = sorted(
            (-score, -split_pos, text[:split_pos], text[split_pos:])
            for text, score in scores.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in scores and text[split_pos:] in scores
        )
        return [(left, right) for _, _, left, right in ranked_merges]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each protobuf field: an int for varints, otherwise bytes."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        elif wire_type in (1, 2, 5):
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, position = (
                (fixed_size, position)
                if fixed_size
                else _read_varint(message, position)
            )
            value = message[position : position + size]
            position = position + size
        if wire_type not in (0, 1, 2, 5) or position > len(message):
            raise ValueError("this is not a SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, position + index + 1
    raise ValueError("this is not a SentencePiece model")
