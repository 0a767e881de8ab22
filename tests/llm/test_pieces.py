from __future__ import annotations

import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from roadpulse.llm import piece_model
from roadpulse.llm.pieces import PieceCodec
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text

TEXT_FRAGMENTS = [
    "the",
    "re",
    "a",
    "t",
    " ",
    " ",
    "   ",
    "\n",
    "é",
    "漢",
    "🦊",
    "42",
    "<s>",
    "<0x41>",
    "<unk>",
]


def field(number: int, message: bytes) -> bytes:
    size, varint_prefix = len(message), b""
    while size >= 0x80:
        varint_prefix = varint_prefix + bytes([size & 0x7F | 0x80])
        size = size >> 7
    return bytes([number << 3 | 2]) + varint_prefix + bytes([size]) + message


def build_unigram_model(byte_fallback: bool, normalizer_spec: bytes = b"") -> bytes:
    """Build a serialized SentencePiece unigram model with a small synthetic vocabulary."""
    rng = random.Random(1)
    normal_pieces = [
        "▁",
        "▁the",
        "▁a",
        "the",
        "there",
        "re",
        "at",
        "▁t",
        *"thera<>s0x41",
    ]
    pieces = [("<unk>", 0, piece_model.UNKNOWN), ("<s>", 0, piece_model.CONTROL)]
    pieces += [("42", 0, piece_model.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0, piece_model.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, -rng.uniform(2, 9), piece_model.NORMAL) for text in normal_pieces]
    entries = [
        field(
            1,
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in pieces
    ]
    trainer_spec = b"\x18\x01\x98\x02" + bytes([byte_fallback])
    return b"".join(entries) + field(2, trainer_spec) + field(3, normalizer_spec)


def assert_matches_reference(spark, codec, texts):
    reference = SentencePieceProcessor(model_proto=codec.proto)
    encoded_df = codec.encode(make_documents(spark, enumerate(texts)))
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode(text), repr(text)
        assert row.decoded == reference.decode(row.ids), repr(text)
        assert row.n_tokens == len(row.ids) and row.parity
        assert row.round_trip == (row.decoded == text)
    return rows


def random_texts(extra_fragments=()):
    rng = random.Random(7)
    return [
        "".join(rng.choices([*TEXT_FRAGMENTS, *extra_fragments], k=rng.randrange(30)))
        for _ in range(300)
    ]


def test_bpe_model_matches_sentencepiece_and_round_trips(spark):
    whitespace_texts = [
        f"a{' ' * size}{suffix}" for size in range(50) for suffix in ("the", "漢", "")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(),
        *whitespace_texts,
        generate_text(1, 200_000),
        "a▁literal ▁ marker",
    ]
    rows = assert_matches_reference(spark, PieceCodec.load(), texts)
    assert [row.doc_id for row in rows if not row.round_trip] == [len(texts) - 1]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_models_match_sentencepiece(spark, byte_fallback):
    codec = PieceCodec(build_unigram_model(byte_fallback))
    assert_matches_reference(spark, codec, EDGE_CASE_TEXTS + random_texts())


def test_charsmap_normalization_matches_sentencepiece(spark):
    spec = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    whitespace_flags = b"\x18\x01\x20\x01\x28\x01"
    codec = PieceCodec(build_unigram_model(True, spec + whitespace_flags))
    assert_matches_reference(spark, codec, random_texts(["ｔｈｅ", "ﬁ", "　", "①"]))


def test_reports_parity_mismatch(spark):
    # SentencePiece breaks score ties by merging the leftmost pair, which a merge list cannot express.
    pieces = [
        ("<unk>", piece_model.UNKNOWN),
        *[(text, 1) for text in ("▁", "a", "b", "ab", "ba")],
    ]
    proto = b"".join(
        field(1, field(1, t.encode()) + bytes([0x18, piece_type]))
        for t, piece_type in pieces
    )
    codec = PieceCodec(proto + field(2, b"\x18\x02"))
    encoded_df = codec.encode(make_documents(spark, [(1, "ab"), (2, "bab")]))
    assert [row.parity for row in encoded_df.collect()] == [True, False]


def test_handles_edge_case_ids_and_rows(spark):
    codec = PieceCodec.load()
    id_lists = [None, [], [1, 272, 2], [272, None, 99_999], [3 + 0xFF]]
    ids_df = spark.createDataFrame(zip(id_lists), "ids array<int>")
    decoded = [row[0] for row in ids_df.select(codec.decode("ids")).collect()]
    assert decoded == ["", "", "the", "the ⁇  ⁇ ", "\N{REPLACEMENT CHARACTER}"]
    duplicates_df = codec.encode(
        make_documents(spark, [(None, "the"), (1, "the"), (1, "the")])
    )
    assert [row[:2] for row in duplicates_df.collect()] == [
        (None, [272]),
        (1, [272]),
        (1, [272]),
    ]
    assert codec.encode(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        piece_model.PieceModel.parse(codec.proto[:1001])
