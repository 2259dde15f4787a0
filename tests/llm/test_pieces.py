"""Tests for the Unigram tokenizer using SentencePiece, brute-force search and round trips."""

import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from scorewire.llm.double_array import DoubleArrayTrie
from scorewire.llm.pieces import Vocabulary, decode_documents, encode_documents
from tests.compare import assert_rows
from tests.llm.corpus import (
    as_utf8,
    create_df_with_conflicting_columns,
    create_df,
    get_physical_plan,
    generate_text,
)

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece model with synthetic pieces, byte fallback and no normalization."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    byte_fallback = b"\x98\x02\x01"
    keep_whitespace = b"\x20\x00"
    return b"".join(
        [
            encode_piece("<unk>", 0, UNKNOWN),
            encode_piece("<s>", 0, CONTROL),
            encode_piece("</s>", 0, CONTROL),
        ]
        + [encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]
        + [encode_piece(text, score, NORMAL) for text, score in scores.items()]
        + [
            encode_field(2, byte_fallback),
            encode_field(3, encode_field(1, b"identity") + keep_whitespace),
        ]
    )


def test_trie_finds_all_keys_at_every_position():
    rng = random.Random(0)
    keys = sorted(
        {bytes(rng.choices(b"\0ab\xff", k=rng.randint(1, 6))) for _ in range(500)}
    )
    data = bytes(rng.choices(b"\0ab\xffz", k=400))
    trie = DoubleArrayTrie({key: key_id for key_id, key in enumerate(keys)})
    matches_by_length = trie.prefixes(
        np.frombuffer(data, np.uint8), np.arange(390), np.full(390, 390)
    )
    assert {match for matches in matches_by_length for match in zip(*matches)} == {
        (start, start + len(key), key_id)
        for key_id, key in enumerate(keys)
        for start in range(390)
        if data.startswith(key, start, 390)
    }


@pytest.mark.parametrize(
    "letters", ["abcé語", "abcé語▁"], ids=["within_words", "across_words"]
)
def test_token_ids_match_sentencepiece(tmp_path, letters):
    rng = random.Random(0)
    subwords = ["".join(rng.choices(letters, k=rng.randint(2, 4))) for _ in range(150)]
    pieces = [
        "▁",
        "▁▁",
        "a",
        "b",
        "é",
        *subwords,
        *(f"▁{text}" for text in subwords[:40]),
    ]
    # Multiples of 0.5 sum without floating-point error and produce frequent ties.
    model = build_unigram_model({text: -rng.randint(2, 9) / 2 for text in pieces})
    (tmp_path / "made-up.model").write_bytes(model)
    texts = [
        "".join(rng.choices("aabbcé語😀 \n", k=rng.randrange(60))) for _ in range(2000)
    ]
    encoded = Vocabulary.load(str(tmp_path / "made-up.model")).encode(as_utf8(texts))
    assert encoded.to_pylist() == SentencePieceProcessor(model_proto=model).encode(
        texts
    )


def test_ranked_vocabulary_encodes_common_words_as_single_tokens(vocabulary):
    (ids,) = vocabulary.encode(as_utf8(["the information about people"])).to_pylist()
    assert len(ids) == 4


@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text("▁ <s>/\n\0a"), max_size=5))
def test_arbitrary_text_round_trips(vocabulary, texts):
    assert vocabulary.decode(vocabulary.encode(as_utf8(texts))).equals(as_utf8(texts))


def test_edge_case_rows_round_trip_through_spark(spark, vocabulary):
    texts = [None, "", " ", "a▁b", "<s>", "twice", "twice"]
    texts += ["=" * 5000, generate_text(random.Random(0), 10**5)]
    rows = [(None if i == 3 else i // 2, text) for i, text in enumerate(texts)]
    encoded_df = encode_documents(
        create_df_with_conflicting_columns(spark, rows), vocabulary
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    decoded_df = decode_documents(encoded_df.drop("text"), vocabulary).selectExpr(
        "doc_id",
        "text",
        "round_trips",
        "n_tokens > 0",
        "array_contains(token_ids, 1)",
        "`a.b`",
    )
    assert_rows(
        decoded_df,
        [(doc_id, text or "", True, bool(text), False, "a.b") for doc_id, text in rows],
    )


def test_decodes_control_and_invalid_token_ids(spark, vocabulary):
    letter_id, invalid_byte_id = (int(vocabulary.byte_ids[byte]) for byte in b"x\xff")
    expected = [(None, ""), ([1, letter_id, 2], "x")]
    expected += [([letter_id, -1, None], "x ⁇  ⁇ "), ([invalid_byte_id], "�")]
    tokens_df = create_df(
        spark, [(ids,) for ids, _ in expected], "token_ids array<int>"
    )
    assert_rows(decode_documents(tokens_df, vocabulary), expected)


def test_empty_input_returns_empty_output(spark, vocabulary):
    assert decode_documents(
        encode_documents(create_df(spark, []), vocabulary), vocabulary
    ).isEmpty()
