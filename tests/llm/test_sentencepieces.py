"""Piece ids and decoded texts, against the SentencePiece library on whole texts."""

from __future__ import annotations

import os
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from txnscore.llm.sentencepieces import VOCABULARY, PieceCoder, encode_documents, piece_round_trip, piece_text


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def _random_texts(count: int) -> list[str]:
    """Made-up strings of letters, marks, white space and rare characters."""
    draw = random.Random(5)
    parts = [" ", " ", " ", "  ", "▁", "\n", "\t", " ", "the", "Straße", "é", "日本", "\U0001f600"]
    parts += ["<s>", "</s>", "<0x0A>", "<unk>", "\x00", ".", "''", "1234", "Ａ", "ing", "q", "⁇"]
    return ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(count)]


def test_ids_and_texts_equal_the_librarys(library):
    texts = _random_texts(20_000) + ["", " ", "   ", "x" * 3_000, " " * 50 + "y" + " " * 50]
    # A small table is started afresh many times.
    for characters in (2_000_000, 100):
        coder = PieceCoder(characters=characters)
        encoded = coder.encode(texts)
        for text, ids in zip(texts, encoded):
            numbers = list(struct.unpack(f"<{len(ids) // 4}I", ids))
            assert numbers == library.encode(text, add_bos=True, add_eos=True), repr(text)
            assert coder.decode(ids) == library.decode(numbers), repr(text)


def test_any_ids_decode_as_by_the_library(library):
    draw, coder = random.Random(6), PieceCoder()
    for _ in range(20_000):
        numbers = draw.choices([0, 1, 2, 35, 36, 198, 259, 28705, draw.randrange(32_000)], k=draw.randrange(6))
        assert coder.decode(struct.pack(f"<{len(numbers)}I", *numbers)) == library.decode(numbers), numbers


def test_documents_round_trip(odd_docs, no_docs):
    encoded = encode_documents(odd_docs)
    assert encoded.columns == [*odd_docs.columns, "ids"]
    both = encoded.withColumn("again", piece_text("ids")).withColumn("coded", piece_round_trip("text"))
    for row in both.collect():
        assert row["again"] == row["coded"]["decoded"] == (row["text"] or "")
        assert row["ids"] == row["coded"]["ids"]
    assert encoded.count() == odd_docs.count()
    assert encode_documents(encoded).columns == encoded.columns
    assert encode_documents(no_docs).count() == 0
