"""Encoding texts as SentencePiece ids, and decoding them again.

In the vocabularies served here a piece holds the marks of white space only at its start,
so nothing merges across the start of a marked word. A text's ids are therefore those of
its marked words in turn. Each task keeps a table of the distinct words it has met, has
the SentencePiece library segment each of them once, and joins their ids back by position.
The table stays in the task: shuffling every word of a corpus to segment it only once
anywhere would cost far more than segmenting it again.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm.wordgrams import batches_of_texts
from txnscore.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
MARK = "▁"
_WORD_START = re.compile(r"(?<=[^ ]) ")


def marked_words(text: str) -> list[str]:
    """The words of ``text``, each without the first of the spaces before it.

    A space is put before the text, as the vocabulary does, unless it is empty. Joining
    the words with spaces gives the text back.
    """
    if not text:
        return []
    text = text.replace(MARK, " ")
    if "  " in text or text[0] == " ":
        return _WORD_START.split(text)
    return text.split(" ")


class PieceCoder:
    """Ids of texts as little-endian 32-bit integers, and the texts of such ids.

    At most ``characters`` of distinct words are remembered; then the table starts afresh.
    """

    def __init__(self, path: str | None = None, characters: int = 2_000_000):
        import sentencepiece

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
        self._library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [library.id_to_piece(i) for i in range(library.vocab_size())]
        if any(MARK in name.lstrip(MARK) for name in names):
            raise ValueError(f"pieces of {path} cross the start of a word")
        self._begin, self._end = (struct.pack("<I", i) for i in (library.bos_id(), library.eos_id()))
        self._silent = {i for i in range(len(names)) if library.is_control(i)}
        self._marked = {i for i, name in enumerate(names) if name.startswith(MARK)}
        self._bytes = [self._bytes_of(i, name) for i, name in enumerate(names)]
        # A mark alone cannot be asked for, as it would be the library's own for an empty text.
        self._table = {"": struct.pack("<I", library.piece_to_id(MARK))}
        self._characters = self._room = characters

    def _bytes_of(self, number: int, name: str) -> bytes | None:
        if self._library.is_unknown(number):
            return None
        if self._library.is_byte(number):
            return bytes([int(name[3:5], 16)])
        return b"" if number in self._silent else name.replace(MARK, " ").encode()

    def _learn(self, words: set[str]) -> None:
        """Segment the words that the table lacks."""
        new = list(words.difference(self._table))
        if self._room < 0:
            self._table, self._room = {"": self._table[""]}, self._characters
            new = [word for word in words if word]
        for word, ids in zip(new, self._library.encode(new, num_threads=1)):
            self._table[word] = struct.pack(f"<{len(ids)}I", *ids)
            self._room -= len(word) + 8

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids between the begin and end ids; NULL counts as empty."""
        out = []
        for start, end in batches_of_texts([text or "" for text in texts]):
            each = [marked_words(text or "") for text in texts[start:end]]
            self._learn(set().union(*each))
            find = self._table.__getitem__
            out += [b"".join([self._begin, *map(find, words), self._end]) for words in each]
        return out

    def decode(self, ids: bytes | None) -> str | None:
        """The text of ``ids``: their pieces joined, without the space put before the text."""
        if ids is None:
            return None
        numbers = memoryview(ids).cast("I")
        try:
            text = b"".join(map(self._bytes.__getitem__, numbers)).decode()
        except (TypeError, UnicodeDecodeError):
            # Unknown pieces and broken characters are shown as the library shows them.
            return self._library.decode(list(numbers))
        first = next((i for i in numbers if i not in self._silent), None)
        return text[1:] if first in self._marked else text


def piece_ids(text: Column, tokenizer_path: str | None = None) -> Column:
    """The ids of ``text`` with begin and end ids, as little-endian 32-bit integers in a binary."""

    @F.pandas_udf("binary")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = PieceCoder(tokenizer_path)
        for texts in parts:
            yield pd.Series(coder.encode(texts.tolist()), dtype=object)

    return encode(text)


def piece_text(ids: Column, tokenizer_path: str | None = None) -> Column:
    """The text that ``ids`` stand for, given as :func:`piece_ids` returns them; NULL for NULL."""

    @F.pandas_udf("string")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = PieceCoder(tokenizer_path)
        for each in parts:
            yield pd.Series([coder.decode(ids) for ids in each], dtype=object)

    return decode(ids)


def piece_round_trip(text: Column, tokenizer_path: str | None = None) -> Column:
    """Both results in one pass: a struct of ``ids`` and ``decoded``, the text they stand for."""

    @F.pandas_udf("ids binary, decoded string")
    def code(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = PieceCoder(tokenizer_path)
        for texts in parts:
            ids = coder.encode(texts.tolist())
            yield pd.DataFrame({"ids": ids, "decoded": [coder.decode(each) for each in ids]}, dtype=object)

    return code(text)


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``ids`` to every row of ``docs``: its text as :func:`piece_ids` encodes it.

    A NULL or empty text is the begin and end ids alone. Repeated rows are encoded each;
    other columns pass through, but one named ``ids`` is replaced.
    """
    return docs.withColumn("ids", piece_ids(F.col("text"), tokenizer_path))


def round_trip_digests(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode the ``documents`` table; returns counts and digests of both results."""
    docs = read_table(spark, source, "documents")
    return docs.select("doc_id", piece_round_trip(F.col("text")).alias("coded")).select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
