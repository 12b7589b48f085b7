"""Packing tokenised documents into fixed-length training sequences.

Documents become token pieces of at most one sequence. The histogram of piece
lengths, which has at most ``sequence_length`` bins whatever the corpus, is all
that reaches the driver. There, patterns of two to four lengths that fill a
sequence exactly are enumerated, their repeat counts are fitted to the histogram
by non-negative least squares and rounded, and what is left is packed best fit
first. Every piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import bisect
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm.batches import rows_of
from txnscore.llm.storage import numbered, stored
from txnscore.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
_CACHED_WORDS = 200_000
_BYTES_AT_ONCE = 4_000_000


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit integers, remembering the ids of words.

    The vocabulary never merges across a space or a line feed, so a text's ids are
    those of its space-separated words in turn. Printable Latin words go through a
    byte-pair merger that is several times faster than the tokenizer's whole chain;
    it reads the same vocabulary with a NUL byte as the mark of a word's end. All
    other words go through the tokenizer itself.
    """

    def __init__(self, path: str | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
        self._tokenizer = Tokenizer.from_file(path)
        self._parts = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
        ).findall
        merges = {}
        byte_of = byte_letters()
        for token, number in self._tokenizer.get_vocab(with_added_tokens=False).items():
            word = token.removesuffix("</w>")
            end = b"" if word == token else b"\0"
            merges[bytes(byte_of[c] for c in word) + end] = number
        self._merger = tiktoken.Encoding(
            "words", pat_str=r"[^\x00]*\x00", mergeable_ranks=merges, special_tokens={}
        ).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        latin, lower = word.isascii() or max(word) < "\u0250", word.lower()
        if latin and lower.isalpha():
            ids = self._packed(self._merger(lower + "\0"))
        elif latin and word[-1:] in (".", ",") and lower[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif latin and word.isprintable() and "<|" not in word:
            ids = self._packed(self._merger("\0".join([*self._parts(lower), ""])))
        else:
            ids = self._packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) < _CACHED_WORDS:
            self[word] = ids
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_pieces(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Cut each document's tokens into pieces: ``doc_id, piece, start, length, ids_crc32, ids``.

    Every document ends with the end-of-document id; a NULL or empty text is that id
    alone. Only documents longer than a sequence are cut, into full pieces and a rest.
    ``ids`` holds little-endian 32-bit token ids and is left out unless ``with_ids``.
    """
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
    step = 4 * sequence_length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows, held = WordEncoder(tokenizer_path), [], 0
        for doc_id, text in rows_of(batches):
            ids = encoder.encode(text or "") + end
            for piece, at in enumerate(range(0, len(ids), step)):
                part = ids[at : at + step]
                row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                rows.append((*row, part) if with_ids else row)
                held += len(part)
                if held >= _BYTES_AT_ONCE:
                    yield table(rows)
                    rows, held = [], 0
        if rows:
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(cut, schema + ", ids binary" * with_ids)


def length_patterns(counts: np.ndarray, partners: int = 24) -> np.ndarray:
    """Patterns of two to four available lengths that fill a sequence exactly.

    ``counts[n]`` is the number of pieces of length n. One row per pattern, largest
    length first, padded with 0. Each length is tried with up to ``partners`` evenly
    spread second lengths; what remains is filled by one length or two equal ones.
    """
    full = len(counts) - 1
    lengths = np.flatnonzero(counts[:full])
    found = []
    for first in lengths[::-1].tolist():
        rest = full - first
        if rest <= first and counts[rest]:
            found.append((first, rest, 0, 0))
        seconds = lengths[(lengths <= first) & (lengths < rest)]
        if len(seconds) > partners:
            seconds = seconds[np.linspace(0, len(seconds) - 1, partners).astype(int)]
        for second in seconds.tolist():
            third = rest - second
            if third <= second and counts[third]:
                found.append((first, second, third, 0))
            if third % 2 == 0 and third // 2 <= second and counts[third // 2]:
                found.append((first, second, third // 2, third // 2))
    return np.array(found, dtype=np.int64).reshape(-1, 4)


def fitted_repeats(counts: np.ndarray, patterns: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to ``counts`` by least squares.

    Multiplicative updates keep every count non-negative and need only sums over the
    four entries of each pattern.
    """
    real = patterns > 0
    wanted = (counts[patterns] * real).sum(axis=1).astype(float)
    repeats = np.full(len(patterns), counts.sum() / max(1, 3 * len(patterns)))
    for _ in range(rounds):
        weights = np.repeat(repeats, 4)[real.ravel()]
        packed = np.bincount(patterns[real], weights=weights, minlength=len(counts))
        repeats *= wanted / np.maximum((packed[patterns] * real).sum(axis=1), 1e-12)
    return repeats


def pack_lengths(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack pieces of known lengths: ``(lengths in one sequence, number of such sequences)``.

    ``counts[n]`` is the number of pieces of length n, up to the sequence length.
    """
    left = counts.astype(np.int64).copy()
    full = len(left) - 1
    packed = [((full,), int(left[full]))] if left[full] else []
    left[full] = 0
    patterns = length_patterns(left)
    if len(patterns):
        total = np.concatenate([[0.0], np.cumsum(fitted_repeats(left, patterns))])
        repeats = np.diff(np.floor(total + 0.5)).astype(np.int64)
        for at in np.flatnonzero(repeats).tolist():
            lengths = tuple(n for n in patterns[at].tolist() if n)
            times = min(int(repeats[at]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if times:
                packed.append((lengths, times))
                for n in lengths:
                    left[n] -= times
    return packed + best_fit(left)


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit-decreasing packing of a histogram, moving equal sequences together."""
    full = len(counts) - 1
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], times: int, room: int) -> None:
        if room not in by_room:
            by_room[room] = []
            bisect.insort(rooms, room)
        by_room[room].append((lengths, times))

    for length in np.flatnonzero(counts)[::-1].tolist():
        waiting = int(counts[length])
        while waiting:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fit = min(full // length, waiting)
                put((length,) * fit, waiting // fit, full - fit * length)
                waiting %= fit
                continue
            room = rooms[at]
            lengths, times = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            used = min(times, waiting)
            put((*lengths, length), used, room - length)
            if used < times:
                put(lengths, times - used, room)
            waiting -= used
    return [group for groups in by_room.values() for group in groups]


def pack_documents(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Place every token piece of ``docs`` in a sequence of at most ``sequence_length`` tokens.

    Adds ``sequence_id`` and ``offset`` to the rows of :func:`token_pieces`. Offsets
    are gapless from 0 within a sequence. An empty table gives no rows; repeated
    rows are packed once each; columns other than ``doc_id`` and ``text`` are ignored.
    """
    pieces = token_pieces(docs, sequence_length, tokenizer_path, with_ids)
    pieces = stored(pieces.withColumn("piece_row", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(sequence_length + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]

    spans, used, sequence = [], np.zeros(sequence_length + 1, dtype=np.int64), 0
    for lengths, times in pack_lengths(counts):
        offset = 0
        for length in lengths:
            spans.append((length, int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    places = np.array(sorted(spans), dtype=np.int64).reshape(-1, 4)
    starts = places[:, 0] * (1 << 48) + places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, length.to_numpy() * (1 << 48) + rank.to_numpy(), "right") - 1
        first = places[at]
        return pd.DataFrame(
            {"sequence_id": first[:, 2] + rank.to_numpy() - first[:, 1], "offset": first[:, 3]}
        )

    ranked = numbered(pieces, "length", "piece_row", "rank")
    kept = [c for c in pieces.columns if c != "piece_row"]
    return ranked.withColumn("place", place("length", "rank")).select(*kept, "place.*")


def pack_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Pack the ``documents`` table; returns where each piece lies, without its tokens."""
    return pack_documents(read_table(spark, source, "documents"), with_ids=False)
