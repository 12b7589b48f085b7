"""Finding benchmark items in a corpus, also when words were changed.

An item that may have k words changed is cut into k + 1 pieces. However the edits fall,
one piece stays whole, so looking up the word sequences of a text among the pieces of
all items misses none. Every place found is confirmed by its exact edit distance in words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm.licenses import words_of
from txnscore.llm.near_duplicates import WordHashes
from txnscore.llm.storage import stored
from txnscore.llm.wordgrams import batches_of_texts
from txnscore.sources.tables import read_table

MOST_EDITS = 0.2
# Of longer pieces only so many words are looked up.
_LONGEST_PIECE = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_runs(words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hashes of the runs of 1, 2, ... ``longest`` words that start at each word."""
    runs = np.zeros(len(words), dtype=np.uint64)
    for size in range(1, min(longest, len(words)) + 1):
        runs = (runs[: len(words) - size + 1] + words[size - 1 :]) * _ODD
        runs ^= runs >> np.uint64(29)
        yield runs


def fewest_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The smallest edit distance in words of ``item`` to any stretch of ``text``, and its end."""
    row, along = np.zeros(len(text) + 1, dtype=np.int64), np.arange(len(text) + 1)
    for count, word in enumerate(item, 1):
        changed = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.concatenate([[count], changed])
        row = np.minimum.accumulate(row - along) + along
    end = int(row.argmin())
    return int(row[end]), end


class ItemIndex:
    """The pieces of all items by their hashes, and the search for them in texts.

    Every item within ``most_edits`` is found, whatever ``recall`` asks for.
    """

    def __init__(self, items: list[tuple[int, str]], recall: float, most_edits: float):
        self._hashes = WordHashes()
        self._items = [(number, self._numbers(words_of(text.lower()))) for number, text in items]
        sizes = np.array([len(words) for _, words in self._items], dtype=np.int64)
        self._spare = np.maximum(0, np.minimum((most_edits * sizes + 1e-9).astype(np.int64), sizes - 1))
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for at, (_, words) in enumerate(self._items):
            runs = list(word_runs(words, _LONGEST_PIECE))
            cuts = np.arange(self._spare[at] + 2) * len(words) // (self._spare[at] + 1)
            for first, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if size := min(end - first, _LONGEST_PIECE):
                    pieces.setdefault(size, []).append((int(runs[size - 1][first]), at, first))
        self._pieces = {size: self._table(found) for size, found in pieces.items()}

    @staticmethod
    def _table(pieces: list[tuple[int, int, int]]) -> tuple[np.ndarray, ...]:
        """A quick filter of keys, the sorted keys, and the item and first word of each."""
        keys = np.array([key for key, _, _ in pieces], dtype=np.uint64)
        places = np.array([place for _, *place in pieces], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(1 << max(16, (16 * len(keys)).bit_length()), dtype=bool)
        seen[keys & np.uint64(len(seen) - 1)] = True
        return seen, keys[order], places[order, 0], places[order, 1]

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self._hashes.__getitem__, words), np.uint64, len(words)) | np.uint64(1)

    def _shared(self, laid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces in ``laid``: where each begins there, its item, and its first word in the item."""
        found = [np.zeros((3, 0), dtype=np.int64)]
        for size, runs in enumerate(word_runs(laid, max(self._pieces, default=0)), 1):
            if size not in self._pieces:
                continue
            seen, keys, item, first = self._pieces[size]
            maybe = np.flatnonzero(seen[runs & np.uint64(len(seen) - 1)])
            low = np.searchsorted(keys, runs[maybe], "left")
            times = np.searchsorted(keys, runs[maybe], "right") - low
            piece = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
            found.append(np.stack([np.repeat(maybe, times), item[piece], first[piece]]))
        return tuple(np.concatenate(found, axis=1))

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Finds as ``(text number, item number, first word, last word, edits)``, the best per item."""
        each = [self._numbers(words_of(text.lower())) for text in texts]
        # Zeros, which no word has, keep pieces from being found across two texts.
        gap = np.zeros(1, dtype=np.uint64)
        laid = np.concatenate([gap, *(part for words in each for part in (words, gap))])
        begins = np.cumsum([1, *(len(words) + 1 for words in each)])
        place, item, first = self._shared(laid)
        owner = np.searchsorted(begins, place, "right") - 1
        start = place - begins[owner] - first
        order = np.lexsort((start, item, owner))
        owner, item, start = owner[order], item[order], start[order]
        # Pieces of one item that lie as in the item, but for edits, are confirmed together.
        apart = np.ones(len(order), dtype=bool)
        apart[1:] = (np.diff(owner) != 0) | (np.diff(item) != 0) | (np.diff(start) > self._spare[item[1:]])
        low = np.flatnonzero(apart)
        high = np.append(low[1:], len(order))[: len(low)] - 1
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, at, earliest, latest in np.stack([owner[low], item[low], start[low], start[high]]).T.tolist():
            number, words = self._items[at]
            spare = int(self._spare[at])
            if best.get((text, number), (1,))[0] == 0:
                continue
            begin = max(0, earliest - spare)
            stretch = each[text][begin : latest + len(words) + spare]
            if np.isin(words, stretch).sum() < len(words) - spare:
                continue
            edits, end = fewest_edits(words, stretch)
            if edits <= spare and edits < best.get((text, number), (edits + 1,))[0]:
                best[text, number] = (edits, max(0, begin + end - len(words)), begin + end - 1)
        for (text, number), (edits, begin, end) in best.items():
            yield text, number, begin, end, edits


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    recall: float = 0.99,
    most_edits: float = MOST_EDITS,
    items_per_pass: int = 50_000,
) -> DataFrame:
    """Add ``leaks``, the items found in each text, to every row of ``docs``.

    A leak is an array entry ``item_id, first, last, edits``: words from ``first`` to ``last``
    hold the item with ``edits`` words changed, at most the share ``most_edits`` of the item.
    Every such place counts, so ``recall`` is met whatever it asks for. Items (``item_id, text``)
    of fewer words than one edit needs, four at a share of 0.2, must stand unchanged;
    those without words or id are left out. ``items_per_pass`` of them travel with the tasks at
    a time; a longer list takes several passes, whose finds are stored one after the other. NULL texts and texts without words hold
    nothing; other columns pass through, but one named ``leaks`` is replaced.
    """
    schema = "array<struct<item_id: long, first: long, last: long, edits: int>>"
    known = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    known = known.select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = -(-known.count() // items_per_pass)

    def searcher(listed: list[tuple[int, str]]):
        @F.pandas_udf(schema)
        def search(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(listed, recall, most_edits)
            for texts in parts:
                texts = texts.fillna("").tolist()
                found = [[] for _ in texts]
                for start, end in batches_of_texts(texts):
                    for text, item, first, last, edits in index.search(texts[start:end]):
                        leak = {"item_id": item, "first": first, "last": last, "edits": edits}
                        found[start + text].append(leak)
                yield pd.Series(found)

        return search

    def listed(turn: int) -> list[tuple[int, str]]:
        part = known.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).orderBy("item_id", "text")
        return [(row["item_id"], row["text"]) for row in part.collect()]

    given = [c for c in docs.columns if c != "leaks"]
    nothing = F.array().cast(schema)
    if passes <= 1:
        return docs.select(*given, (searcher(listed(0))("text") if passes else nothing).alias("leaks"))
    key = F.sha2("text", 256).alias("_text_key")
    finds = [
        stored(docs.select(key, F.explode(searcher(listed(turn))("text")).alias("leak")), "leaks")
        for turn in range(passes)
    ]
    found = reduce(DataFrame.union, finds).groupBy("_text_key")
    found = found.agg(F.sort_array(F.collect_set("leak")).alias("_leaks"))
    rows = docs.select(*given, key).join(found, "_text_key", "left")
    return rows.select(*given, F.coalesce("_leaks", nothing).alias("leaks"))


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every ``benchmark`` item found in the ``documents`` table, one row per document and item."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, read_table(spark, source, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
