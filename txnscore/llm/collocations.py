"""Phrases whose words stand together more often than their parts do apart.

Phrases of two words are counted first, then longer ones made of frequent shorter ones.
In each task, words and shorter phrases go by their frequency rank, so the most common
combinations fall into a few square tiles, which are counted by direct address. All other
combinations are sorted and counted. Frequent phrases are then ranked themselves, to be
extended by another word. Between tasks, phrases travel as numbers of their words: small ones
for ranked words, and different ones for each language, so that rows need not name it.

The ranks that tasks know are bounded in number. What is frequent beyond them goes into a
bit table of fixed size: there it can only let through too much, which the exact counts
drop again. Words and phrases are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscore.llm.bittable import bit_table, held
from txnscore.llm.near_duplicates import WordHashes, mixed
from txnscore.llm.storage import stored
from txnscore.sources.tables import read_table

LONGEST, MIN_COUNT, MOST_PHRASES = 4, 30, 2_000
MOST_RANKED = 1 << 17
_TILE, _TILES = 1_024, 16
_UNRANKED = np.int64(1 << 40)
_WORDS_AT_ONCE = 250_000
# A byte that UTF-8 text never holds stands for the end of a run of words.
_BREAK = b"\xff"
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10
)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_and_breaks(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 ``text`` in order, with a break at each punctuation mark or line end."""
    return (text or b"").translate(_PLAIN).replace(_BREAK, b" " + _BREAK + b" ").split()


def _languages_and_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes | None]]:
    """Each row's language and text, one text at a time, so that no batch is held twice."""
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"].cast(pa.large_binary())):
            yield lang.as_py(), text.as_py()


def longer_keys(keys: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of phrases from those of all words but the last, and of the last."""
    return mixed(keys * _ODD + last)


def word_keys(lang: str, hashes: np.ndarray) -> np.ndarray:
    """Keys of words of ``lang`` from their hashes, so that languages share no key; a break's stays zero."""
    language = np.array([xxhash.xxh3_64_intdigest(lang.encode())], dtype=np.uint64)
    return np.where(hashes == 0, hashes, longer_keys(language, hashes))


@dataclass
class Frequent:
    """The frequent words or phrases of one length: ranks of the most frequent, bits for the others."""

    keys: np.ndarray
    ranks: np.ndarray
    sieve: np.ndarray | None

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, ``_UNRANKED`` if it may be frequent without one, else -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        if self.sieve is not None:
            # Zero marks a break and is never part of a phrase.
            found[held(self.sieve, keys) & (keys != 0)] = _UNRANKED
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            same = self.keys[at] == keys
            found[same] = self.ranks[at[same]]
        return found

    def numbers(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What ``find`` returns, and a number for each key: its place from 1, which takes few bytes, or else the key."""
        ranks = self.find(keys)
        return ranks, np.where((ranks >= 0) & (ranks != _UNRANKED), (ranks + 1).view(np.uint64), keys)


def distinct_pairs(first: np.ndarray, last: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct pair of ranks, and how often the pair occurs.

    Tiles that are well filled are counted by direct address, the rest by sorting ``keys``,
    which must differ between pairs.
    """
    near = (first < _TILE * _TILES) & (last < _TILE * _TILES)
    tile = np.where(near, first // _TILE * _TILES + last // _TILE, _TILES**2)
    filled = np.bincount(tile, minlength=_TILES**2 + 1)[: _TILES**2] >= _TILE**2 // 16
    places, counts = [], []
    for number in np.flatnonzero(filled).tolist():
        inside = np.flatnonzero(tile == number)
        code = first[inside] % _TILE * _TILE + last[inside] % _TILE
        times = np.bincount(code, minlength=_TILE**2)
        place = np.empty(_TILE**2, dtype=np.int64)
        place[code] = inside
        met = np.flatnonzero(times)
        places.append(place[met])
        counts.append(times[met])
    rest = np.flatnonzero(~np.append(filled, False)[tile])
    rest = rest[np.argsort(keys[rest])]
    start = np.flatnonzero(np.append(True, np.diff(keys[rest]) != 0)[: len(rest)])
    places.append(rest[start])
    counts.append(np.diff(np.append(start, len(rest))))
    return np.concatenate(places), np.concatenate(counts)


def _count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, n``: all words of each language with their counts."""

    def rows(lang: str, counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {
                "lang": pa.repeat(lang, len(counts)),
                "word": pa.array(counts, pa.binary()).cast(pa.string()),
                "n": np.fromiter(counts.values(), np.int64, len(counts)),
            }
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter[bytes]] = {}
        for lang, text in _languages_and_texts(batches):
            words = seen.setdefault(lang, Counter())
            words.update(words_and_breaks(text))
            words.pop(_BREAK, None)
            if sum(map(len, seen.values())) > 60_000:
                yield from map(rows, seen, seen.values())
                seen.clear()
        yield from map(rows, seen, seen.values())

    found = docs.mapInArrow(count, "lang string, word string, n long")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _count_phrases(docs: DataFrame, shorter: list[Frequent]) -> DataFrame:
    """``w0, w1, ..., n``: phrases one word longer than the longest of ``shorter``, as numbers of their words."""
    size = len(shorter) + 1
    columns = [f"w{at}" for at in range(size)]

    def counted(words: np.ndarray) -> pa.RecordBatch:
        rank, words = shorter[0].numbers(words)
        unit, keys = rank, words
        for length in range(2, size + 1):
            both = np.flatnonzero((unit[:-1] >= 0) & (unit[1:] >= 0))
            keys = longer_keys(keys[:-1], words[length - 1 :])
            if length < size:
                unit = np.full(len(keys), -1, dtype=np.int64)
                unit[both] = shorter[length - 1].find(keys[both])
        place, times = distinct_pairs(unit[both], rank[both + size - 1], keys[both])
        parts = {name: words[both[place] + at].view(np.int64) for at, name in enumerate(columns)}
        return pa.RecordBatch.from_pydict({**parts, "n": times})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, waiting, held_words = WordHashes(), {}, 0
        hashes[_BREAK] = 0
        end = np.zeros(size, dtype=np.uint64)
        for lang, text in _languages_and_texts(batches):
            words = words_and_breaks(text)
            keys = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            waiting.setdefault(lang, []).extend([keys, end])
            held_words += len(words) + size
            if held_words > _WORDS_AT_ONCE:
                yield from stretches(waiting)
                waiting, held_words = {}, 0
        yield from stretches(waiting)

    def stretches(texts: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """Count part by part; a phrase belongs to the part in which it begins."""
        for lang, parts in texts.items():
            words = word_keys(lang, np.concatenate(parts))
            for first in range(0, len(words) - size + 1, _WORDS_AT_ONCE):
                yield counted(words[first : first + _WORDS_AT_ONCE + size - 1])

    schema = f"{', '.join(f'{name} long' for name in columns)}, n long"
    return docs.mapInArrow(count, schema).groupBy(*columns).agg(F.sum("n").alias("n"))


def _keys_of(words: pd.DataFrame) -> np.ndarray:
    """Keys of phrases whose words' keys are the columns of ``words``."""
    columns = [words[name].to_numpy(np.int64).view(np.uint64) for name in words.columns]
    keys = columns[0]
    for last in columns[1:]:
        keys = longer_keys(keys, last)
    return keys


def _ranked(frequent: DataFrame, size: int, most: int) -> Frequent:
    """Rank at most ``most`` of the ``frequent`` phrases; the others become bits."""
    columns = [f"w{at}" for at in range(size)]
    # Steps of about four percent, a thousand at most, find the count from which all can be ranked.
    step = F.floor(F.log2("n") * 16)
    room, least = most, None
    sizes = {row[0]: row[1] for row in frequent.groupBy(step).count().collect()}
    for at in sorted(sizes, reverse=True):
        room -= sizes[at]
        if room < 0:
            break
        least = at
    top = frequent.where(step >= least if least is not None else F.lit(False)).select(*columns, "n").toPandas()
    keys = _keys_of(top.sort_values(["n", *columns], ascending=False)[columns])
    ranks = np.argsort(keys)
    keys = keys[ranks]
    if room >= 0:
        return Frequent(keys, ranks, None)

    @F.pandas_udf("long")
    def key_of(words: pd.DataFrame) -> pd.Series:
        return pd.Series(_keys_of(words).view(np.int64))

    others = frequent if least is None else frequent.where(step < least)
    return Frequent(keys, ranks, bit_table(others.select(key_of(F.struct(*columns)))))


def _frequent_words(words: DataFrame, most_ranked: int) -> tuple[DataFrame, Frequent]:
    """``words`` with their numbers as ``w0``, and what tasks need to find these numbers."""

    @F.pandas_udf("long")
    def key_of(langs: pd.Series, words: pd.Series) -> pd.Series:
        keys = np.zeros(len(words), dtype=np.uint64)
        for lang, at in words.groupby(langs).indices.items():
            own = [xxhash.xxh3_64_intdigest(word.encode()) for word in words.iloc[at]]
            keys[at] = word_keys(lang, np.array(own, dtype=np.uint64))
        return pd.Series(keys.view(np.int64))

    keyed = stored(words.withColumn("w0", key_of("lang", "word")), "frequent-words")
    ranks = _ranked(keyed, 1, most_ranked)

    @F.pandas_udf("long")
    def number_of(keys: pd.Series) -> pd.Series:
        return pd.Series(ranks.numbers(keys.to_numpy(np.int64).view(np.uint64))[1].view(np.int64))

    return stored(keyed.withColumn("w0", number_of("w0")), "numbered-words"), ranks


def frequent_phrases(
    docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, most_ranked: int = MOST_RANKED
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count the words and the frequent phrases of ``docs`` (``text, lang``) in each language.

    Returns all words as ``lang, word, n``; those that occur ``min_count`` times, with their
    numbers, as ``lang, word, n, w0``; and the phrases of 1 to ``longest`` words that occur
    so often as ``words, n``, ``words`` being an array of numbers. A number belongs to a word
    of one language. Overlapping occurrences count; phrases end at punctuation.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(_count_words(texts), "words")
    names, ranked = _frequent_words(words.where(F.col("n") >= min_count), most_ranked)
    phrases, ranks = names.select(F.array("w0").alias("words"), "n"), [ranked]
    for size in range(2, longest + 1):
        frequent = stored(_count_phrases(texts, ranks).where(F.col("n") >= min_count), f"phrases-of-{size}")
        phrases = phrases.union(frequent.select(F.array(*[f"w{at}" for at in range(size)]).alias("words"), "n"))
        if size < longest:
            ranks.append(_ranked(frequent, size, most_ranked))
    return words, names, phrases


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with their weakest cut: ``words, a, l, r, score``."""
    parts = phrases.select(F.col("words").alias("part"), F.col("n").alias("part_n"))
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    cuts = phrases.where(F.size("words") > 1).select("words", F.col("n").alias("a"), cut)
    for name, part in (("l", "slice(words, 1, cut)"), ("r", "slice(words, cut + 1, size(words))")):
        cuts = cuts.withColumn("part", F.expr(part)).join(parts, "part").drop("part")
        cuts = cuts.withColumnRenamed("part_n", name)
    # Decimals keep the product exact beyond 64 bits.
    score = F.expr("(2000000BD * cast(a AS decimal(20, 0))) div cast(l + r AS decimal(20, 0))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("words", "a").agg(weakest).select("words", "a", "weakest.l", "weakest.r", "weakest.score")


def _not_within(phrases: DataFrame, scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` without phrases that mostly occur inside one longer frequent phrase."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> "
        "transform(sequence(1, size(words) - k + 1), at -> slice(words, at, k))))"
    )
    longer = phrases.where(F.size("words") > 2).select(F.explode(inner).alias("words"), "n")
    longer = longer.groupBy("words").agg(F.max("n").alias("within"))
    kept = F.col("within").isNull() | (100 * F.col("within") < percent * F.col("a"))
    return scored.join(longer, "words", "left").where(kept).drop("within")


def mine_collocations(
    docs: DataFrame,
    most: int = MOST_PHRASES,
    longest: int = LONGEST,
    min_count: int = MIN_COUNT,
    within_percent: int = 80,
    most_ranked: int = MOST_RANKED,
) -> DataFrame:
    """The ``most`` strongest phrases of each language of ``docs`` (``text, lang``).

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase occurs ``a`` times, its
    parts at the weakest cut ``l`` and ``r`` times, and the language has ``n`` words. The
    score is the share of both parts' occurrences that belong to the phrase, in millionths.
    Phrases of which ``within_percent`` lie inside one longer phrase are left out. A NULL
    ``lang`` counts as ``und``; NULL and empty texts have no words; repeated rows count
    each; other columns are ignored, and an empty table gives no rows.
    """
    words, names, phrases = frequent_phrases(docs, longest, min_count, most_ranked)
    kept = stored(_not_within(phrases, _scored(phrases), within_percent), "scored-phrases")
    texts = (
        kept.select("words", F.posexplode("words").alias("at", "w0"))
        .join(names.select("lang", "word", "w0"), "w0")
        .groupBy("words")
        .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("named"))
        .select("lang", "words", F.array_join(F.col("named.word"), " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.join(texts, "words").withColumn("rank", F.row_number().over(order).cast("long"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (
        best.where(F.col("rank") <= most)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def corpus_collocations(spark: SparkSession, source: str) -> DataFrame:
    """The strongest phrases of each language in the ``documents`` table."""
    return mine_collocations(read_table(spark, source, "documents"))
