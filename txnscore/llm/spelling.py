"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character tells them apart. All
words share one trie read forwards and one read backwards, whose nodes are numbered. What
is left of a word without one character is then a pair of integers, the node before the
gap and the node after it. Words that are near meet in such a pair: a replaced character
leaves the same pair in both, an inserted one leaves the pair of the shorter word. The
tries are built in sorted runs of words that begin, or end, alike, so no task holds a whole
trie, and words that share no node with others drop out early.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.storage import stored

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 5, 3
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words with the same first characters are numbered together; shorter beginnings name themselves.
_TOGETHER = 3
_WORDS_PER_TASK = 20_000
# What an entry of the pair dictionary stands for. Of equal neighbouring characters only
# the first gap counts as a deletion, so that each shorter word is met once.
_WHOLE, _REPLACED, _REPLACED_OR_DELETED = 0, 1, 2


def words_of_documents(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in ``text``, A-Z in lower case: ``doc_id, word`` per occurrence."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    return docs.select("doc_id", runs.alias("word")).withColumn(
        "word", F.translate("word", _CAPITALS, _CAPITALS.lower())
    )


def frequent_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for words of at least ``min_length`` characters that occur ``min_count`` times."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class TrieNumbers:
    """Numbers for the trie nodes of words that arrive in order."""

    def __init__(self, first: int):
        self._next, self._word, self._path = first, "", [-1]

    def add(self, word: str) -> tuple[list[int], int]:
        """The nodes from the root to ``word``, and how many characters it shares with the word before."""
        common = len(os.path.commonprefix([self._word, word]))
        path = self._path[: common + 1]
        for depth in range(common + 1, min(len(word) + 1, _TOGETHER)):
            path.append((path[-1] << 21) - ord(word[depth - 1]) - 1)
        new = len(word) + 1 - len(path)
        path.extend(range(self._next, self._next + new))
        self._next += new
        self._word, self._path = word, path
        return path, common


def _with_next(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Numbers the tries of ``rows``, whose first value is the word: ``(row, nodes, shared)``.

    ``shared`` is the most characters that the word has in common with any other one.
    """
    task = TaskContext.get()
    trie = TrieNumbers((task.partitionId() if task else 0) << 40)
    waiting = None
    for row in rows:
        nodes, common = trie.add(row[0])
        if waiting:
            yield (*waiting[:2], max(waiting[2], common))
        waiting = (row, nodes, max(common, _TOGETHER - 1))
    if waiting:
        yield waiting


def _frames(rows: Iterator[tuple], columns: list[str], values: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """``rows`` in frames that hold about so many values."""
    part, held = [], 0
    for row, size in rows:
        part.append(row)
        held += size
        if held >= values:
            yield pd.DataFrame(part, columns=columns)
            part, held = [], 0
    yield pd.DataFrame(part, columns=columns)


def _together(rows: DataFrame, word: str, tasks: int) -> DataFrame:
    """``rows`` in order of ``word``, with equal beginnings in one task."""
    return rows.repartitionByRange(tasks, F.substring(word, 1, _TOGETHER)).sortWithinPartitions(word)


def numbered_words(words: DataFrame) -> DataFrame:
    """Number distinct ``words`` (``word, n``) and the trie nodes of their beginnings.

    Adds ``word_id``, which grows in code-point order, ``nodes`` from the root to the whole
    word, and ``shared``, the longest beginning that another word may have.
    """

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId() << 40
        rows = (row for batch in batches for row in zip(batch["word"], batch["n"]))
        found = (
            ((*row, task + at, nodes, shared), len(nodes))
            for at, (row, nodes, shared) in enumerate(_with_next(rows))
        )
        yield from _frames(found, ["word", "n", "word_id", "nodes", "shared"])

    tasks = max(1, math.ceil(words.count() / _WORDS_PER_TASK))
    return _together(words.select("word", "n"), "word", tasks).mapInPandas(
        number, "word string, n long, word_id long, nodes array<long>, shared int"
    )


def node_pairs(numbered: DataFrame) -> DataFrame:
    """The pair dictionary of :func:`numbered_words`: ``left, right, word_id, n, role``.

    Holds each word's pairs without one character and its whole pairs, as far as both nodes
    of a pair are shared with other words.
    """

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["backwards", "n", "word_id", "nodes", "shared"]
        rows = (row for batch in batches for row in zip(*(batch[c] for c in columns)))

        def entries() -> Iterator[tuple]:
            for (word, n, word_id, before, deepest), after, shared in _with_next(rows):
                size = len(word)
                for at in range(max(0, size - 1 - shared), min(deepest, size - 1) + 1):
                    # ``word`` is reversed here: the character after the gap's left side.
                    first = at == 0 or word[size - 1 - at] != word[size - at]
                    role = _REPLACED_OR_DELETED if first else _REPLACED
                    yield (before[at], after[size - 1 - at], word_id, n, role), 5
                for at in range(max(0, size - shared), min(deepest, size) + 1):
                    yield (before[at], after[size - at], word_id, n, _WHOLE), 5

        yield from _frames(entries(), ["left", "right", "word_id", "n", "role"])

    tasks = max(1, math.ceil(numbered.count() / _WORDS_PER_TASK))
    rows = numbered.withColumn("backwards", F.reverse("word")).drop("word")
    return _together(rows, "backwards", tasks).mapInPandas(
        pair, "left long, right long, word_id long, n long, role int"
    )


def near_words(pairs: DataFrame) -> DataFrame:
    """For each word that has near ones: ``word_id, n_near, best``.

    ``best`` holds the most frequent near word, the first in code-point order among equals,
    as ``less`` (its count, negated) and ``id``. A pair of nodes holds at most one word for
    each character of the alphabet, and words are compared with the pair's best, not with
    each other.
    """
    group = Window.partitionBy("left", "right")
    order = group.orderBy(F.col("role") == _WHOLE, "choice")
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    choice = F.struct((-F.col("n")).alias("less"), F.col("word_id").alias("id"))
    role = F.col("role")
    gap, deleted = role != _WHOLE, role == _REPLACED_OR_DELETED
    met = pairs.withColumn("choice", choice).select(
        "word_id",
        "role",
        F.count_if(gap).over(group).alias("gaps"),
        F.count_if(deleted).over(group).alias("longer"),
        F.min(F.when(role == _WHOLE, F.col("choice"))).over(group).alias("shorter"),
        F.min(F.when(deleted, F.col("choice"))).over(group).alias("best_longer"),
        F.row_number().over(order).alias("place"),
        F.first("choice").over(everyone).alias("first"),
        F.nth_value("choice", 2).over(everyone).alias("second"),
    )
    replaced = F.when(F.col("gaps") > 1, F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("first")))
    shorter = F.when(deleted, F.col("shorter"))
    return (
        met.select(
            "word_id",
            F.when(gap, F.col("gaps") - 1 + shorter.isNotNull().cast("int")).otherwise(F.col("longer")).alias("near"),
            F.when(gap, F.least(replaced, shorter)).otherwise(F.col("best_longer")).alias("best"),
        )
        .where(F.col("near") > 0)
        .groupBy("word_id")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word_id, form_id`` to the last form: ``word_id, root_id``.

    Each pass doubles the steps taken. Counts at least double with every form, so chains are short.
    """
    reached = forms.select("word_id", F.col("form_id").alias("root_id"))
    while True:
        ahead = reached.select(F.col("word_id").alias("root_id"), F.col("root_id").alias("further"))
        reached = stored(reached.join(ahead, "root_id", "left").select("word_id", "root_id", "further"), "roots")
        if reached.where(F.col("further").isNotNull()).isEmpty():
            return reached.select("word_id", "root_id")
        reached = reached.select("word_id", F.coalesce("further", "root_id").alias("root_id"))


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual form of each of ``words`` (``word, n``, each word once).

    Returns ``word, form, root, n, n_near, form_n``. ``form`` is the most frequent near
    word if it occurs at least ``times`` as often as the word, else NULL; ``root`` follows
    forms to the last one, and is the word itself if it has none. Empty and NULL words are
    left out, other columns are ignored, and an empty table gives no rows.
    """
    counted = stored(words.where(F.length("word") > 0).select("word", F.col("n").cast("long").alias("n")), "words")
    numbered = stored(numbered_words(counted), "numbered-words")
    near = stored(near_words(node_pairs(numbered)), "near-words")
    form_n = -F.col("best.less")
    known = numbered.select("word_id", "word", "n")
    named = known.join(near, "word_id", "left").select(
        "word_id",
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form_n >= times * F.col("n"), F.col("best.id")).alias("form_id"),
        F.when(form_n >= times * F.col("n"), form_n).alias("form_n"),
    )
    named = stored(named, "forms")
    roots = _roots(named.where(F.col("form_id").isNotNull()))
    names = known.select(F.col("word_id").alias("form_id"), F.col("word").alias("form"))
    return (
        named.join(roots, "word_id", "left")
        .join(names, "form_id", "left")
        .join(names.toDF("root_id", "root"), "root_id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
