"""Finding license notices: fixed phrases, and blocks of text close to a known notice.

Close blocks come from an exact set-similarity join between the paragraphs of all notices
and every stretch of words. The words of the notices are ordered by how often the corpus
uses them. A block that holds the demanded share of a paragraph must hold one of its rarest
words (prefix filter, looked up in one index over all paragraphs), must be long enough
(length filter), and must have enough words around that one which come later in the order
(positional filter). Only the surroundings that pass are counted out.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.sources.tables import read_table

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Widely used public license notices. An empty line separates paragraphs, each of which is
# found by itself.
NOTICES = {
    "apache": """
Licensed under the Apache License, Version 2.0

you may not use this file except in compliance with the License. You may obtain a copy of the
License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
""",
    "bsd": """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met

Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.

Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.

Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
""",
    "cc-by": """
This work is licensed under a Creative Commons Attribution 4.0 International License
""",
    "gpl": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program.
""",
    "mit": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files, to deal in the Software without restriction

including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "mpl": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0

If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/
""",
}
CONTAINMENT = 0.8

# ASCII letters in lower case and digits stay, other ASCII separates words, and all
# bytes of other characters belong to words.
_WORD_BYTES = bytes(
    byte if byte >= 0x80 else ord(chr(byte).lower()) if chr(byte).isalnum() else 0x20
    for byte in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8, ASCII letters in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Paragraph:
    """One paragraph of a notice: the ranks of its distinct words, and what a block must share."""

    def __init__(self, label: str, words: list[bytes], rank: dict[bytes, int], containment: float):
        self.label = label
        self.stretch = len(words) + len(words) // 4
        self.ranks = frozenset(rank[word] for word in words)
        self.needed = int(np.ceil(containment * len(self.ranks) - 1e-9))
        self.prefix = sorted(self.ranks)[: len(self.ranks) - self.needed + 1]

    def blocks(self, shared: list[tuple[int, int]]) -> Iterator[tuple[int, int, float]]:
        """Non-overlapping blocks ``(first word, last word, share held)``, leftmost first.

        ``shared`` lists the ``(place, rank)`` of the paragraph's words in a text.
        """
        block: deque[tuple[int, int]] = deque()
        held: Counter[int] = Counter()
        best: tuple[int, int, float] | None = None
        last = -1
        for place, rank in shared:
            while block and place - block[0][0] >= self.stretch:
                _, gone = block.popleft()
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
            if best and place - best[0] >= self.stretch:
                yield best
                best = None
                block = deque(item for item in block if item[0] > last)
                held = Counter(r for _, r in block)
            block.append((place, rank))
            held[rank] += 1
            if len(held) >= self.needed and (best is None or len(held) / len(self.ranks) > best[2]):
                best = (block[0][0], place, len(held) / len(self.ranks))
                last = place
        if best:
            yield best


class NoticeIndex:
    """All paragraphs of the known notices, found by their rarest words."""

    def __init__(self, notices: dict[str, str], frequency: dict[bytes, int], containment: float):
        texts = [(label, words_of(part)) for label, text in notices.items() for part in text.split("\n\n")]
        vocabulary = {word for _, words in texts for word in words}
        order = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))
        self.rank = {word: rank for rank, word in enumerate(order)}
        self.postings: defaultdict[int, list[Paragraph]] = defaultdict(list)
        for label, words in texts:
            if words:
                paragraph = Paragraph(label, words, self.rank, containment)
                for rank in paragraph.prefix:
                    self.postings[rank].append(paragraph)

    def surroundings(self, known: list[tuple[int, int]]) -> dict[Paragraph, list[tuple[int, int]]]:
        """Ranges of ``known`` that can hold a block of a paragraph, in order of their starts.

        ``known`` lists the ``(place, rank)`` of all indexed words in a text. The rarest word
        that a block shares with its paragraph is in the prefix, and all others it shares
        stand within the paragraph's stretch of it and have higher ranks.
        """
        places = [place for place, _ in known]
        found: defaultdict[Paragraph, list[tuple[int, int]]] = defaultdict(list)
        for place, rank in known:
            for paragraph in self.postings.get(rank, ()):
                start = bisect_right(places, place - paragraph.stretch)
                end = bisect_left(places, place + paragraph.stretch)
                if end - start < paragraph.needed:
                    continue
                if len({r for _, r in known[start:end] if r >= rank}) >= paragraph.needed:
                    found[paragraph].append((start, end))
        return found

    def search(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """``(label, first word, last word, share held)`` of every block in a text."""
        known = [(place, self.rank[word]) for place, word in enumerate(words) if word in self.rank]
        blocks = []
        for paragraph, ranges in self.surroundings(known).items():
            shared, done = [], 0
            for start, end in ranges:
                shared += [item for item in known[max(start, done) : end] if item[1] in paragraph.ranks]
                done = max(done, end)
            blocks += [(paragraph.label, *block) for block in paragraph.blocks(shared)]
        return sorted(blocks, key=lambda block: (block[1], block[2], block[0]))


def word_frequencies(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """In how many texts of the corpus each of the ``wanted`` words occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(wanted.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(seen), "texts": list(seen.values())})

    counted = docs.select("text").mapInPandas(count, "word binary, texts long")
    total = counted.groupBy("word").agg(F.sum("texts").alias("texts"))
    return {bytes(row["word"]): row["texts"] for row in total.collect()}


def scan_licenses(
    docs: DataFrame,
    notices: dict[str, str] | None = None,
    phrases: dict[str, str] | None = None,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """License phrases and notice-like blocks of every document, found over whole texts.

    Returns ``doc_id, n_words, phrases, blocks``: arrays of ``label, first, last`` word
    places, blocks also with the ``share`` of a notice paragraph's distinct words they hold. A
    NULL or empty text has no words and empty arrays; repeated rows are scanned each;
    columns other than ``doc_id`` and ``text`` are ignored. Notices are few and short,
    so they travel with the tasks.
    """
    notices = NOTICES if notices is None else notices
    phrases = PHRASES if phrases is None else phrases
    vocabulary = {word for text in notices.values() for word in words_of(text)}
    frequency = word_frequencies(docs, vocabulary)
    index = NoticeIndex(notices, frequency, containment)
    sought = [
        (b" " + b" ".join(words_of(phrase)) + b" ", label) for phrase, label in phrases.items()
    ]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                words = words_of(text)
                line = b" " + b" ".join(words) + b" "
                places = []
                for phrase, label in sought:
                    at, counted, word = line.find(phrase), 0, 0
                    while at >= 0:
                        word, counted = word + line.count(b" ", counted, at), at
                        last = word + phrase.count(b" ") - 2
                        places.append({"label": label, "first": word, "last": last})
                        at = line.find(phrase, at + 1)
                blocks = [
                    {"label": label, "first": first, "last": last, "share": share}
                    for label, first, last, share in index.search(words)
                ]
                rows.append((doc_id, len(words), places, blocks))
            columns = ["doc_id", "n_words", "phrases", "blocks"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    place = "label: string, first: long, last: long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scan,
        f"doc_id long, n_words long, phrases array<struct<{place}>>, "
        f"blocks array<struct<{place}, share: double>>",
    )


def license_places(spark: SparkSession, source: str) -> DataFrame:
    """License phrases and notices in the ``documents`` table, one row per document."""
    found = scan_licenses(read_table(spark, source, "documents"))
    phrases, blocks = F.col("phrases"), F.col("blocks")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first"]).alias("first_word"),
        F.array_max(phrases["first"]).alias("last_word"),
        joined(phrases["label"]).alias("base_labels"),
        joined(F.concat(phrases["label"], blocks["label"])).alias("labels"),
        F.when(F.size(phrases) > 0, F.lit(1.0))
        .otherwise(F.coalesce(F.array_max(blocks["share"]), F.lit(0.0)))
        .alias("score"),
    )
