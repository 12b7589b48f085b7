"""Phrases and their scores, against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from txnscore.llm import collocations
from txnscore.llm.collocations import distinct_pairs, frequent_phrases, mine_collocations


def _plain(rows: list[tuple], most: int, min_count: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in counts.items():
        found = []
        frequent = {p: n for p, n in seen.items() if len(p) > 1 and n >= min_count}
        covered = Counter()
        for p, n in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], n)
        for p, a in frequent.items():
            cuts = [(2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if 100 * covered[p] < 80 * a:
                found.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("most_ranked", [1 << 17, 12, 0])
def test_phrases_equal_a_plain_count(spark, monkeypatch, most_ranked):
    # Small tiles, so that direct address and sorting both take part.
    monkeypatch.setattr(collocations, "_TILE", 8)
    draw, rows = random.Random(8), []
    parts = ["The", "the", "of", "New York City", "ÄRGER", "ärger", "no\twhere", "so so so", ".", ",", "\n", "日本", "a"]
    for _ in range(900):
        text = " ".join(draw.choices(parts, weights=range(len(parts), 0, -1), k=draw.randrange(30)))
        rows.append((text, draw.choice(["en", "en", "de", None])))
    rows += [(None, "en"), ("", "fr"), (" \n ", "fr")]
    table = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = mine_collocations(table, most=40, min_count=30, most_ranked=most_ranked)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 40, 30)


def test_tiles_count_as_sorting_does():
    first, last = np.random.default_rng(3).zipf(1.3, (2, 400_000)) % 40_000
    keys = (first * 100_000 + last).astype(np.uint64)
    places, counts = distinct_pairs(first, last, keys)
    known, times = np.unique(keys, return_counts=True)
    order = np.argsort(keys[places])
    assert (keys[places][order] == known).all() and (counts[order] == times).all()


def test_odd_documents(odd_docs, no_docs):
    found = {r["phrase"]: r for r in mine_collocations(odd_docs).collect()}
    assert list(found) == ["word word word word"] and found["word word word word"]["a"] == 29_997
    assert mine_collocations(no_docs).count() == 0


def test_phrases_are_counted_as_small_numbers_of_their_words(spark):
    rows = [("so it is so so", "en"), ("so it is", "de"), ("it is", None)] * 5
    table = spark.createDataFrame(rows, "text string, lang string")
    _, names, phrases = frequent_phrases(table, min_count=5)
    words = {r["w0"]: (r["lang"], r["word"]) for r in names.collect()}
    assert sorted(words) == list(range(1, 9))
    found = {tuple(words[w] for w in r["words"]): r["n"] for r in phrases.collect() if len(r["words"]) == 2}
    en, de = ([(lang, word) for word in ("so", "it", "is")] for lang in ("en", "de"))
    pairs = [en[:2], en[1:], [en[2], en[0]], [en[0], en[0]], de[:2], de[1:], [("und", "it"), ("und", "is")]]
    assert found == {tuple(pair): 5 for pair in pairs}
