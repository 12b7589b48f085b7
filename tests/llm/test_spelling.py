"""Near words and their forms, against comparing every word with every other."""

from __future__ import annotations

import random

from txnscore.llm.spelling import frequent_words, spelling_forms, words_of_documents


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character tells ``a`` from ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for word, n in counts.items():
        near = [other for other in counts if _near(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form = best if best is not None and counts[best] >= 2 * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    return out


def _check(spark, counts: dict[str, int]) -> None:
    found = spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n int")).collect()
    expected = _expected(counts)
    assert {r["word"]: (r["form"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected
    assert len(found) == len(counts)
    for row in found:
        root = row["word"]
        while expected[root][0]:
            root = expected[root][0]
        assert row["root"] == root


def test_forms_equal_a_plain_search(spark, monkeypatch):
    # Few words a task, so that the tries are built in many.
    monkeypatch.setattr("txnscore.llm.spelling._WORDS_PER_TASK", 60)
    draw = random.Random(4)
    words = {"".join(draw.choices("aabé", k=draw.randrange(1, 8))) for _ in range(900)}
    _check(spark, {word: 2 ** draw.randrange(12) for word in words})


def test_long_words_runs_of_one_letter_and_other_alphabets(spark):
    long = "ab" * 4_000
    words = ["a" * k for k in range(1, 9)] + [long, long + "c", "x" + long[1:], long[:500] + long[501:]]
    words += ["日本語", "日本", "日木語", "\U0001f600a", "\U0001f601a", "\U0001f600"]
    _check(spark, {word: 1 + 5 * at % 17 for at, word in enumerate(words)})


def test_words_of_odd_documents(spark, odd_docs, no_docs):
    counts = frequent_words(words_of_documents(odd_docs), min_length=4, min_count=2).collect()
    assert {r["word"]: r["n"] for r in counts} == {
        "word": 30_000, "same": 2, "words": 2, "stand": 2, "here": 2, "twice": 2, "table": 2
    }
    text = spark.createDataFrame([(1, "Éclair éclair ÉCLAIR x÷y")], "doc_id long, text string")
    assert [r["word"] for r in words_of_documents(text).collect()] == ["Éclair", "éclair", "Éclair", "x÷y"]
    assert spelling_forms(frequent_words(words_of_documents(no_docs))).count() == 0
    gaps = spark.createDataFrame([(None, 3), ("", 4), ("alone", 5)], "word string, n long")
    assert [tuple(r) for r in spelling_forms(gaps).collect()] == [("alone", None, "alone", 5, 0, None)]
