"""Language, toxicity, license and benchmark scans on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from txnscore.llm.contamination import ItemIndex, fewest_edits, find_benchmark_items
from txnscore.llm.language import (
    LanguageTagger,
    fit_language_model,
    identify_languages,
    marginals,
    training_sample,
)
from txnscore.llm.licenses import NOTICES, NoticeIndex, license_places, scan_licenses
from txnscore.llm.toxicity import WINDOW, score_toxicity, windows_of

ENDINGS = {"xx": ("ung", "heit", "lich"), "yy": ("tion", "ment", "eau")}


def _text(language: str, seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(
        "".join(draw.choices("abdegklmnorst", k=4)) + draw.choice(ENDINGS[language]) for _ in range(words)
    )


def test_forward_backward_equals_all_paths():
    scores, steps = np.random.default_rng(0).standard_normal((4, 1, 2)), np.array([[0.5, -1], [0.2, 0.7]])
    single, _ = marginals(scores, steps)
    expected = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = sum(scores[t, 0, k] for t, k in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:]))
        for t, k in enumerate(path):
            expected[t, k] += np.exp(weight)
    assert np.allclose(single[:, 0], expected / expected.sum(axis=1, keepdims=True))


def test_languages_of_plain_and_switching_texts(spark, odd_docs, no_docs):
    texts = [(_text(name, seed), name) for seed in range(60) for name in ENDINGS]
    tagger = LanguageTagger(fit_language_model(*map(list, zip(*texts))))
    shares = tagger.shares([_text("xx", 900), _text("yy", 901), _text("xx", 902) + " " + _text("yy", 903), ""])
    assert shares[0, 0] > 0.95 and shares[1, 1] > 0.95 and abs(shares[2, 0] - 0.5) < 0.1
    assert shares[3].sum() == 0
    training = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = identify_languages(odd_docs, training).collect()
    assert {r["doc_id"] for r in found if r["language"] == "und"} == {1, 2, 3}
    assert {r["language"] for r in identify_languages(odd_docs, no_docs).collect()} == {"und"}


def test_language_sample_is_balanced_and_bounded(spark, no_docs):
    rows = [(i % 700, f"text {i % 700}", "yy" if i % 10 else "xx") for i in range(2_100)]
    rows += [(None, "the same", "yy")] * 900 + [(5_000, "", "xx"), (5_001, None, "xx"), (5_002, "no name", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = training_sample(docs, 100, 6)
    assert sample["lang"].value_counts()["yy"] == 50 and 30 <= (sample["lang"] == "xx").sum() <= 50
    assert sample["order"].is_unique and sample["text"].str.len().max() <= 6
    again = training_sample(docs.repartition(7), 100, 6)
    assert again.values.tolist() == sample.values.tolist()
    assert len(training_sample(no_docs, 100, 6)) == 0


def test_windows_cover_every_word():
    counts = np.array([0, 1, WINDOW, WINDOW + 1, 500])
    owner, first = windows_of(counts)
    covered = {(o, w) for o, f in zip(owner, first) for w in range(f, f + WINDOW)}
    before = np.cumsum(counts) - counts
    assert all((t, before[t] + w) in covered for t in range(5) for w in range(counts[t]))


def test_toxicity_is_learned_from_whole_documents(spark, odd_docs, no_docs):
    rows = []
    for i in range(400):
        words = _text("xx" if i % 2 else "yy", i, 90).split()
        if i % 4 == 0:
            for place in range(5 + i % 15, 90, 20):
                words[place] = ("grumpf", "grumpfel", "zwackig")[(i + place) % 3]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen, new = docs.where("doc_id < 300"), docs.where("doc_id >= 300")
    scored = score_toxicity(new.select("doc_id", "text", "toxic"), seen, seen).collect()
    right = sum((r["toxicity"] >= 0.5) == (r["toxic"] == 1) for r in scored)
    assert right / len(scored) >= 0.9
    odd = score_toxicity(odd_docs, seen, seen)
    assert odd.count() == odd_docs.count()
    assert [r["toxicity"] for r in odd.where("doc_id < 4").collect()] == [0, 0, 0]
    assert score_toxicity(no_docs, no_docs, seen.limit(0)).count() == 0


def test_license_phrases_and_close_notices(spark, odd_docs, no_docs):
    notice = NOTICES["mit"].split("\n\n")[0].split()
    close = " ".join(notice[:10] + ["and"] + notice[12:])
    rows = [(1, f"x ALL  rights-Reserved. all rights reserved {close} end"), (2, " ".join(notice[:12]))]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(p["label"], p["first"]) for p in found[0]["phrases"]] == [("reserved", 1), ("reserved", 4)]
    assert [b["label"] for b in found[0]["blocks"]] == ["mit"] and found[0]["blocks"][0]["first"] == 7
    assert found[1]["blocks"] == []
    assert scan_licenses(odd_docs).where(F.size("blocks") > 0).count() == 0
    assert scan_licenses(no_docs).count() == 0


def _plain_blocks(words, notice, containment):
    """Blocks of one paragraph by looking at every stretch of words, without any filter."""
    wanted, stretch = set(notice), len(notice) + len(notice) // 4
    found, best, free = [], None, 0
    for end, word in enumerate(words):
        if word not in wanted:
            continue
        if best and end - best[0] >= stretch:
            found.append(best)
            free, best = best[1] + 1, None
        inside = [i for i in range(max(free, end - stretch + 1), end + 1) if words[i] in wanted]
        share = len({words[i] for i in inside}) / len(wanted)
        if share >= containment - 1e-9 and (best is None or share > best[2]):
            best = (inside[0], end, share)
    return found + [best] * (best is not None)


def test_notice_blocks_equal_a_plain_search():
    draw = random.Random(5)
    letters = [bytes([c]) for c in b"abcdefghijklmnopqrstuvwxyz"]
    blocks = skipped = 0
    for _ in range(1_500):
        parts = [draw.choices(letters, k=draw.randint(1, 14)) for _ in range(3)]
        notices = {"one": b"\n\n".join(map(b" ".join, parts[:2])).decode(), "two": b" ".join(parts[2]).decode()}
        frequency = {letter: draw.randrange(9) for letter in letters}
        index = NoticeIndex(notices, frequency, 0.8)
        words = draw.choices([*letters, b"0"], k=draw.randrange(80)) + draw.choice(parts) + draw.choices(letters, k=9)
        expected = [
            (label, *block) for label, part in zip(("one", "one", "two"), parts) for block in _plain_blocks(words, part, 0.8)
        ]
        assert sorted(index.search(words)) == sorted(expected)
        blocks += len(expected)
        known = [(place, index.rank[word]) for place, word in enumerate(words) if word in index.rank]
        seeds = sum(len(index.postings.get(rank, ())) for _, rank in known)
        skipped += seeds - sum(map(len, index.surroundings(known).values()))
    assert blocks > 1_500 and skipped > 1_500


def test_license_columns_of_a_documents_table(spark, scratch):
    rows = [(1, "Free CC-BY or cc by. All rights reserved"), (2, None), (3, NOTICES["gpl"])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in license_places(spark, scratch).collect()}
    assert found[1] == (9, 3, 1, 6, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert found[2] == (0, 0, None, None, "", "", 0.0)
    assert found[3][1] == 3 and found[3][4:] == ("gpl", "gpl", 1.0)


def test_benchmark_items_are_found_despite_edits(spark, odd_docs, no_docs):
    items = [(i, _text("xx", i, 20 + i)) for i in range(30)] + [(99, "five short words stand here")]
    index = ItemIndex(items, recall=0.99, most_edits=0.2)
    found = 0
    for number, text in items[:-1]:
        words = text.split()
        words[7] = "other"
        del words[13]
        around = f"{_text('yy', number, 33 + number)} %s {_text('yy', 50 + number, 70)}"
        found += number in {leak[1] for leak in index.search([around % " ".join(words)])}
        assert number in {leak[1] for leak in index.search([around % text.upper()])}
    assert found == 30
    assert [leak[1:] for leak in index.search(["so Five short, words stand here now"])] == [(99, 1, 5, 0)]
    assert fewest_edits(np.array([1, 2, 3]), np.array([9, 1, 3, 9])) == (1, 3)
    listed = spark.createDataFrame(items + [(None, "x"), (5, None)], "item_id long, text string")
    assert find_benchmark_items(odd_docs, listed).where(F.size("leaks") > 0).count() == 0
    assert find_benchmark_items(no_docs, listed.limit(0)).count() == 0


def test_long_item_lists_are_searched_in_stored_passes(spark):
    items = spark.createDataFrame([(n, _text("xx", n, 15)) for n in range(6)], "item_id long, text string")
    rows = [(1, _text("xx", 0, 15) + " " + _text("xx", 5, 15)), (2, _text("xx", 3, 15)), (3, None), (2, _text("xx", 3, 15))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_benchmark_items(docs, items, items_per_pass=2)
    assert "ArrowEvalPython" not in found._jdf.queryExecution().executedPlan().toString()
    numbers = [(r["doc_id"], [leak["item_id"] for leak in r["leaks"]]) for r in found.collect()]
    assert sorted(numbers) == [(1, [0, 5]), (2, [3]), (2, [3]), (3, [])]


def test_items_are_found_at_every_allowed_number_of_edits():
    """Passages with words changed, dropped and added at random, against an exact search."""
    draw = random.Random(8)
    items = [(n, _text("xx", 100 + n, 5 + n % 56)) for n in range(224)]
    index = ItemIndex(items, recall=0.99, most_edits=0.2)
    for share in (0.05, 0.1, 0.2):
        for number, text in items:
            words = text.split()
            for _ in range(int(share * len(words))):
                at = draw.randrange(len(words))
                words[at : at + draw.randrange(2)] = draw.choice([[], ["other"]])
            around = _text("yy", number, draw.randrange(40)), _text("yy", 300 + number, 30)
            changed = " ".join([around[0], *words, around[1]])
            numbers = {word: at for at, word in enumerate({*text.split(), *changed.split()})}
            item, whole = (np.array([numbers[w] for w in t.split()]) for t in (text, changed))
            found = {leak[1]: leak[4] for leak in index.search([changed])}
            assert found == {number: fewest_edits(item, whole)[0]}
