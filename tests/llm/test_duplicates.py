"""Groups of near-duplicate texts and vectors, against comparing all pairs."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np

from txnscore.llm.components import connected_components
from txnscore.llm.embeddings import link_vectors
from txnscore.llm.near_duplicates import deduplicated, group_documents, super_minhash


def _groups(ids, linked):
    """The smallest id that each id reaches, by brute force."""
    least = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)


def test_signatures_estimate_similarity():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 700).astype(np.uint64)
    for size in (20, 500):
        first, second = super_minhash(hashes[:size]), super_minhash(hashes[size // 5 : size + size // 5])
        assert abs((first == second).mean() - 2 / 3) < 0.15
    assert np.isinf(super_minhash(hashes[:0])).all()


def test_documents_group_as_by_all_pairs(spark):
    words, rows = random.Random(3), []
    for group in range(12):
        base = [f"w{words.randrange(900)}" for _ in range(80)]
        for copy in range(1 + group % 5 * 3):
            text = list(base)
            for _ in range(copy % 4):
                text[words.randrange(80)] = "changed"
            rows.append((len(rows), " ".join(text)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(76)} for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for small_bucket in (32, 2):
        found = group_documents(table, small_bucket).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == _groups(list(sets), linked)
        assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in found)


def test_groups_around_one_template_are_told_apart(spark):
    """Texts that share buckets with an unlike, smallest one are still linked with each other."""
    common, rows = [f"c{i}" for i in range(100)], []
    for group in range(12):
        own = [f"g{group}x{i}" for i in range(24)]
        for copy in range(1 + group % 3):
            rows.append((len(rows), " ".join([*common, *own[: 24 - copy]])))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for small_bucket in (32, 2):
        found = group_documents(table, small_bucket).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == _groups(list(sets), linked)


def test_odd_documents_link_with_nothing(odd_docs, no_docs):
    found = group_documents(odd_docs).collect()
    assert len(found) == odd_docs.count() and all(r["kept"] for r in found)
    kept = deduplicated(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 1
    assert deduplicated(no_docs).count() == 0


def test_vectors_link_as_by_all_pairs(spark):
    random_ = np.random.default_rng(4)
    base = random_.standard_normal((30, 16))
    vectors = np.concatenate([base, base[:12] + 0.08 * random_.standard_normal((12, 16)), base[:3] * 2])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, []]
    rows += [(100 + i, v) for i, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    groups = _groups(range(len(vectors)), np.argwhere(near).tolist())
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in link_vectors(table, vectors_per_cell=10).collect()}
    assert len(found) == len(rows)
    for i in range(len(vectors)):
        assert (found[i]["n_links"], found[i]["component_id"]) == (near[i].sum() - 1, groups[i])
    assert all(found[100 + i]["n_links"] == 0 and found[100 + i]["kept"] for i in range(len(odd)))
    assert link_vectors(table.limit(0)).count() == 0


def test_vectors_link_across_cells_along_one_direction(spark):
    """Neighbours that differ only along the line between two centres, in 64 dimensions."""
    random_ = np.random.default_rng(6)
    turn = np.linspace(0, np.pi / 2, 60)
    vectors = 0.002 * random_.standard_normal((60, 64))
    vectors[:, 0] += np.cos(turn)
    vectors[:, 1] += np.sin(turn)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in link_vectors(table, vectors_per_cell=20).collect()}
    assert found == dict(enumerate(links.tolist()))


def test_vectors_are_stored_once_however_many_cells_they_border(spark, scratch):
    """In 64 dimensions most vectors lie close to the border of many cells."""
    vectors = np.random.default_rng(8).standard_normal((3_000, 64)).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    before = spark.conf.get("spark.txnscore.workDir")
    spark.conf.set("spark.txnscore.workDir", scratch)
    try:
        assert link_vectors(table, vectors_per_cell=100).where("n_links = 0").count() == len(vectors)
    finally:
        spark.conf.set("spark.txnscore.workDir", before)
    written = sum(path.stat().st_size for path in Path(scratch).rglob("*.parquet"))
    assert written < 2 * vectors.nbytes


def test_dropping_near_duplicates_moves_no_text(spark):
    """The ids to drop are sent to the documents even if the table of all groups is large."""
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(6))) for i in range(4_000)]
    rows += [(4_000 + i, rows[i][1]) for i in range(5)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8000")
    try:
        kept = deduplicated(spark.createDataFrame(rows, "doc_id long, text string"))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert kept.count() == 4_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
