"""Every stage of the corpus pipeline, on documents that it must drop, change or keep."""

from __future__ import annotations

import os

import pyarrow as pa

from corpus_pipeline import STAGES, run
from txnscore.llm.batches import ROWS_PER_BATCH

CLASHES = "private string, toxicity double, leaks string, _email string, `row` int, `a.b` string"
ITEM = "which of these seven rivers flows north through the old city before it meets the sea"


def _corpus(spark, scratch):
    """Made-up documents, some of them rude, copied, leaked or with an address."""
    rows = []
    for i in range(240):
        clean = " ".join(f"word{(i * 37 + k * k) % 997}" for k in range(40))
        rows.append((i, f"{clean} you filthy grunk {clean[:40]}" if i % 3 == 0 else clean))
    rows += [(1_000, rows[1][1]), (1_001, f"so {ITEM} they asked"), (1_002, "write to max@firm.example about the seventh boat")]
    rows += [(1_003, None), (1_004, "")]
    extra = ("mine", 0.25, "none", "kept", 7, "dot")
    docs = spark.createDataFrame([(*r, *extra) for r in rows], f"doc_id long, text string, {CLASHES}")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = [(i, int(i % 3 == 0)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    items.write.parquet(os.path.join(scratch, "benchmark.parquet"))
    return docs


def test_stages_keep_the_documents_columns(spark, scratch):
    docs = _corpus(spark, scratch)
    before = {r["doc_id"]: r for r in docs.collect()}
    gone, changed = {}, {}
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        after = {r["doc_id"]: r for r in kept.collect()}
        gone[name] = set(before) - set(after)
        changed[name] = {i for i, row in after.items() if row != before[i]}
    assert {i for i in range(240) if i % 3 == 0} == gone["toxicity"]
    assert gone["near_duplicates"] == {1_000} and gone["decontamination"] == {1_001}
    assert gone["private_data"] == set() and changed.pop("private_data") == {1_002}
    assert not any(changed.values())


def test_the_whole_pipeline_packs_what_is_kept(spark, scratch):
    _corpus(spark, scratch)
    packed = {r["doc_id"] for r in run(spark, scratch).collect()}
    assert packed == {i for i in range(240) if i % 3} | {1_002, 1_003, 1_004}


def test_stages_send_few_texts_at_once_to_python(spark, scratch):
    _corpus(spark, scratch)

    def most_rows(session):
        sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)
        rows = session.range(0, 3_000, 1, 1).mapInArrow(sizes, "n long")
        return max(r["n"] for r in rows.collect())

    for own, expected in ((None, 500), ("700", 700)):
        session = spark.newSession()
        session.conf.set("spark.txnscore.workDir", spark.conf.get("spark.txnscore.workDir"))
        if own:
            session.conf.set(ROWS_PER_BATCH, own)
        docs = session.read.parquet(os.path.join(scratch, "documents.parquet"))
        dict(STAGES)["decontamination"](session, docs, scratch)
        assert most_rows(session) == expected
