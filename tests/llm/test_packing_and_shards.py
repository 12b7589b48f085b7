"""Packing round trips, and shards of nearly equal bytes."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import pack_sequences
from txnscore.llm.packing import VOCABULARY, WordEncoder, pack_documents, pack_lengths
from txnscore.llm.sharding import assign_shards


def test_words_are_encoded_as_by_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    text = "It's İstanbul İ. DON'T\t12³½ ...a.,b   日本 <|endoftext|>x \x00 a\x00b. ẞ,"
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert WordEncoder().encode(text) == np.array(ids, dtype="<u4").tobytes()


def test_histograms_are_packed_whole_and_tight():
    lengths = np.random.default_rng(2).integers(1, 2_049, 20_000)
    counts = np.bincount(lengths, minlength=2_049)
    packed = pack_lengths(counts)
    again = np.zeros_like(counts)
    for sequence, times in packed:
        assert sum(sequence) <= 2_048 and times > 0
        np.add.at(again, list(sequence), times)
    assert (again == counts).all()
    assert sum(times for _, times in packed) <= 1.02 * lengths.sum() / 2_048 + 1


def test_sequences_give_the_documents_back(odd_docs, no_docs):
    pieces = pack_documents(odd_docs, sequence_length=64).toPandas()
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= 64
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    for doc_id in (1, 2, 5, 6):
        rows = pieces[pieces["doc_id"] == doc_id].sort_values("piece")
        assert b"".join(rows["ids"]) == WordEncoder().encode(texts[doc_id] or "") + bytes(4)
    assert (pieces["doc_id"] == 4).sum() == 2
    assert pack_documents(no_docs).count() == 0


def test_the_packed_corpus_holds_its_tokens(spark):
    docs = spark.createDataFrame([(1, "a text to train on")], "doc_id long, text string")
    (piece,) = pack_sequences(spark, docs, "").collect()
    assert piece["ids"] == WordEncoder().encode("a text to train on") + bytes(4)


def test_shards_have_equal_bytes_also_for_equal_rows(spark, odd_docs, no_docs):
    docs = spark.range(4_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy").otherwise(F.repeat(F.lit("z"), F.col("id").cast("int") % 90)).alias("text")
    )
    shards = assign_shards(docs, 5).toPandas()
    total = shards.groupby("shard")["size"].sum()
    assert len(total) == 5 and total.max() - total.min() < 200
    for _, rows in shards.groupby("shard"):
        assert sorted(rows["slot"]) == list(range(len(rows)))
    assert assign_shards(odd_docs).count() == odd_docs.count()
    assert assign_shards(no_docs).count() == 0
