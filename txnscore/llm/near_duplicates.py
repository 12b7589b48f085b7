"""Near-duplicate documents by SuperMinHash signatures.

A document is its set of five-word shingles. SuperMinHash (Ertl, 2017) gives every
shingle a random permutation of the signature's places, so that its ranks are spread
evenly over them; estimates vary less than with independent hashes, and drawing stops
as soon as no later rank can lower the signature. Documents that agree in a band of
the signature are compared on their full sets, and links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from txnscore.llm.batches import rows_of
from txnscore.llm.bittable import bit_table, held
from txnscore.llm.components import connected_components, least_reached
from txnscore.llm.storage import stored
from txnscore.sources.tables import read_table

SHINGLE = 5
PLACES, BAND = 128, 4
# Percent of the union that two sets must share.
SIMILARITY = 75
# A block of a large bucket holds about so many documents or shingles.
_BLOCK, _BLOCK_SHINGLES = 128, 400_000
_SIGNED_AT_ONCE = 2_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered for a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 150_000:
            self[word] = value
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of a text's five-word shingles.

    Words are separated by ASCII white space, A-Z in lower case. A text with fewer
    words is one shingle, one without words has none.
    """
    words = (text or "").encode().lower().split()
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    if not size:
        return found
    last = len(words) - size + 1
    joined = np.full(last, size, dtype=np.uint64)
    for at in range(size):
        joined = mixed(joined + found[at : at + last] + _ODD[0])
    return np.unique(joined)


def super_minhash(elements: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes; elements must be distinct."""
    signature = np.full(places, np.inf, dtype=np.float32)
    order = None
    every = np.arange(len(elements))
    steps = _ODD[0] * np.arange(1, places + 1, dtype=np.uint64)
    for rank in range(places if len(elements) else 0):
        drawn = mixed(elements + steps[rank])
        value = rank + (drawn >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        swap = rank + ((drawn & np.uint64(0xFFFFFF)) % np.uint64(places - rank)).astype(np.int64)
        if order is None:
            place = swap
            first = swap
        else:
            place = order[every, swap]
            order[every, swap] = order[:, rank]
        np.minimum.at(signature, place, value)
        if signature.max() < rank + 1:
            break
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint8), (len(elements), 1))
            order[every, first] = 0
    return signature


def signatures(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, same, other, bands``.

    ``same`` and ``other`` are hashes of the whole set, ``bands`` of parts of its signature.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, rows = WordHashes(), []
        for doc_id, text in rows_of(batches):
            found = shingles(text, hashes)
            ranks = super_minhash(found).view(np.uint32).astype(np.uint64).reshape(-1, BAND)
            bands = np.arange(len(ranks), dtype=np.uint64)
            for at in range(BAND):
                bands = mixed(bands + ranks[:, at] * _ODD[0] + _ODD[1])
            whole = (found.sum(dtype=np.uint64), mixed(found ^ _ODD[0]).sum(dtype=np.uint64))
            same, other = np.array(whole, dtype=np.uint64).view(np.int64).tolist()
            rows.append((doc_id, len(found), same, other, bands.view(np.int64) if len(found) else []))
            if len(rows) == _SIGNED_AT_ONCE:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 4 + [pa.list_(pa.int64())]
        columns = ["doc_id", "n_shingles", "same", "other", "bands"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, same long, other long, bands array<long>"
    )


@F.pandas_udf(BooleanType())
def alike(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Whether two texts share at least three quarters of all their shingles."""
    hashes = WordHashes()
    known = lru_cache(maxsize=256)(lambda text: shingles(text, hashes))
    for left, right in parts:
        found = []
        for a, b in zip(left, right):
            first, second = known(a), known(b)
            both = len(np.intersect1d(first, second, assume_unique=True))
            union = len(first) + len(second) - both
            found.append(union > 0 and 100 * both >= SIMILARITY * union)
        yield pd.Series(found, dtype=bool)


def _stars(banded: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of each document with the smallest one of each of its buckets."""
    first = F.min(F.struct("rep", "n_shingles")).alias("first")
    pairs = banded.join(banded.groupBy("band").agg(first), "band")
    return (
        pairs.where(F.col("rep") != F.col("first.rep"))
        .where(_close_in_size(F.col("n_shingles"), F.col("first.n_shingles")))
        .select(F.col("first.rep").alias("a"), F.col("rep").alias("b"))
        .distinct()
    )


def _close_in_size(one: Column, other: Column) -> Column:
    """Whether sets of these sizes can be alike at all."""
    return 100 * F.least(one, other) >= SIMILARITY * F.greatest(one, other)


def _pairs_within(small: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of different groups that share one of the ``small`` buckets."""
    left = small.select("band", F.col("rep").alias("a"), F.col("component").alias("of_a"), F.col("n_shingles").alias("in_a"))
    right = small.select("band", F.col("rep").alias("b"), F.col("component").alias("of_b"), F.col("n_shingles").alias("in_b"))
    return (
        left.join(right, "band")
        .where((F.col("a") < F.col("b")) & (F.col("of_a") != F.col("of_b")))
        .where(_close_in_size(F.col("in_a"), F.col("in_b")))
        .select("a", "b")
        .distinct()
    )


def linked_in_block(texts: list[str], ids: np.ndarray) -> pd.DataFrame:
    """Links ``a, b`` that join whatever is alike among ``texts``, without listing all pairs.

    Common shingles are counted by matrix products over a few thousand shingles at a time.
    """
    hashes = WordHashes()
    sets = [shingles(text, hashes) for text in texts]
    sizes = np.array([len(found) for found in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # Shingles of one text only cannot be common.
    place = np.cumsum(times > 1) - 1
    owner, column = owner[times[column] > 1], place[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4_096):
        low, high = np.searchsorted(column, [start, start + 4_096])
        held = np.zeros((len(sets), 4_096), dtype=np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        both += held @ held.T
    near = 100 * both >= SIMILARITY * (sizes[:, None] + sizes[None] - both)
    least = least_reached(near, ids)
    return pd.DataFrame({"a": least, "b": ids})[least != ids]


def _links_within(docs: DataFrame, large: DataFrame, parts: int) -> DataFrame:
    """Links between different groups that share one of the ``large`` buckets.

    Most of such a bucket usually belongs to one group already. The others are compared with
    each other and with that group, block by block, each pair of blocks in a task of its own.
    """
    settled = F.col("component") == F.col("main")
    blocks = F.ceil(F.greatest(F.count("*") / _BLOCK, F.sum("n_shingles") / _BLOCK_SHINGLES)).cast("int")
    counts = large.groupBy("band", settled.alias("settled")).agg(blocks.alias("blocks"))
    counts = counts.groupBy("band").agg(
        F.coalesce(F.max(F.when(F.col("settled"), F.col("blocks"))), F.lit(0)).alias("main_blocks"),
        F.max(F.when(~F.col("settled"), F.col("blocks"))).alias("other_blocks"),
    )
    own = F.when(settled, F.pmod(F.xxhash64("rep"), "main_blocks")).otherwise(
        F.col("main_blocks") + F.pmod(F.xxhash64("rep"), "other_blocks")
    )
    # A bucket's counts go to as many places as it has documents at least, so that no task
    # deals out a whole bucket.
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = (
        large.withColumn("part", F.pmod(F.xxhash64("rep"), F.lit(parts)).cast("int"))
        .join(counts.withColumn("part", part), ["band", "part"])
        .select("band", "rep", own.cast("int").alias("own"), settled.alias("settled"))
    )
    texts = _texts_of(docs, dealt.select("rep")).withColumnRenamed("doc_id", "rep")
    packed = dealt.join(texts, "rep").groupBy("band", "own", "settled")
    # A block is one row, so that what is dealt grows with the blocks that meet, not with their documents.
    packed = packed.agg(F.collect_list(F.struct("rep", "text")).alias("held"))
    blocks = stored(packed.select("band", "own", "settled", "held.rep", "held.text"), "text-blocks")
    first = blocks.select("band", F.col("own").alias("first"), F.col("rep").alias("rep_1"), F.col("text").alias("text_1"))
    second = blocks.where(~F.col("settled")).select("band", F.col("own").alias("second"), "rep", "text")
    met = first.select("band", "first").join(second.select("band", "second"), "band").where("first <= second")
    # Each block of a bucket brings those it meets to a place of its own.
    pairs = met.join(second, ["band", "second"]).join(first.hint("merge"), ["band", "first"])
    alone = F.col("first") == F.col("second")
    pairs = pairs.select(
        *[F.when(alone, F.col(c)).otherwise(F.concat(c, f"{c}_1")).alias(c) for c in ("rep", "text")]
    )

    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches):
            links = linked_in_block(texts, np.array(ids, dtype=np.int64))
            yield pa.RecordBatch.from_pandas(links, preserve_index=False)

    return pairs.mapInArrow(links_of, "a long, b long").distinct()


def group_documents(docs: DataFrame, small_bucket: int = 32) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id, text``) whose shingle sets are alike.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row. Equal sets form one
    class, of which only the smallest id is compared. First each document of a bucket meets the
    bucket's smallest. Then every bucket that still holds several groups is compared in full:
    pair by pair with up to ``small_bucket`` documents, in blocks beyond. Texts without words, and rows without a ``doc_id``, are
    linked with nothing. Other columns are ignored.
    """
    signed = stored(signatures(docs), "signatures")
    usable = signed.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = stored(
        usable.groupBy("same", "other", "n_shingles").agg(
            F.min("doc_id").alias("rep"), F.first("bands").alias("bands")
        ),
        "classes",
    )
    banded = classes.select("rep", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().where(F.col("count") > 1)
    buckets = stored(banded.join(shared.select("band"), "band"), "buckets")
    links = stored(_confirmed(docs, stored(_stars(buckets), "pairs")), "links")
    groups = connected_components(links).withColumnRenamed("node", "rep")
    placed = buckets.join(groups, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    summary = placed.groupBy("band").agg(
        F.count("*").alias("held"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.min_by("component", F.xxhash64("rep")).alias("main"),
    )
    open_ = summary.where((F.col("held") > 2) & (F.col("low") < F.col("high"))).select("band", "held", "main")
    left = stored(placed.join(open_, "band"), "open-buckets")
    pairs = stored(_pairs_within(left.where(F.col("held") <= small_bucket)), "pairs")
    more = _confirmed(docs, pairs)
    large = left.where(F.col("held") > small_bucket)
    if not large.isEmpty():
        more = more.union(_links_within(docs, large, small_bucket))
    more = stored(more, "links")
    if not more.isEmpty():
        # Groups stand for their documents, so that only what is new is joined again.
        known = groups.select(F.col("rep").alias("a"), F.col("component").alias("b"))
        groups = connected_components(known.union(more)).withColumnRenamed("node", "rep")
    named = classes.drop("bands").join(groups, "rep", "left")
    component = F.coalesce("component", "rep", "doc_id")
    return (
        signed.drop("bands")
        .join(named, ["same", "other", "n_shingles"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row ``doc_id, text`` for each document in the only column of ``ids``."""
    ids = ids.toDF("doc_id").distinct()
    table = bit_table(ids.select(F.xxhash64("doc_id")))

    @F.pandas_udf(BooleanType())
    def may_be_wanted(hashes: pd.Series) -> pd.Series:
        return pd.Series(held(table, hashes.to_numpy(np.int64).view(np.uint64)))

    # Only texts that are compared are shuffled.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.where(may_be_wanted(F.xxhash64("doc_id"))).join(ids, "doc_id", "left_semi")
    return stored(texts.groupBy("doc_id").agg(F.min("text").alias("text")), "compared-texts")


def _confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` of documents whose full shingle sets are alike."""
    texts = _texts_of(docs, pairs.select("a").union(pairs.select("b")))
    left, right = texts.toDF("a", "left"), texts.toDF("b", "right")
    return pairs.join(right, "b").join(left, "a").where(alike("left", "right")).select("a", "b")


def duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group the near-duplicates of the ``documents`` table."""
    return group_documents(read_table(spark, source, "documents").select("doc_id", "text"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id.

    Rows that repeat both ``doc_id`` and ``text`` count as one document. All columns stay.
    """
    given = [F.col(f"`{c}`") for c in docs.columns]
    groups = stored(group_documents(docs), "groups")
    # Stored, the ids are known to be few enough to send to every task, and no text is shuffled.
    gone = stored(groups.where(~F.col("kept")).select("doc_id").distinct(), "gone")
    repeated = groups.where(F.col("kept") & F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    repeated = stored(repeated.where(F.col("count") > 1).select("doc_id"), "repeated")
    kept = docs.join(gone, "doc_id", "left_anti").select(*given)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_anti").select(*given)
    more = kept.join(repeated, "doc_id", "left_semi").select(*given)
    return once.union(more.dropDuplicates(["doc_id", "text"]))
