"""Splitting a corpus into shards of nearly equal bytes with a k-d tree over metadata.

A node of the tree is split along the metadata dimension in which its documents
spread widest, at the weighted median of document sizes, until every leaf holds
its share of the bytes. Medians come from distributed histograms of a 48-bit key,
refined until the cut falls between rows; documents never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm.storage import numbered, stored
from txnscore.sources.tables import read_table

DIMENSIONS = ("size", "doc_id", "source", "lang")
# A key is a position of 24 bits along the widest dimension and a tie-break of as many;
# histograms resolve it 12 bits at a time.
_HALF = 24
_STEP = 12
_ROW = ("row_id", "doc_id", "size", "text_crc32", "source", "lang")


def _position(column: Column, low: float, high: float) -> Column:
    """``column`` scaled to 24 bits between ``low`` and ``high``; NULL counts as lowest."""
    scaled = (column - F.lit(low)) / F.lit((high - low) or 1.0)
    return F.coalesce(F.floor(scaled * ((1 << _HALF) - 1)), F.lit(0)).cast("long")


def _measures(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = [
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ]
    for name in ("source", "lang"):
        known = F.col(name).cast("string") if name in docs.columns else F.lit(None).cast("string")
        columns.append(F.crc32(known).alias(name))
    return docs.select(*columns).withColumn("row_id", F.monotonically_increasing_id())


def _cuts(rows: DataFrame, shares: dict[int, float]) -> dict[int, int]:
    """For each node, the key up to which its rows come closest to the lower part's share of bytes."""
    low = {node: 0 for node in shares}
    before = {node: 0 for node in shares}
    goal: dict[int, float] = {}
    left = 2 * _HALF
    while left > 0:
        left = max(0, left - _STEP)
        above = F.lit(None).cast("long")
        for node, start in low.items():
            above = F.when(F.col("node") == node, F.lit(start)).otherwise(above)
        slot = F.shiftright(F.col("key") - above, left)
        bytes_by_slot: dict[int, list[tuple[int, int]]] = {node: [] for node in shares}
        counted = (
            rows.where(F.col("node").isin(list(shares)))
            .groupBy("node", slot.alias("slot"))
            .agg(F.sum("size").alias("bytes"))
            .where(F.col("slot").between(0, (1 << _STEP) - 1))
        )
        for row in counted.collect():
            bytes_by_slot[row["node"]].append((row["slot"], row["bytes"]))
        for node, slots in bytes_by_slot.items():
            if node not in goal:
                goal[node] = shares[node] * sum(size for _, size in slots)
            for slot_number, size in sorted(slots):
                if before[node] + size >= goal[node]:
                    low[node] += slot_number << left
                    if not left and before[node] + size - goal[node] > goal[node] - before[node]:
                        low[node] -= 1  # closer to the goal without the rows of this key
                    break
                before[node] += size
    return low


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Give every document a shard so that shards hold nearly equal bytes.

    Returns ``doc_id, size, text_crc32, shard, slot``: ``size`` is the text's UTF-8
    bytes plus 1 (a NULL text counts as empty), ``slot`` numbers a shard's rows from 0
    without gaps. Dimensions the table lacks count as constant. Ties along a dimension
    are ordered by a hash of the row's place, so equal rows are split too; an empty
    table gives no rows.
    """
    rows = stored(_measures(docs), "measures")
    ranges = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in DIMENSIONS for f in (F.min, F.max)])
    spread = ranges.first().asDict()
    position = {
        name: _position(F.col(name), spread[f"min_{name}"] or 0, spread[f"max_{name}"] or 0)
        for name in DIMENSIONS
    }
    tie = F.pmod(F.xxhash64("row_id"), F.lit(1 << _HALF))
    node, leaves = F.lit(1), {1: shards}
    first_shard = {1: 0}
    while any(n > 1 for n in leaves.values()):
        split = {n: k for n, k in leaves.items() if k > 1}
        placed = rows.withColumn("node", node)
        widths = placed.groupBy("node").agg(
            *[(F.max(at) - F.min(at)).alias(name) for name, at in position.items()]
        )
        widest = {r["node"]: max(DIMENSIONS, key=lambda d: r[d]) for r in widths.collect()}
        key = F.lit(0).cast("long")
        for n in split:
            along = position[widest.get(n, DIMENSIONS[0])]
            key = F.when(node == n, F.shiftleft(along, _HALF) + tie).otherwise(key)
        cuts = _cuts(placed.withColumn("key", key), {n: (k // 2) / k for n, k in split.items()})
        step = node
        for n, k in split.items():
            step = F.when(node == n, F.lit(2 * n) + (key > cuts[n]).cast("int")).otherwise(step)
            leaves[2 * n], leaves[2 * n + 1] = k // 2, k - k // 2
            first_shard[2 * n], first_shard[2 * n + 1] = first_shard[n], first_shard[n] + k // 2
            del leaves[n]
        rows = stored(rows.select(*_ROW, step.alias("at")), "nodes")
        node = F.col("at")
    shard = F.lit(0)
    for n in leaves:
        shard = F.when(node == n, F.lit(first_shard[n])).otherwise(shard)
    placed = rows.select("row_id", "doc_id", "size", "text_crc32", shard.cast("int").alias("shard"))
    return numbered(placed, "shard", "row_id", "slot").drop("row_id")


def write_shards(docs: DataFrame, uri: str, shards: int = 8) -> DataFrame:
    """Write ``docs`` under ``uri`` in one folder per shard and return what was assigned.

    Documents are matched by ``doc_id``, which must be unique and not NULL here.
    """
    assigned = stored(assign_shards(docs, shards), "shards")
    docs.join(assigned.select("doc_id", "shard"), "doc_id").write.partitionBy("shard").parquet(uri)
    return assigned


def shard_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Assign the ``documents`` table to eight shards of nearly equal bytes."""
    assigned = assign_shards(read_table(spark, source, "documents"))
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
