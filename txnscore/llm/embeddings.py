"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Every vector is stored once, packed into a block with others of its cell. Blocks are
joined with each other where they are read, so what is written grows with the number of
vectors alone. Of two blocks, only those vectors are multiplied that lie close enough to
the border between the two cells. What leaves a pair of blocks is one row per linked
vector: how many others it is linked with, and the smallest one it is joined to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from txnscore.llm.components import connected_components, least_reached
from txnscore.llm.storage import stored
from txnscore.sources.tables import read_table

THRESHOLD = 0.95
_BLOCK = 4_000
_TYPES = {"float": np.float32, "double": np.float64}


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Unit centres of a spherical k-means over unit vectors."""
    random = np.random.default_rng(seed)
    centres = vectors[random.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def compare_blocks(
    first: tuple[np.ndarray, ...], second: tuple[np.ndarray, ...] | None, threshold: float
) -> pd.DataFrame:
    """Links between two blocks of vectors, or within the first one: ``rep, n_links, joined``.

    A block is its vectors' ids, their numbers of copies, and the unit vectors. ``n_links``
    counts every copy of a linked vector; ``joined`` is the smallest vector reachable
    within the two blocks.
    """
    unit, other = first[2], (second or first)[2]
    near = np.zeros((len(unit), len(other)), dtype=bool)
    for at in range(0, len(unit), 512):
        near[at : at + 512] = unit[at : at + 512] @ other.T >= threshold
    if second is None:
        np.fill_diagonal(near, False)
    left, right = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near = near[np.ix_(left, right)]
    if second is None:
        ids, copies = first[0][left], first[1][left]
        both = near
    else:
        ids, copies = (np.concatenate([first[k][left], second[k][right]]) for k in (0, 1))
        both = np.zeros((len(ids), len(ids)), dtype=bool)
        both[: len(left), len(left) :] = near
        both |= both.T
    return pd.DataFrame({"rep": ids, "n_links": both @ copies, "joined": least_reached(both, ids)})


def link_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    sample_size: int = 20_000,
    vectors_per_cell: int = 2_000,
) -> DataFrame:
    """Group the rows of ``vectors`` (``vec_id, embedding``) by cosine similarity.

    Returns ``vec_id, n_links, component_id, kept`` for every row. Cosines are in double
    precision. A vector that is NULL, zero, or holds a NULL or non-finite component links
    with nothing, and so does one without a ``vec_id``. Equal vectors are compared once
    and counted each. Centres are fitted to at most ``sample_size`` vectors; all are
    compared. A vector is left out of a comparison only if no neighbour at the threshold can
    lie in the other cell, so no link is lost. All vectors must have the same length.
    """
    # Vectors given as floats are kept and moved as floats.
    kind = "float" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "double"
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{kind}>").alias("embedding")
    )
    squares = F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x)
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & (squares > 0) & (squares < float("inf")) & ~F.isnan(squares),
        F.lit(False),
    )
    key = F.when(usable, F.unhex(F.sha2(F.to_json(F.struct("embedding")), 256))).alias("same")
    ids = stored(rows.select("vec_id", key), "vector-keys")
    rows = rows.where(usable)
    distinct = ids.where("same IS NOT NULL").groupBy("same").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    many = distinct.count()
    share = min(1.0, sample_size / max(1, many))
    chosen = F.pmod(F.xxhash64("embedding"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    sample = rows.where(chosen).select("embedding").distinct().limit(sample_size).toPandas()
    links = None
    if len(sample):
        units = _unit(np.stack(sample["embedding"].to_numpy()))
        centres = fit_centres(units, min(1_024, math.ceil(many / vectors_per_cell)))
        once = rows.groupBy(key).agg(
            F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("vector")
        )
        # How finely a cell is dealt follows from its share of the sample.
        held = np.bincount((units @ centres.T).argmax(axis=1), minlength=len(centres)) / len(units)
        parts = np.maximum(1, np.ceil(held * many / _BLOCK)).astype(np.int64)
        blocks = stored(_packed(once, centres, parts, kind), "vector-blocks")
        links = stored(_compare(blocks, centres, threshold, kind), "vector-links")
    same = ids.join(distinct, "same", "left")
    if links is None:
        found = same.withColumn("links", F.lit(0)).withColumn("component", F.col("rep"))
    else:
        counts = links.groupBy("rep").agg(F.sum("n_links").alias("links"))
        joined = links.select(F.col("rep").alias("a"), F.col("joined").alias("b"))
        groups = connected_components(joined).withColumnRenamed("node", "rep")
        found = same.join(counts, "rep", "left").join(groups, "rep", "left")
    component = F.coalesce("component", "rep", "vec_id")
    return found.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0)))
        .cast("long")
        .alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _packed(distinct: DataFrame, centres: np.ndarray, parts: np.ndarray, kind: str) -> DataFrame:
    """One row per block: its number, its cell, and its vectors' ids, copies and components as bytes.

    The vectors of cell ``c`` are dealt to ``parts[c]`` blocks.
    """
    starts = np.cumsum(parts) - parts

    @F.pandas_udf("struct<cell: int, block: long>")
    def place_of(vectors: pd.Series, dealt: pd.Series) -> pd.DataFrame:
        home = (_unit(np.stack(vectors.to_numpy())) @ centres.T).argmax(axis=1)
        return pd.DataFrame({"cell": home, "block": starts[home] + dealt.to_numpy() % parts[home]})

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        packed = {name: [rows[name].to_numpy(np.int64).tobytes()] for name in ("rep", "copies")}
        packed["vectors"] = [np.stack(rows["vector"].to_numpy()).astype(_TYPES[kind]).tobytes()]
        return pd.DataFrame({"block": rows["block"][:1], "cell": rows["cell"][:1], **packed})

    placed = distinct.select("rep", "copies", "vector", place_of("vector", F.xxhash64("rep")).alias("at"))
    return (
        placed.select("rep", "copies", "vector", "at.*")
        .groupBy("block")
        .applyInPandas(pack, "block long, cell int, rep binary, copies binary, vectors binary")
    )


def _compare(blocks: DataFrame, centres: np.ndarray, threshold: float, kind: str) -> DataFrame:
    # No neighbour reaches further across a border; the rest is for rounding.
    slack = math.sqrt(max(0.0, 1 - threshold**2)) + 1e-9

    def unpacked(rep: bytes, copies: bytes, vectors: bytes) -> tuple[np.ndarray, ...]:
        ids = np.frombuffer(rep, np.int64)
        return ids, np.frombuffer(copies, np.int64), _unit(np.frombuffer(vectors, _TYPES[kind]).reshape(len(ids), -1))

    def near_border(block: tuple[np.ndarray, ...], home: int, other: int) -> tuple[np.ndarray, ...]:
        across = centres[home] - centres[other]
        close = block[2] @ across <= slack * np.linalg.norm(across)
        return tuple(column[close] for column in block)

    def links_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            for pair in pairs.itertuples(index=False):
                first, second = unpacked(*pair[2:5]), None
                if pair.block_1 != pair.block_2:
                    second = unpacked(*pair[7:10])
                    if pair.cell_1 != pair.cell_2:
                        first = near_border(first, pair.cell_1, pair.cell_2)
                        second = near_border(second, pair.cell_2, pair.cell_1)
                yield compare_blocks(first, second, threshold)

    columns = blocks.columns
    one = blocks.select(*[F.col(c).alias(f"{c}_1") for c in columns])
    other = blocks.select(*[F.col(c).alias(f"{c}_2") for c in columns])
    # Each pair of blocks meets once; by turns the lower one is on either side, which evens out the tasks.
    odd = (F.col("block_1") + F.col("block_2")) % 2 == 1
    once = (F.col("block_1") == F.col("block_2")) | ((F.col("block_1") < F.col("block_2")) != odd)
    return (
        one.hint("shuffle_replicate_nl").join(other, once)
        .mapInPandas(links_of, "rep long, n_links long, joined long")
    )


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group the ``embeddings`` table at a cosine of 0.95."""
    return link_vectors(read_table(spark, source, "embeddings").select("vec_id", "embedding"))
