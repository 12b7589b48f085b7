"""Seeded train/holdout splits whose sides depend only on the values and the seed.

``exact_split`` puts exactly ``ceil(test_size * n)`` units on the test side,
where a unit is either a distinct key (all rows of a key go together) or a row.
Every unit gets a 64-bit hash of the seed and its values; the test side is the
``k`` smallest units in (hash, values) order. Repartitioning or reordering the
input changes nothing, because nothing depends on position.

Finding the k-th unit never sorts the table. Each pass counts units per 16-bit
slice of the hash (at most 65,536 counts, read back to the driver), picks the
slice holding rank k and narrows to it; after one or two passes the slice is
small enough to order exactly. Only the hash column is cached for the passes.
Marking rows is then a narrow comparison with the boundary unit, with no join.
Exact copies of the boundary row, however many, are split by count: the first
``j`` copies of it go to the test side.

``hash_split`` is the cheaper variant: a key is on the test side when its hash
falls in the first ``test_size`` of the hash range, so the side of a key
depends on that key alone and the holdout holds about ``test_size`` of keys.
"""

from __future__ import annotations

import datetime
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST = "test"
TRAIN = "train"

_HASH = "_split_hash"
_BITS = 16
_MASK = (1 << _BITS) - 1
_SHIFTS = (48, 32, 16, 0)
# A slice with at most this many units is ordered exactly and read back.
_SMALL = 20_000


def _unit_hash(columns: list[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(f"`{c}`") for c in columns])


def _row_struct(names: list[str]) -> Column:
    return F.struct(*[F.col(f"`{n}`").alias(n) for n in names])


def _literal(value, dtype) -> Column:
    """A literal of ``dtype``; times go through their text so no time zone applies."""
    if isinstance(value, datetime.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(dtype)
    if isinstance(value, datetime.date):
        return F.lit(value.isoformat()).cast(dtype)
    return F.lit(value).cast(dtype)


def _literal_struct(names: list[str], values: list, types: dict) -> Column:
    return F.struct(*[_literal(v, types[n]).alias(n) for n, v in zip(names, values)])


def holdout_size(test_size: float, total: int) -> int:
    """ceil(test_size * total), computed without floating-point error."""
    return ceil(Fraction(str(test_size)) * total)


def _find_boundary(hashes: DataFrame, units: DataFrame, order: list[str], test_size: float):
    """Return (k, total, boundary values or None, copies wanted j, copies present m).

    ``hashes`` holds only the hash of every unit and serves the counting
    passes; ``units`` (hash and values) is read once more, filtered to the
    final slice, to order it exactly.
    """
    h = F.col(_HASH)
    prefix = None
    before = 0
    total = k = None
    shift = _SHIFTS[0]
    for level, shift in enumerate(_SHIFTS):
        scope = hashes if prefix is None else hashes.where(F.shiftright(h, shift + _BITS) == prefix)
        bucket = F.shiftright(h, shift)
        if level:
            bucket = bucket.bitwiseAND(F.lit(_MASK))
        counts = sorted(tuple(r) for r in scope.groupBy(bucket.alias("b")).count().collect())
        if total is None:
            total = sum(n for _, n in counts)
            k = holdout_size(test_size, total)
            if k == 0 or k == total:
                return k, total, None, 0, 0
        need = k - before
        run = 0
        for b, n in counts:
            if run + n >= need:
                break
            run += n
        before += run
        prefix = b if prefix is None else prefix * (1 << _BITS) + b
        if n <= _SMALL:
            break
    last = units.where(F.shiftright(h, shift) == prefix)
    grouped = last.groupBy(_HASH, *order).count().orderBy(_HASH, *order).collect()
    need = k - before
    run = 0
    for row in grouped:
        copies = row["count"]
        if run + copies >= need:
            return k, total, [row[_HASH], *[row[c] for c in order]], need - run, copies
        run += copies
    raise AssertionError("split boundary not found")


def exact_split(
    df: DataFrame,
    key: str | None = None,
    test_size: float = 0.2,
    seed: int = 42,
    out: str = "split",
) -> DataFrame:
    """Add ``out`` = 'test' or 'train', with exactly ``ceil(test_size * n)`` test units.

    With ``key``, a unit is a distinct key value and n counts distinct keys;
    all rows of a key share a side. Without it, a unit is a row and n counts
    rows; exact copies of a row are told apart only by how many go each way.
    Only the 64-bit hash of each unit is cached for the counting passes.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    order = [key] if key else list(df.columns)
    units = df.select(*[F.col(f"`{c}`") for c in order])
    if key:
        units = units.distinct()
    units = units.withColumn(_HASH, _unit_hash(order, seed))
    hashes = units.select(_HASH).persist()
    try:
        k, total, boundary, wanted, copies = _find_boundary(hashes, units, order, test_size)
    finally:
        hashes.unpersist()

    cols = [F.col(f"`{c}`") for c in df.columns]
    if boundary is None:
        side = F.lit(TEST if k and k == total else TRAIN)
        return df.select(*cols, side.alias(out))

    hashed = df.withColumn(_HASH, _unit_hash(order, seed))
    names = [_HASH, *order]
    types[_HASH] = "bigint"
    row = _row_struct(names)
    bound = _literal_struct(names, boundary, types)
    if wanted == copies:
        side = F.when(row <= bound, TEST).otherwise(TRAIN)
        return hashed.select(*cols, side.alias(out))

    # Only whole rows reach here: the boundary row has copies on both sides.
    marked = hashed.where(~row.eqNullSafe(bound)).select(
        *cols, F.when(row < bound, TEST).otherwise(TRAIN).alias(out)
    )
    values = dict(zip(order, boundary[1:]))
    spark = df.sparkSession
    split_copies = spark.range(copies).select(
        *[_literal(values[c], types[c]).alias(c) for c in df.columns],
        F.when(F.col("id") < wanted, TEST).otherwise(TRAIN).alias(out),
    )
    return marked.unionByName(split_copies)


def hash_split(
    df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42, out: str = "split"
) -> DataFrame:
    """Add ``out`` by hashing each key alone: about ``test_size`` of keys are test.

    A narrow projection: no shuffle, no extra pass, and adding keys never moves
    an existing key to the other side.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col(f"`{key}`"))
    unit = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    return df.withColumn(out, F.when(unit < test_size, TEST).otherwise(TRAIN))
