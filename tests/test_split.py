"""Splits: exact sizes, disjoint and complete sides, independence of partitioning."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from txnscore.operators.split import exact_split, hash_split, holdout_size
from txnscore.sources.tables import read_table


def _sides(df, key="txn_id"):
    rows = df.select(key, "split").collect()
    return sorted((r[0], r[1]) for r in rows)


def test_holdout_size_has_no_float_error():
    assert holdout_size(0.2, 10_000) == 2000
    assert holdout_size(0.2, 3) == 1
    assert holdout_size(0.2, 0) == 0
    assert holdout_size(0.3, 10) == 3


def test_key_split_exact_and_repartition_invariant(spark):
    df = read_table(spark, data_dir("odd"), "transfers")
    a = exact_split(df, key="txn_id")
    keys = df.select("txn_id").distinct().count()
    test_keys = a.where("split = 'test'").select("txn_id").distinct().count()
    assert test_keys == math.ceil(0.2 * keys)
    # A key never sits on both sides.
    both = a.groupBy("txn_id").agg(F.countDistinct("split").alias("k")).where("k > 1").count()
    assert both == 0
    b = exact_split(df.repartition(7).orderBy(F.rand(3)), key="txn_id")
    assert _sides(a.dropDuplicates(["txn_id"])) == _sides(b.dropDuplicates(["txn_id"]))


def test_row_split_counts_copies(spark):
    # Many exact copies of one row: the split must still be exact.
    rows = [(1, 1.0)] * 37 + [(i, float(i)) for i in range(2, 12)]
    df = spark.createDataFrame(rows, "k bigint, v double")
    out = exact_split(df)
    assert out.count() == 47
    assert out.where("split = 'test'").count() == math.ceil(0.2 * 47)
    again = exact_split(df.repartition(5))
    mine = sorted(tuple(r) for r in out.collect())
    theirs = sorted(tuple(r) for r in again.collect())
    assert mine == theirs


def test_row_split_keeps_every_row(spark):
    df = read_table(spark, data_dir("sf0.001"), "transfers").select("txn_id", "step", "amount")
    out = exact_split(df.na.drop())
    n = df.na.drop().count()
    assert out.count() == n
    assert out.where("split = 'test'").count() == math.ceil(0.2 * n)
    assert out.drop("split").exceptAll(df.na.drop()).count() == 0


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.integers(min_value=0, max_value=6), min_size=0, max_size=40),
    size=st.sampled_from([0.1, 0.2, 0.5, 0.9]),
)
def test_row_split_size_property(spark, values, size):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    out = exact_split(df, test_size=size, seed=7)
    assert out.count() == len(values)
    assert out.where("split = 'test'").count() == holdout_size(size, len(values))


def test_hash_split_is_per_key_and_near_share(spark):
    df = read_table(spark, data_dir("sf0.01"), "transfers")
    out = hash_split(df, "txn_id")
    d = df.select("txn_id").distinct().count()
    t = out.where("split = 'test'").select("txn_id").distinct().count()
    assert abs(t - 0.2 * d) <= 4 * math.sqrt(0.16 * d) + 1
    # The side of a key depends on that key alone.
    sub = hash_split(df.where("txn_id % 2 = 0"), "txn_id")
    joined = sub.join(out.select("txn_id", F.col("split").alias("full")), "txn_id")
    assert joined.where("split != full").count() == 0
