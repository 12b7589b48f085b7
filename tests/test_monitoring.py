"""Account rings, feature drift and backtests, on made-up rows and against plain computations."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from txnscore.ml.store import has_model, model_version, publish_model
from txnscore.operators.components import linked_groups
from txnscore.operators.drift import largest_gaps
from txnscore.plans.common import QUICK_MODEL, settings_for, store_of
from txnscore.plans.customers import predict_fraudulent_customers
from txnscore.plans.labels import first_labels, last_labels
from txnscore.plans.monitoring import backtest_fraud_model
from txnscore.plans.training import fit_on_training_side, prepared_transfers, retrain_on_verified_labels, with_verified_labels


def test_groups_of_hubs_chains_and_single_keys(spark):
    draw = random.Random(2)
    chain = [(f"C{i:04}", f"C{i + 1:04}") for i in range(300)]
    hub = [("m", f"M{i}") for i in range(500)] + [("M7", "m")]
    other = [("alone", "alone"), ("Ä", "z"), (None, "z"), ("x", None), (" x", "x ")]
    other += [(f"r{draw.randrange(90)}", f"r{draw.randrange(90)}") for _ in range(60)]
    links = chain + hub + other * 2
    draw.shuffle(links)
    least = {key: key for link in links if None not in link for key in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a is not None and b is not None and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    found = linked_groups(spark.createDataFrame(links, "one string, other string"), "one", "other").collect()
    assert {r["key"]: r["group"] for r in found} == least and len(found) == len(least)
    nothing = spark.createDataFrame([(None, "a")], "one string, other string")
    assert linked_groups(nothing, "one", "other").count() == 0


def test_largest_gap_equals_a_plain_computation(spark):
    draw = random.Random(9)
    odd = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
    rows = [(draw.random() < 0.3, draw.choice([*odd, float(draw.randrange(50))]), 1.0, None) for _ in range(3_000)]
    rows += [(None, 3.0, 3.0, 3.0), (True, 1e300, None, 5.0)]
    table = spark.createDataFrame(rows, "late boolean, a double, b double, c double")
    found = {r["feature"]: r for r in largest_gaps(table, ["a", "b", "c"], F.col("late")).collect()}
    sides = [[r[1] for r in rows if r[0] is side and r[1] is not None and r[1] == r[1]] for side in (False, True)]
    shares = [[sum(x <= v for x in side) / len(side) for side in sides] for v in {*sides[0], *sides[1]}]
    assert (found["a"]["n_before"], found["a"]["n_recent"]) == tuple(map(len, sides))
    assert abs(found["a"]["drift"] - max(abs(b - a) for b, a in shares)) < 1e-12
    assert found["b"]["drift"] == 0
    assert tuple(found["c"]) == ("c", 0, 1, None)


def test_a_weeks_labels_do_not_reach_its_own_model(spark, scratch):
    source = data_dir("sf0.001")
    for name in ("transfers", "model_catalog"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/same/{name}.parquet")
    feed = spark.read.parquet(f"{source}/transfers.parquet")
    last = F.col("step") > 4 * 168
    flipped = feed.withColumn("isFraud", F.when(last, 1 - F.col("isFraud")).otherwise(F.col("isFraud")))
    flipped.write.parquet(f"{scratch}/flipped/transfers.parquet")
    spark.read.parquet(f"{source}/model_catalog.parquet").write.parquet(f"{scratch}/flipped/model_catalog.parquet")
    same, other = (backtest_fraud_model(spark, f"{scratch}/{name}").collect() for name in ("same", "flipped"))
    assert [r["week"] for r in same] == [2, 3, 4, 5] and same[:3] == other[:3]
    # With every label turned round, the same predictions are right exactly where they were wrong.
    assert abs(same[3]["accuracy"] + other[3]["accuracy"] - 1) < 1e-12
    assert same[3]["n_train"] == sum(r["n_test"] for r in same[:3]) + same[0]["n_train"]


def test_the_smallest_label_counts_among_equal_times(spark):
    feed = [(1, 0, None), (1, 0, 1), (2, 0, 1), (2, 0, 0), (3, 0, None), (3, 1, 1), (4, 1, 0), (4, 0, 1)]
    feed = spark.createDataFrame(feed, "txn_id long, at long, isFraud int")
    found = first_labels(feed.withColumn("received_at", F.timestamp_seconds("at")))
    assert dict(found.collect()) == {1: 1, 2: 0, 3: None, 4: 1}
    given = [(1, 5, 0), (1, 5, 1), (2, 5, None), (2, 4, 1), (3, 5, 1), (3, 4, 0), (4, 5, None)]
    given = spark.createDataFrame(given, "txn_id long, at long, isFraud int")
    found = last_labels(given.withColumn("reported_at", F.timestamp_seconds("at")))
    assert dict(found.collect()) == {1: 0, 2: 1, 3: 1}


def test_the_future_changes_no_customers_risk(spark, scratch):
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/transfers.parquet")
    feed.write.parquet(f"{scratch}/all/transfers.parquet")
    late = F.col("step") > 576
    other = feed.where(~late).union(feed.where(late).limit(500).withColumn("isFraud", F.lit(1)))
    other.write.parquet(f"{scratch}/other/transfers.parquet")
    known, changed = (
        {r["nameOrig"]: r for r in predict_fraudulent_customers(spark, f"{scratch}/{name}").collect()}
        for name in ("all", "other")
    )
    assert known.keys() == changed.keys()
    assert all(r["fraud_risk"] == changed[name]["fraud_risk"] for name, r in known.items())
    assert any(r["fraud_later"] != changed[name]["fraud_later"] for name, r in known.items())
    past = feed.where("step <= 576 AND nameOrig IS NOT NULL").groupBy("nameOrig").agg(
        F.count("*"), F.count_if(F.col("isFraud") == 1)
    )
    assert {n: (r["n_transfers"], r["n_fraud"]) for n, r in known.items()} == {r[0]: (r[1], r[2]) for r in past.collect()}
    risk = {later: [r["fraud_risk"] for r in known.values() if r["fraud_later"] == later] for later in (0, 1)}
    assert all(0 <= x <= 1 for part in risk.values() for x in part)
    assert sum(risk[1]) / len(risk[1]) > sum(risk[0]) / len(risk[0])


def test_investigated_labels_replace_the_feeds(spark):
    feed = spark.createDataFrame([(1, 0), (1, 0), (2, None), (3, 1), (4, 0)], "txn_id long, isFraud int")
    reports = [(1, 1, 0), (1, 2, 1), (2, 1, 0), (3, 1, None), (4, 1, 7), (9, 1, 1)]
    reports = spark.createDataFrame(reports, "txn_id long, at long, isFraud int")
    found = with_verified_labels(feed, reports.withColumn("reported_at", F.timestamp_seconds("at")))
    expected = [(1, 1, True), (1, 1, True), (2, 0, True), (3, 1, False), (4, 0, False)]
    assert sorted(map(tuple, found.collect())) == expected


def test_retraining_publishes_beside_the_given_model(spark):
    source = data_dir("sf0.001")
    store, name = store_of(spark, source), QUICK_MODEL
    model = fit_on_training_side(settings_for(spark, source, name), prepared_transfers(spark, source))
    publish_model(model, store, name)
    before = model_version(spark, store, name)
    (row,) = retrain_on_verified_labels(spark, source, name).collect()
    assert has_model(spark, store, f"{name}_verified") and model_version(spark, store, name) == before
    assert row["model_name"] == f"{name}_verified" and row["n_verified"] > 0
    assert row["n_test"] == -(-(row["n_train"] + row["n_test"]) // 5) and row["accuracy"] > 0.8
