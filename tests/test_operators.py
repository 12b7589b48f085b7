"""Validation, projection, de-duplication and report operators on small hand-built tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from txnscore.operators.dedup import first_arrival, latest_verdicts
from txnscore.operators.project import drop_label, select_features
from txnscore.operators.reports import (
    accuracy,
    binary_metrics,
    class_share,
    missing_profile,
    pair_counts,
    share_of_counts,
    top_k,
    value_counts,
    zero_filled,
)
from txnscore.operators.validate import (
    MissingColumnsError,
    drop_incomplete,
    lowercase_columns,
    require_columns,
    tag_problems,
)
from txnscore.schema import FEATURES

TXN = (
    "txn_id bigint, step bigint, type string, amount double, oldbalanceOrg double, "
    "newbalanceOrig double, oldbalanceDest double, newbalanceDest double, isFraud int, note string"
)
# Hand-written transfers: a quoted note, an unknown type, a missing amount and a missing note.
ROWS = [
    (1, 1, "PAYMENT", 25.0, 100.0, 75.0, 0.0, 0.0, 0, "plain"),
    (2, 1, "TRANSFER", 900.0, 900.0, 0.0, 10.0, 910.0, 1, 'said "urgent", twice'),
    (3, 2, "CASH_OUT", 40.0, 90.0, 50.0, 5.0, 45.0, 0, "plain"),
    (4, 2, "CASH_IN", 12345678.9, 0.0, 12345678.9, 0.0, 0.0, 0, "large"),
    (5, 3, "DEBIT", 5.0, 20.0, 15.0, 0.0, 5.0, 0, "plain"),
    (6, 3, "REFUND", 7.0, 1.0, 8.0, 7.0, 0.0, 0, "unknown type"),
    (7, 4, "PAYMENT", None, 50.0, 50.0, 0.0, 0.0, 0, "empty amount"),
    (9, 5, "TRANSFER", 60.0, 60.0, 0.0, 0.0, 60.0, 1, None),
]


@pytest.fixture
def txns(spark):
    return spark.createDataFrame(ROWS, TXN)


def test_require_columns_names_every_missing_one(txns):
    renamed = txns.withColumnRenamed("amount", "Amount").drop("step")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(renamed, FEATURES)
    assert err.value.missing == ["step", "amount"]
    assert "amount" in str(err.value) and "step" in str(err.value)
    assert require_columns(txns, FEATURES) is txns


def test_lowercase_columns_keeps_order_and_rejects_collisions(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0)], "`Date/Time` string, Lat double, Lon double")
    assert lowercase_columns(df).columns == ["date/time", "lat", "lon"]
    clash = spark.createDataFrame([(1, 2)], "a int, b int").toDF("Lat", "lat")
    with pytest.raises(ValueError, match="Lat, lat"):
        lowercase_columns(clash)


def test_drop_incomplete_looks_at_every_column(txns):
    kept = sorted(r.txn_id for r in drop_incomplete(txns).collect())
    assert kept == [1, 2, 3, 4, 5, 6]


def test_drop_incomplete_drops_nan_keeps_infinity(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (None,)], "a double")
    assert sorted(r.a for r in drop_incomplete(df).collect()) == [1.0, float("inf")]


def test_tag_problems_in_order(spark):
    rows = [
        (1, "PAYMENT", 1.0, 0),
        (2, "PAYMENT", float("nan"), None),
        (3, " payment ", 1.0, None),
        (4, None, 1.0, 1),
        (5, "DEBIT", 1.0, 2),
        (6, "DEBIT", 1.0, None),
    ]
    df = spark.createDataFrame(rows, "step bigint, type string, amount double, isFraud int")
    for f in FEATURES[2:]:
        df = df.withColumn(f, F.lit(0.0))
    got = dict((r.step, r.problem) for r in tag_problems(df).collect())
    assert got == {
        1: None,
        2: "missing_feature",
        3: "unknown_type",
        4: "unknown_type",
        5: "missing_label",
        6: "missing_label",
    }


def test_select_features_and_drop_label(txns):
    assert select_features(txns).columns == ["txn_id", *FEATURES, "isFraud"]
    assert "isFraud" not in drop_label(txns).columns
    assert drop_label(txns.drop("isFraud")).columns == txns.drop("isFraud").columns
    # A similarly named column is not the label.
    assert "ISFRAUD" in drop_label(txns.withColumnRenamed("isFraud", "ISFRAUD")).columns


def test_first_arrival_keeps_earliest_row_per_key(spark):
    t = datetime.datetime
    rows = [
        (1, t(2026, 5, 1, 1), "a"),
        (1, t(2026, 5, 1, 0), "b"),
        (1, t(2026, 5, 1, 0), "b"),
        (2, t(2026, 5, 2), "c"),
    ]
    df = spark.createDataFrame(rows, "txn_id bigint, received_at timestamp_ntz, v string")
    got = sorted(tuple(r) for r in first_arrival(df).collect())
    assert got == [(1, t(2026, 5, 1, 0), "b"), (2, t(2026, 5, 2), "c")]
    assert first_arrival(df).columns == df.columns


def test_latest_verdicts_newest_wins_and_counts_repeats(spark):
    t = datetime.datetime
    rows = [
        (1, 0, t(2026, 6, 1), "chargeback"),
        (1, 1, t(2026, 6, 2), "customer_call"),
        (1, 1, t(2026, 6, 2), "customer_call"),
        (1, None, t(2026, 7, 1), "analyst_review"),
        (2, None, t(2026, 6, 1), "chargeback"),
    ]
    df = spark.createDataFrame(rows, "txn_id bigint, isFraud int, reported_at timestamp_ntz, channel string")
    got = [tuple(r) for r in latest_verdicts(df).collect()]
    assert got == [(1, 1, t(2026, 6, 2), "customer_call", 3)]


def _shares(df, digits=None):
    return {r.verdict: (r.n, r.percent if digits is None or r.percent is None else round(r.percent, digits))
            for r in df.collect()}


def test_class_share_pairs_by_value(spark):
    classes = {"Fraud": 1, "Fair": 0}
    df = spark.createDataFrame([(0,)] * 5 + [(1,)] + [(None,)] + [(7,)], "isFraud int")
    assert _shares(class_share(df, "isFraud", classes), 6) == {"Fraud": (1, 16.666667), "Fair": (5, 83.333333)}
    one_class = df.where(F.col("isFraud") == 0)
    assert _shares(class_share(one_class, "isFraud", classes)) == {"Fraud": (0, 0.0), "Fair": (5, 100.0)}
    empty = df.limit(0)
    assert _shares(class_share(empty, "isFraud", classes)) == {"Fraud": (0, None), "Fair": (0, None)}


def test_share_of_counts_matches_class_share(spark):
    counts = spark.createDataFrame([("Fair", 5), ("Fraud", 1)], "verdict string, n bigint")
    shares = share_of_counts(counts, "verdict", "n", {"Fraud": "Fraud", "Fair": "Fair"})
    assert _shares(shares, 6) == {"Fraud": (1, 16.666667), "Fair": (5, 83.333333)}


def test_accuracy_skips_missing(spark):
    pairs = [(1, 1), (0, 0), (0, 1), (0, 0), (1, None)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    assert tuple(accuracy(df, "label", "prediction").collect()[0]) == (4, 0.75)
    assert tuple(accuracy(df.limit(0), "label", "prediction").collect()[0]) == (0, None)


def test_binary_metrics(spark):
    pairs = [(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    row = binary_metrics(df, "label", "prediction").collect()[0]
    assert (row.n_test, row.accuracy, row.precision, row.recall, row.f1) == (5, 0.6, 0.5, 0.5, 0.5)
    none_pred = binary_metrics(df.where("label = 0 AND prediction = 0"), "label", "prediction").collect()[0]
    assert (none_pred.precision, none_pred.recall, none_pred.f1) == (None, None, None)


def test_pair_counts_always_four_rows(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 1), (None, 1), (2, 0)], "a int, b int")
    got = sorted(tuple(r) for r in pair_counts(df, "a", "b").collect())
    assert got == [(0, 0, 2), (0, 1, 0), (1, 0, 0), (1, 1, 1)]


def test_zero_filled_gives_every_key(spark):
    agg = spark.createDataFrame([(3, 5)], "hour int, n bigint")
    got = {r.hour: r.n for r in zero_filled(agg, "hour", range(24), ["n"]).collect()}
    assert sorted(got) == list(range(24)) and got[3] == 5 and sum(got.values()) == 5


def test_value_counts_leaves_out_null(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (None,)], "isFraud int")
    assert sorted(tuple(r) for r in value_counts(df, "isFraud").collect()) == [(0, 1), (1, 2)]


def test_missing_profile(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "")], "x double, s string")
    got = {r.column_name: tuple(r)[1:] for r in missing_profile(df).collect()}
    assert got == {"x": (3, 1, 1), "s": (3, 1, 0)}


def test_top_k_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "name string, n bigint")
    got = [tuple(r) for r in top_k(df, 3, [F.col("n").desc(), F.col("name").asc()]).collect()]
    assert got == [(1, "c", 3), (2, "a", 2), (3, "b", 2)]


def test_attach_labels_equals_full_outer_join(spark):
    from txnscore.operators.join import attach_labels

    rows = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")], "k bigint, v string"
    )
    verdicts = spark.createDataFrame([(1, 0), (3, 1), (5, None)], "k bigint, lab int")
    got = sorted((tuple(r) for r in attach_labels(rows, verdicts, "k").collect()), key=repr)
    want = sorted((tuple(r) for r in rows.join(verdicts, "k", "full").collect()), key=repr)
    assert got == want


def test_attach_labels_splits_a_hot_key(spark):
    from txnscore.operators.join import attach_labels

    # Small thresholds and more partitions stand in for a large table here.
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256KB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Made-up rows in which one key holds a third of the table.
        rows = spark.range(600_000).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
            F.sha2(F.col("id").cast("string"), 256).alias("pad"),
        )
        verdicts = spark.range(0, 1_200_000, 2).select(F.col("id").alias("k"), F.lit(1).alias("lab"))
        qe = attach_labels(rows, verdicts, "k")._jdf.queryExecution()
        # Every row once, plus the 400,000 even keys no row carries.
        assert qe.toRdd().count() == 1_000_000
        assert "skew=true" in qe.executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
