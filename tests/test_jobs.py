"""Jobs whose result is not fixed by the input alone: approximations, splits,
fitted models. Each is checked against exact values or the laws it promises."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck_views
from txnscore.plans import cleaning, labels, points, scoring, training, transfer_reports
from txnscore.schema import FEATURES
from txnscore.sources.tables import read_table

SOURCE = "sf0.01"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    source = data_dir(folder)
    got = {r.type: r for r in transfer_reports.approx_amount_quantiles(spark, source).collect()}
    con = duck_views(source)
    for typ, row in got.items():
        values = sorted(
            v for (v,) in con.execute(
                "SELECT amount FROM transfers WHERE type = ? AND amount IS NOT NULL AND NOT isnan(amount)",
                [typ],
            ).fetchall()
        )
        m = len(values)
        assert row.n_amounts == m
        slack = max(1, 0.01 * m)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            at_most = sum(1 for x in values if x <= v)
            assert abs(at_most - q * m) <= slack + 1e-9
    assert set(got) <= {"CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_payers_within_error(spark, folder):
    source = data_dir(folder)
    exact = dict(
        duck_views(source).execute(
            "SELECT (step - 1) // 24 + 1, count(DISTINCT nameOrig) FROM transfers "
            "WHERE step IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    for r in transfer_reports.approx_distinct_payers(spark, source).collect():
        assert abs(r.payers - exact[r.day]) <= 0.05 * exact[r.day] + 1


def test_deduplicate_keeps_one_input_row_per_key(spark):
    source = data_dir("odd")
    raw = read_table(spark, source, "transfers")
    kept = cleaning.deduplicate_transfers(spark, source)
    assert kept.count() == raw.select("txn_id").distinct().count()
    assert kept.exceptAll(raw).count() == 0
    earliest = raw.groupBy("txn_id").agg(F.min("received_at").alias("first"))
    joined = kept.join(earliest, "txn_id")
    assert joined.where("received_at != first").count() == 0


def test_split_shapes_and_holdout_file(spark):
    source = data_dir(SOURCE)
    raw = read_table(spark, source, "transfers")
    n = raw.na.drop().count()
    shapes = {r.split: (r.n_rows, r.n_columns) for r in training.split_shapes(spark, source).collect()}
    assert shapes == {"test": (math.ceil(0.2 * n), 6), "train": (n - math.ceil(0.2 * n), 6)}
    holdout = training.write_holdout_csv(spark, source)
    assert holdout.columns == [*FEATURES, "isFraud"]
    assert holdout.count() == math.ceil(0.2 * n)
    projected = raw.na.drop().select(*FEATURES, "isFraud")
    assert holdout.exceptAll(projected).count() == 0


def test_quarantine_writes_both_tables(spark):
    source = data_dir("odd")
    rows = cleaning.quarantine_bad_transfers(spark, source)
    assert rows.count() == read_table(spark, source, "transfers").count()
    reasons = {r.problem for r in rows.select("problem").distinct().collect()}
    assert reasons <= {None, "missing_feature", "unknown_type", "missing_label"}


def test_latest_labels_rerun_changes_nothing(spark):
    source = data_dir("odd")
    first = sorted(tuple(r) for r in labels.latest_fraud_labels(spark, source).collect())
    again = sorted(tuple(r) for r in labels.latest_fraud_labels(spark, source).collect())
    assert first == again


def test_attach_labels_row_count_law(spark):
    source = data_dir("odd")
    attached = labels.attach_fraud_labels(spark, source)
    feed = read_table(spark, source, "transfers")
    verdicts = labels.latest_fraud_labels(spark, source)
    unmatched = verdicts.join(feed.select("txn_id").distinct(), "txn_id", "left_anti").count()
    assert attached.count() == feed.count() + unmatched


def test_describe_model_agrees_with_catalog(spark):
    source = data_dir(SOURCE)
    rows = {r.param: r.value for r in scoring.describe_model(spark, source).collect()}
    assert rows == {
        "algorithm": "boosted_trees",
        "label": "isFraud",
        "features": ",".join(FEATURES),
        "max_depth": "6",
        "max_iter": "100",
        "step_size": "0.3",
        "seed": "42",
    }
    summary = training.publish_model(spark, source).collect()[0]
    assert tuple(summary) == ("fraud_boosted", "boosted_trees", "isFraud", 6)


def test_scored_reports_follow_their_laws(spark):
    source = data_dir(SOURCE)
    scored = scoring.score_transfers(spark, source)
    with_prediction = scored.where("prediction IS NOT NULL").count()
    shares = {r.verdict: r for r in scoring.fraud_verdict_share(spark, source).collect()}
    assert shares["Fraud"].n + shares["Fair"].n == with_prediction
    assert abs(shares["Fraud"].percent + shares["Fair"].percent - 100) < 1e-9
    preview = scoring.preview_scored_rows(spark, source).collect()
    assert len(preview) == 20
    keys = [(r.txn_id, r.received_at) for r in preview]
    assert keys == sorted(keys)
    smallest = scored.orderBy("txn_id", "received_at").limit(20).collect()
    assert keys == [(r.txn_id, r.received_at) for r in smallest]
    for day in scoring.daily_model_accuracy(spark, source).collect():
        if day.n_fraud >= 20:
            assert day.recall >= 0.6


def test_holdout_csv_scores_like_the_split(spark):
    source = data_dir(SOURCE)
    row = scoring.score_holdout_csv(spark, source).collect()[0]
    n = read_table(spark, source, "transfers").na.drop().count()
    assert row.n_rows == math.ceil(0.2 * n)
    holdout = training.write_holdout_csv(spark, source)
    fair_share = holdout.where("isFraud = 0").count() / holdout.count()
    assert row.accuracy > fair_share


def test_precision_recall_floor(spark):
    row = training.holdout_precision_recall(spark, data_dir(SOURCE)).collect()[0]
    assert row.recall >= 0.75
    assert row.f1 == pytest.approx(2 * row.precision * row.recall / (row.precision + row.recall))


def test_forest_predictions_repeat_and_pass_floor(spark):
    source = data_dir(SOURCE)
    first = training.train_random_forest(spark, source)
    second = training.train_random_forest(spark, source)
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in second.collect())
    frauds = [r for r in a if r[1] == 1]
    assert sum(1 for r in frauds if r[2] == 1) >= 0.75 * len(frauds)


def test_compare_catalog_models(spark):
    source = data_dir(SOURCE)
    rows = {r.model_name: r for r in training.compare_catalog_models(spark, source).collect()}
    assert set(rows) == {"fraud_boosted", "fraud_forest", "fraud_boosted_quick"}
    prepared = training.prepared_transfers(spark, source, checkpoint=False)
    holdout = prepared.where("split = 'test'")
    fair_share = holdout.where("isFraud = 0").count() / holdout.count()
    for row in rows.values():
        assert row.n_test == holdout.count()
        assert row.accuracy > fair_share and row.recall >= 0.75


def test_score_points_keeps_rows(spark):
    source = data_dir(SOURCE)
    scored = points.score_points_with_named_model(spark, source, "points_model_c")
    raw = read_table(spark, source, "labelled_points")
    assert scored.count() == raw.count()
    blank = scored.where("feature_1 IS NULL OR isnan(feature_1) OR feature_2 IS NULL OR isnan(feature_2)")
    assert blank.where("prediction IS NOT NULL").count() == 0
    assert scored.where("prediction NOT IN (0, 1)").count() == 0


def test_hourly_activity_sets_aside_unparsed_text(spark):
    from txnscore.plans import pickups
    from txnscore.workspace import job_dir

    source = data_dir("odd")
    hist = {r.hour: r.n for r in pickups.hourly_pickup_activity(spark, source).collect()}
    folder = job_dir(spark, "hourly_pickups", source)
    unparsed = spark.read.parquet(f"{folder}/unparsed")
    at_hour = spark.read.parquet(f"{folder}/rows/_part=at_hour")
    raw = read_table(spark, source, "pickups")
    text = raw.where("date_time IS NOT NULL").count()
    assert sum(hist.values()) + unparsed.agg(F.sum("n")).collect()[0][0] == text
    assert at_hour.count() == hist[17]
    lazy = pickups.hourly_activity(raw)
    assert sorted(tuple(r) for r in lazy.unparsed.collect()) == sorted(tuple(r) for r in unparsed.collect())
    one_pass = pickups.profile_hours_to(raw, f"{folder}-again")
    assert sorted(map(tuple, one_pass.at_hour.collect()), key=repr) == sorted(
        map(tuple, lazy.at_hour.collect()), key=repr
    )


def test_hand_written_pickups(spark):
    from txnscore.plans.pickups import hourly_activity

    # Made-up pickups with the header in mixed case and a time column named Date/Time.
    rows = [
        ("9/1/2014 0:00:00", 40.70, -74.00),
        ("9/1/2014 16:59:59", 40.71, -74.01),
        ("9/1/2014 17:00:00", 40.72, -74.02),
        ("9/2/2014 17:59:59", 40.73, -74.03),
        ("9/30/2014 23:59:59", 40.74, -74.04),
    ]
    df = spark.createDataFrame(rows, "`Date/Time` string, Lat double, Lon double")
    activity = hourly_activity(df, 17, col="date/time")
    hist = {r.hour: r.n for r in activity.histogram.collect()}
    assert len(hist) == 24
    assert {h: n for h, n in hist.items() if n} == {0: 1, 16: 1, 17: 2, 23: 1}
    assert sorted(r.lat for r in activity.at_hour.collect()) == [40.72, 40.73]
    assert activity.at_hour.columns == ["date/time", "lat", "lon"]
    assert activity.unparsed.count() == 0


def test_scoring_run_writes_shares_and_preview(spark):
    from txnscore.workspace import job_dir

    source = data_dir(SOURCE)
    scored = scoring.score_transfers(spark, source)
    folder = job_dir(spark, "scoring", source)
    shares = {r.verdict: r.n for r in spark.read.parquet(f"{folder}/shares").collect()}
    want = {v: scored.where(F.col("verdict") == v).count() for v in ("Fraud", "Fair")}
    assert shares == want
    assert spark.read.parquet(f"{folder}/preview").count() == 20
    exported = spark.read.option("header", "true").csv(f"{folder}/scored")
    assert exported.count() == scored.count()


def test_quarantine_tables_split_the_feed(spark):
    from txnscore.workspace import job_dir

    source = data_dir("odd")
    raw = read_table(spark, source, "transfers")
    cleaning.quarantine_bad_transfers(spark, source)
    folder = job_dir(spark, "quarantine", source)
    clean = spark.read.parquet(f"{folder}/_table=clean")
    held = spark.read.parquet(f"{folder}/_table=quarantine")
    assert held.where("problem IS NULL").count() == 0
    assert clean.where("problem IS NOT NULL").count() == 0
    assert clean.count() + held.count() == raw.count()
    assert clean.drop("problem").exceptAll(raw).count() == 0
