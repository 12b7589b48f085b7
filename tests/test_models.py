"""Fitting, storing, reloading and scoring models; the preparation they rely on."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from txnscore.ml import store
from txnscore.ml.scoring import fit, score, training_rows
from txnscore.ml.settings import BOOSTED, FOREST, ModelSettings
from txnscore.ml.store import (
    ModelNotFoundError,
    describe_model,
    has_model,
    load_model,
    model_version,
    publish_model,
)
from txnscore.operators.validate import MissingColumnsError
from txnscore.plans import points, scoring, training
from txnscore.schema import FEATURES
from txnscore.sources.tables import read_table
from txnscore.workspace import move

# A problem with one exact answer: the label is "the step is in the second half
# of the span". With more bins than distinct steps every step is a candidate
# split, so two one-level trees learn it exactly.
KNOWN = ModelSettings(
    model_name="known_answer",
    algorithm=BOOSTED,
    label="second_half",
    features=FEATURES,
    max_depth=1,
    seed=42,
    max_iter=2,
    step_size=0.3,
    max_bins=1024,
)


@pytest.fixture(scope="module")
def prepared(spark):
    return training.prepared_transfers(spark, data_dir("sf0.001"))


def test_prepare_is_exact_and_clean(spark, prepared):
    raw = read_table(spark, data_dir("sf0.001"), "transfers")
    n = raw.na.drop().count()
    assert prepared.count() == n
    assert prepared.where("split = 'test'").count() == math.ceil(0.2 * n)
    assert prepared.columns == ["txn_id", *FEATURES, "type_code", "isFraud", "split"]


def test_prepare_names_missing_columns(spark):
    raw = read_table(spark, data_dir("sf0.001"), "transfers").drop("type", "amount")
    with pytest.raises(MissingColumnsError) as err:
        training.prepare(raw)
    assert set(err.value.missing) == {"type", "amount"}


def test_known_answer_model_through_store(spark, prepared, scratch):
    rows = prepared.withColumn("second_half", (F.col("step") > 372).cast("int"))
    model = fit(KNOWN, rows)
    publish_model(model, scratch, "known")
    reloaded = load_model(spark, scratch, "known")
    scored = score(rows, reloaded)
    assert scored.where("prediction != second_half").count() == 0
    assert scored.count() == rows.count()


def test_null_or_nan_features_give_null_prediction(spark, prepared):
    rows = prepared.withColumn("second_half", (F.col("step") > 372).cast("int"))
    model = fit(KNOWN, rows)
    probe = rows.limit(3).withColumn(
        "amount", F.when(F.col("txn_id") == rows.first().txn_id, F.lit(None)).otherwise(F.col("amount"))
    )
    probe = probe.union(rows.limit(1).withColumn("step", F.lit(None).cast("bigint"))).union(
        rows.limit(1).withColumn("oldbalanceDest", F.lit(float("nan")))
    )
    scored = score(probe, model).collect()
    for r in scored:
        missing = any(r[f] is None or (isinstance(r[f], float) and math.isnan(r[f])) for f in FEATURES)
        assert (r.prediction is None) == missing


def test_scoring_needs_the_features(spark, prepared):
    rows = prepared.withColumn("second_half", (F.col("step") > 372).cast("int"))
    model = fit(KNOWN, rows)
    with pytest.raises(MissingColumnsError):
        score(rows.drop("oldbalanceDest"), model)


def test_publish_replaces_and_describe_reads_store(spark, prepared, scratch):
    rows = prepared.withColumn("second_half", (F.col("step") > 372).cast("int"))
    first = fit(KNOWN, rows)
    publish_model(first, scratch, "m")
    v1 = model_version(spark, scratch, "m")
    forest = ModelSettings("m", FOREST, "second_half", FEATURES, max_depth=3, seed=11, num_trees=5)
    publish_model(fit(forest, rows), scratch, "m")
    assert model_version(spark, scratch, "m") != v1
    described = {r.param: r.value for r in describe_model(spark, scratch, "m").collect()}
    assert described == {
        "algorithm": "random_forest",
        "features": ",".join(FEATURES),
        "label": "second_half",
        "num_trees": "5",
        "max_depth": "3",
        "seed": "11",
    }
    with pytest.raises(ModelNotFoundError):
        load_model(spark, scratch, "absent")
    assert not has_model(spark, scratch, "absent")


def test_a_failed_check_leaves_the_earlier_model_live(spark, prepared, scratch):
    train = prepared.withColumn("second_half", (F.col("step") > 372).cast("int"))
    model = fit(KNOWN, train)
    publish_model(model, scratch, "live")
    before = model_version(spark, scratch, "live")

    def refuse(saved):
        assert saved.stages[-1].getNumTrees == model.stages[-1].getNumTrees
        raise RuntimeError("not good enough")

    with pytest.raises(RuntimeError, match="not good enough"):
        publish_model(fit(KNOWN, train), scratch, "live", refuse)
    assert model_version(spark, scratch, "live") == before


def test_a_model_loads_at_every_moment_of_a_publish(spark, prepared, scratch, monkeypatch):
    train = prepared.withColumn("second_half", (F.col("step") > 372).cast("int"))
    model = fit(KNOWN, train)
    publish_model(model, scratch, "live")
    first = model_version(spark, scratch, "live")
    moves = []

    def watched(session, uri, target):
        assert load_model(spark, scratch, "live") and model_version(spark, scratch, "live") == first
        move(session, uri, target)
        assert load_model(spark, scratch, "live") and load_model(spark, scratch, "live", first)
        moves.append(target)

    monkeypatch.setattr(store, "move", watched)
    uri = publish_model(model, scratch, "live")
    assert moves == [uri] and uri.endswith(model_version(spark, scratch, "live"))
    os.makedirs(os.path.join(scratch, "live", "99999999-incomplete", "stages"))
    assert uri.endswith(model_version(spark, scratch, "live"))


def test_describe_uses_plain_numbers(spark, prepared, scratch):
    rows = prepared.withColumn("second_half", (F.col("step") > 372).cast("int"))
    publish_model(fit(KNOWN, rows), scratch, "k")
    described = {r.param: r.value for r in describe_model(spark, scratch, "k").collect()}
    assert described["step_size"] == "0.3" and described["max_iter"] == "2" and described["seed"] == "42"


def test_flagship_shares(spark):
    source = data_dir("sf0.001")
    rows = {r.verdict: r for r in training.flagship_fraud_share(spark, source).collect()}
    prepared = training.prepared_transfers(spark, source)
    test_rows = prepared.where("split = 'test'")
    n_test = test_rows.count()
    frauds = test_rows.where("isFraud = 1").count()
    assert rows["Fraud"].n + rows["Fair"].n == n_test
    assert abs(rows["Fraud"].percent + rows["Fair"].percent - 100) < 1e-9
    assert 0.5 * frauds <= rows["Fraud"].n <= 2 * frauds


def test_published_model_quality_and_reload(spark):
    source = data_dir("sf0.01")
    row = training.train_and_publish_model(spark, source).collect()[0]
    prepared = training.prepared_transfers(spark, source)
    holdout = prepared.where("split = 'test'")
    fair_share = holdout.where("isFraud = 0").count() / holdout.count()
    assert row.n_test == holdout.count() and row.accuracy > fair_share
    matrix = {(r.isFraud, r.prediction): r.n for r in training.holdout_confusion_matrix(spark, source).collect()}
    assert sum(matrix.values()) == row.n_test
    assert matrix[(1, 1)] >= 0.75 * (matrix[(1, 1)] + matrix[(1, 0)])
    scored = scoring.score_transfers(spark, source)
    raw = read_table(spark, source, "transfers")
    assert scored.count() == raw.count()
    missing = scored.where(" OR ".join(f"{f} IS NULL OR isnan({f})" for f in FEATURES))
    assert missing.where("prediction IS NOT NULL").count() == 0
    by_type = {r.type: r for r in scoring.fraud_verdict_share_by_type(spark, source).collect()}
    for name in ("PAYMENT", "CASH_IN", "DEBIT"):
        if by_type[name].n_scored >= 100:
            assert by_type[name].percent < 5


def test_point_models_by_name(spark):
    source = data_dir("sf0.01")
    trained = {r.model_name: r for r in points.train_point_models(spark, source).collect()}
    assert set(trained) == {"points_model_a", "points_model_b", "points_model_c"}
    result = points.evaluate_named_model(spark, source, "points_model_b").collect()[0]
    counted = read_table(spark, source, "labelled_points").where(
        "target IS NOT NULL AND feature_1 IS NOT NULL AND NOT isnan(feature_1) AND feature_2 IS NOT NULL"
    )
    majority = max(counted.where("target = 1").count(), counted.where("target = 0").count()) / counted.count()
    assert result.accuracy > majority
    with pytest.raises(KeyError):
        points.evaluate_named_model(spark, source, "no_such_model")


def test_models_do_not_depend_on_how_rows_arrive(spark):
    rows = spark.range(3_000).selectExpr(
        "cast(hash(id) % 1000 as double) AS a", "cast(hash(id, 1) % 50 as double) AS b"
    )
    rows = rows.selectExpr("a", "b", "int(a * b > 3000 or a < -700) AS label")
    for algorithm in ("boosted_trees", "random_forest"):
        settings = ModelSettings(
            model_name="m", algorithm=algorithm, label="label", features=("a", "b"),
            num_trees=5, max_iter=4, max_depth=4, step_size=0.3, seed=3,
        )
        trees = [fit(settings, rows.repartition(n)).stages[-1].toDebugString for n in (2, 11)]
        assert trees[0].split("\n")[1:] == trees[1].split("\n")[1:]


def test_large_training_sets_are_dealt_finely(spark):
    """A pass over them waits for its last task, so a large one must not take a core for long."""
    rows = spark.range(2_500_000).selectExpr("cast(id % 1000 as double) AS a", "int(id % 2) AS label")
    dealt = training_rows(rows, ["a"], "label")
    assert dealt.rdd.getNumPartitions() >= 10
    dealt.unpersist()
