"""Random forests: deep trees without a pass over all rows per level, as good as Spark ML's own."""

from __future__ import annotations

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from txnscore.ml import forest
from txnscore.ml.scoring import fit, score
from txnscore.ml.settings import FOREST, ModelSettings
from txnscore.ml.store import load_model
from txnscore.plans import training
from txnscore.plans.common import FOREST_MODEL, store_of

SETTINGS = ModelSettings("m", FOREST, "label", ("a", "b"), max_depth=14, seed=3, num_trees=6)


def labelled(spark, n: int):
    rows = spark.range(n).selectExpr(
        "cast(hash(id) % 400 as double) AS a", "cast(hash(id, 1) % 300 as double) AS b", "hash(id, 2) % 20 = 0 AS odd"
    )
    return rows.selectExpr("a", "b", "int((a * b > 9000 or a < -250) != odd) AS label")


def test_deep_trees_need_no_further_passes(spark):
    rows, jobs = labelled(spark, 5_000).persist(), []
    for depth in (3, 14):
        group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(group, "fit")
        fit(replace(SETTINGS, max_depth=depth), rows)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0] + 2


def test_large_nodes_give_the_same_trees(spark, monkeypatch):
    """Nodes split in passes over all rows, and nodes grown by one task: the trees are the same."""
    rows, settings = labelled(spark, 4_000).persist(), replace(SETTINGS, features=("a",))
    whole = fit(settings, rows).stages[-1].toDebugString.split("\n")[1:]
    monkeypatch.setattr(forest, "NODE_ROWS", 700)
    assert fit(settings, rows).stages[-1].toDebugString.split("\n")[1:] == whole and len(whole) > 200


@pytest.mark.parametrize("node_rows", [forest.NODE_ROWS, 2_000])
def test_as_good_as_spark_ml_with_three_classes(spark, monkeypatch, node_rows):
    monkeypatch.setattr(forest, "NODE_ROWS", node_rows)
    rows = labelled(spark, 12_000).withColumn("label", F.when(F.col("b") > 200, 2).otherwise(F.col("label")))
    train, test = rows.randomSplit([0.7, 0.3], 1)
    settings = replace(SETTINGS, num_trees=20, max_depth=8)
    right = F.avg((F.col("label") == F.col("prediction")).cast("double"))
    ours, theirs = (score(test, m).agg(right).first()[0] for m in (fit(settings, train), settings.pipeline().fit(train)))
    assert ours > 0.9 and ours > theirs - 0.02


def test_the_published_forest_is_the_one_measured(spark, monkeypatch):
    """Also where its large nodes are split in passes over all rows."""
    monkeypatch.setattr(forest, "NODE_ROWS", 1_000)
    source = data_dir("sf0.001")
    row = training.train_and_publish_forest(spark, source).first()
    holdout = training.prepared_transfers(spark, source).where("split = 'test'")
    model = load_model(spark, store_of(spark, source), FOREST_MODEL)
    right = score(holdout, model).where("prediction = isFraud").count()
    assert row.n_counted == row.n_test == holdout.count() and row.accuracy == pytest.approx(right / row.n_test)
    assert model.stages[-1].getNumTrees == 100 and row.accuracy > holdout.where("isFraud = 0").count() / row.n_test
