"""Fitted trees as Spark ML models, through the format in which Spark ML saves them."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.ml.boosting import Tree
from txnscore.workspace import work_root

NODES = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,"
    " rawCount: bigint, gain: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
UNKNOWN = float("nan")


def _node_rows(at: int, tree: Tree, thresholds: Sequence[np.ndarray]) -> list[tuple]:
    """One row per node. The variance within a node is not known; its gain and rows are."""
    rows = []
    columns = (tree.feature, tree.cut, tree.left, tree.count, tree.total, tree.means, tree.gain)
    for node, (feature, cut, left, count, _, mean, gain) in enumerate(zip(*(c.tolist() for c in columns))):
        stats = [float(count), mean * count, UNKNOWN]
        if left == node:
            below = (-1, -1, (-1, [], -1))
        else:
            below = (left, left + 1, (feature, [float(thresholds[feature][cut])], -1))
        rows.append((at, (node, mean, UNKNOWN, stats, int(count), gain, *below)))
    return rows


def boosted_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[Tree],
    weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """The Spark ML model of boosted ``trees``, with the settings of ``estimator``."""
    rows = [row for at, tree in enumerate(trees) for row in _node_rows(at, tree, thresholds)]
    nodes = spark.createDataFrame(rows, NODES)
    about = dict(numFeatures=len(thresholds), numTrees=len(trees))
    return _loaded(GBTClassificationModel, "regression.DecisionTreeRegressionModel", estimator, nodes, weights, about)


def forest_model(
    estimator: RandomForestClassifier, nodes: DataFrame, n_features: int, n_classes: int
) -> RandomForestClassificationModel:
    """The Spark ML model of a forest's ``nodes``, with the settings of ``estimator``."""
    n = F.aggregate("counts", F.lit(0.0), lambda total, count: total + count)
    squares = F.aggregate("counts", F.lit(0.0), lambda total, count: total + count * count)
    is_leaf = F.col("left") < 0
    split = F.struct(
        F.when(is_leaf, -1).otherwise(F.col("feature")),
        F.when(is_leaf, F.array().cast("array<double>")).otherwise(F.array("threshold")),
        F.lit(-1),
    )
    node = F.struct(
        "id", (F.array_position("counts", F.array_max("counts")) - 1).cast("double"), 1 - squares / (n * n), "counts",
        n.cast("bigint"), "gain", "left", F.when(is_leaf, -1).otherwise(F.col("left") + 1), split,
    )
    named = nodes.select(F.col("tree").alias("treeID"), node.cast(NODES.split("nodeData ")[1]).alias("nodeData"))
    about = dict(numFeatures=n_features, numClasses=n_classes, numTrees=estimator.getNumTrees())
    weights = [1.0] * estimator.getNumTrees()
    kind = "classification.DecisionTreeClassificationModel"
    return _loaded(RandomForestClassificationModel, kind, estimator, named, weights, about)


def _loaded(model_class, tree_kind: str, estimator, nodes: DataFrame, weights: Sequence[float], about: dict):
    spark = nodes.sparkSession
    known = [p for p in estimator.params if estimator.isDefined(p)]
    settings = {p.name: estimator.getOrDefault(p) for p in known if estimator.isSet(p)}
    defaults = {p.name: estimator.getOrDefault(p) for p in known if not estimator.isSet(p)}

    def described(kind: str, uid: str, **more) -> str:
        about = {"class": f"org.apache.spark.ml.{kind}", "timestamp": int(time.time() * 1000)}
        about |= {"sparkVersion": spark.version, "uid": uid, "paramMap": {}, "defaultParamMap": {}}
        return json.dumps(about | more)

    uri = f"{work_root(spark)}/steps/trees-{uuid.uuid4().hex}"
    model = described(
        f"classification.{model_class.__name__}", estimator.uid, paramMap=settings, defaultParamMap=defaults, **about
    )
    each = [(at, described(tree_kind, f"{estimator.uid}_{at}"), float(weight)) for at, weight in enumerate(weights)]
    spark.createDataFrame([(model,)], "value string").coalesce(1).write.text(f"{uri}/metadata")
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").write.parquet(f"{uri}/treesMetadata")
    nodes.write.parquet(f"{uri}/data")
    return model_class.load(uri)
