"""Boosted trees: the same trees as Spark ML's own learner finds, from small blocks of rows."""

from __future__ import annotations

import numpy as np
import pytest

from txnscore.ml.boosting import Tree, candidate_thresholds, reached
from txnscore.ml.scoring import fit, score
from txnscore.ml.settings import BOOSTED, ModelSettings

SETTINGS = ModelSettings("m", BOOSTED, "label", ("a", "b"), max_depth=3, seed=3, max_iter=4, step_size=0.3)


def labelled(spark, n: int):
    rows = spark.range(n).selectExpr(
        "cast(hash(id) % 40 as double) AS a", "cast(hash(id, 1) % 30 as double) AS b", "hash(id, 2) % 20 = 0 AS odd"
    )
    return rows.selectExpr("a", "b", "int((a * b > 90 or a < -25) != odd) AS label")


def lines(model) -> tuple[list[str], list[float]]:
    """The splits of all trees as text, and the values of their leaves."""
    text = [line.strip() for line in model.stages[-1].toDebugString.split("\n")[1:]]
    leaves = [float(line.split()[1]) for line in text if line.startswith("Predict")]
    return [line for line in text if not line.startswith("Predict")], leaves


def test_trees_are_those_of_spark_ml(spark):
    rows = labelled(spark, 6_000).persist()
    ours, theirs = fit(SETTINGS, rows), SETTINGS.pipeline().fit(rows)
    (splits, leaves), (wanted_splits, wanted_leaves) = lines(ours), lines(theirs)
    assert splits == wanted_splits and len(leaves) > 20
    assert leaves == pytest.approx(wanted_leaves, abs=1e-7)
    assert ours.stages[-1].treeWeights == theirs.stages[-1].treeWeights
    assert ours.stages[-1].featureImportances.toArray() == pytest.approx(
        theirs.stages[-1].featureImportances.toArray(), abs=1e-6
    )
    differ = score(score(rows, ours), theirs, prediction="other").where("prediction != other")
    assert differ.isEmpty()


def test_many_rounds_keep_their_margins(spark):
    """Margins are computed from all trees again now and then, which must not change them."""
    rows = labelled(spark, 1_000).persist()
    settings = ModelSettings("m", BOOSTED, "label", ("a", "b"), max_depth=1, seed=3, max_iter=28, step_size=0.3)
    _, leaves = lines(fit(settings, rows))
    assert leaves == pytest.approx(lines(settings.pipeline().fit(rows))[1], abs=1e-6)


def test_labels_other_than_0_and_1_are_refused(spark):
    with pytest.raises(Exception, match="labels of 0 and 1"):
        fit(SETTINGS, labelled(spark, 100).selectExpr("a", "b", "2 AS label"))


def test_rows_find_the_same_leaf_in_small_and_large_trees():
    """A chain of splits on one feature; trees of more than 256 nodes are followed another way."""
    random = np.random.default_rng(1)
    bins = random.integers(0, 250, (2, 500)).astype(np.uint8)
    for n in (100, 200):
        left = np.arange(2 * n + 1)
        feature, cut = np.zeros_like(left), np.full_like(left, 256)
        at = 0
        for step in range(n):
            left[at], cut[at] = 2 * step + 1, step
            at = 2 * step + 2
        tree = Tree(feature, cut, left, count=left, total=left, gain=left, depth=n)
        wanted = [2 * v + 1 if v < n else 2 * n for v in bins[0].tolist()]
        assert reached(bins, tree).tolist() == wanted


def test_candidate_thresholds():
    assert candidate_thresholds(np.array([3.0, 1.0, 1.0, 2.0]), 5).tolist() == [1.5, 2.5]
    chosen = candidate_thresholds(np.arange(1000.0), 9)
    assert len(chosen) == 9 and np.abs(np.diff(chosen) - 100).max() <= 1
