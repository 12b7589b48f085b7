"""Fitting and scoring with tree pipelines."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.functions.columns import any_missing, label_word
from txnscore.ml.boosting import boosted_trees
from txnscore.ml.forest import random_forest
from txnscore.ml.saved_trees import boosted_model, forest_model
from txnscore.ml.settings import FOREST, FEATURE_VECTOR, PREDICTION, ModelSettings
from txnscore.operators.validate import drop_incomplete, require_columns


# Rows per partition of a training set, and the fewest partitions it is spread over. Every
# pass of a fit waits for its last task, so tasks are small enough to keep all cores busy.
ROWS_PER_PARTITION = 250_000
LEAST_PARTITIONS = 8


def training_rows(train: DataFrame, features, label: str) -> DataFrame:
    """The feature and label columns of complete rows, cached for the passes a fit makes.
    Unpersist it when done.

    Rows with a missing feature or label are left out, since a tree cannot learn from NaN.
    Tree learners draw samples per partition, so rows are placed by a hash of their values,
    in a number of partitions that follows from their count, and sorted there: the same rows
    give the same model however they arrive and however large the cluster is.
    """
    names = [*features, label]
    require_columns(train, names)
    columns = [F.col(f"`{n}`") for n in names]
    rows = drop_incomplete(train.select(*columns))
    partitions = max(LEAST_PARTITIONS, math.ceil(rows.count() / ROWS_PER_PARTITION))
    placed = rows.repartition(partitions, F.xxhash64(*columns))
    return placed.sortWithinPartitions(*columns).persist()


def fit(settings: ModelSettings, train: DataFrame) -> PipelineModel:
    """Fit the settings' pipeline on the complete rows of ``train``."""
    return fit_all([settings], train)[settings.model_name]


def fit_all(settings: Sequence[ModelSettings], train: DataFrame) -> dict[str, PipelineModel]:
    """Fit several models on the same rows, caching each distinct set of
    feature and label columns once; returns the models by name."""
    models: dict[str, PipelineModel] = {}
    by_columns: dict[tuple, list[ModelSettings]] = {}
    for s in settings:
        by_columns.setdefault((tuple(s.features), s.label), []).append(s)
    for (features, label), group in by_columns.items():
        rows = training_rows(train, features, label)
        try:
            for s in group:
                models[s.model_name] = _fitted(s, rows)
        finally:
            rows.unpersist()
    return models


def _fitted(settings: ModelSettings, rows: DataFrame) -> PipelineModel:
    assembler, boosting = settings.pipeline().getStages()
    if settings.algorithm == FOREST:
        forest = boosting
        nodes, n_classes = random_forest(
            rows, settings.features, settings.label, num_trees=forest.getNumTrees(),
            max_depth=forest.getMaxDepth(), max_bins=forest.getMaxBins(), seed=forest.getSeed(),
        )
        return PipelineModel([assembler, forest_model(forest, nodes, len(settings.features), n_classes)])
    trees, weights, thresholds = boosted_trees(
        rows, settings.features, settings.label,
        max_iter=boosting.getMaxIter(), step_size=boosting.getStepSize(),
        max_depth=boosting.getMaxDepth(), max_bins=boosting.getMaxBins(), seed=boosting.getSeed(),
    )
    return PipelineModel([assembler, boosted_model(rows.sparkSession, boosting, trees, weights, thresholds)])


def _features_of(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def score(
    df: DataFrame,
    model: PipelineModel,
    prediction: str = PREDICTION,
    verdict: str | None = None,
) -> DataFrame:
    """Add an integer ``prediction`` to every row, and optionally its word.

    Every input column passes through. The prediction is NULL exactly when one
    of the model's features is NULL or NaN; rows with equal features get equal
    predictions. The fitted trees run as a JVM expression inside the same
    stage as the scan, so scoring adds no shuffle and no Python worker, and it
    works unchanged on a streaming frame.
    """
    features = _features_of(model)
    require_columns(df, features)
    classifier = model.stages[-1].copy()
    classifier.setPredictionCol("_predicted").setRawPredictionCol("")
    if classifier.hasParam("probabilityCol"):
        classifier.setProbabilityCol("")
    scoring = PipelineModel(stages=[model.stages[0], classifier])
    missing = any_missing(df, features)
    scored = scoring.transform(df).withColumn(
        prediction, F.when(~missing, F.col("_predicted").cast("int"))
    )
    out = scored.drop(FEATURE_VECTOR, "_predicted")
    if verdict:
        out = out.withColumn(verdict, label_word(prediction))
    return out


def predict_holdout(model: PipelineModel, holdout: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Score the holdout rows and keep ``keep`` plus ``prediction``."""
    return score(holdout, model).select(*[F.col(f"`{c}`") for c in keep], PREDICTION)


def evaluate_all(df: DataFrame, models: dict[str, PipelineModel], label: str) -> DataFrame:
    """Measure several models in one pass over ``df``: ``model_name, n_rows, n_counted, accuracy``."""
    require_columns(df, [label])
    scored, measures, rows = df, [F.count(F.lit(1)).alias("n_rows")], []
    for at, (name, model) in enumerate(models.items()):
        scored = score(scored, model, prediction=f"_prediction{at}")
        lab, pred = F.col(f"`{label}`"), F.col(f"_prediction{at}")
        right = F.when(lab.isNotNull() & pred.isNotNull(), (lab == pred).cast("double"))
        measures += [F.count(right).alias(f"n{at}"), F.avg(right).alias(f"accuracy{at}")]
        own = [F.col(f"n{at}").alias("n_counted"), F.col(f"accuracy{at}").alias("accuracy")]
        rows.append(F.struct(F.lit(name).alias("model_name"), F.col("n_rows"), *own))
    return scored.agg(*measures).select(F.inline(F.array(*rows)))


def evaluate(df: DataFrame, model: PipelineModel, label: str) -> DataFrame:
    """One row: all rows, rows with both label and prediction, and accuracy over those."""
    scored = score(df, model, prediction="_prediction")
    lab, pred = F.col(f"`{label}`"), F.col("_prediction")
    counted = lab.isNotNull() & pred.isNotNull()
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(counted).alias("n_counted"),
        F.avg(F.when(counted, (lab == pred).cast("double"))).alias("accuracy"),
    )
