"""Two-feature models over the labelled points: fit by catalog name, load by name, score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.ml.scoring import evaluate, evaluate_all, fit_all, score
from txnscore.ml.store import has_model, load_model, publish_model
from txnscore.operators.reports import accuracy
from txnscore.operators.validate import drop_incomplete, require_columns
from txnscore.plans.common import LABELLED_POINTS, POINT_MODELS, all_settings, store_of
from txnscore.sources.csv import read_csv_typed
from txnscore.sources.tables import read_table

POINT_COLUMNS = ("feature_1", "feature_2", "target")


class UnknownModelError(KeyError):
    """The requested model name is not one of the known models."""


def points(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, LABELLED_POINTS)


def point_settings(spark: SparkSession, source: str):
    """Catalog settings of the models trained on the labelled points (label ``target``)."""
    return {n: s for n, s in all_settings(spark, source).items() if s.label == "target"}


def train_point_models(spark: SparkSession, source: str) -> DataFrame:
    """Fit every point model of the catalog on the complete labelled points, store
    each under its name and report its accuracy on the training rows."""
    df = require_columns(points(spark, source), POINT_COLUMNS)
    train = drop_incomplete(df.select(*POINT_COLUMNS))
    store = store_of(spark, source)
    catalog = [s for _, s in sorted(point_settings(spark, source).items())]
    models = fit_all(catalog, train)
    rows, schema = [], None
    for settings in catalog:
        model = models[settings.model_name]
        publish_model(model, store, settings.model_name)
        measured = accuracy(score(train, model), "target", "prediction").select(
            F.lit(settings.model_name).alias("model_name"),
            F.lit(settings.algorithm).alias("algorithm"),
            F.col("n_counted").alias("n_train"),
            F.col("accuracy").alias("train_accuracy"),
        )
        # One measured row per catalog model: a handful in all.
        rows.extend(measured.collect())
        schema = measured.schema
    return spark.createDataFrame(rows, schema)


def point_model(spark: SparkSession, source: str, name: str):
    """Load point model ``name``, fitting the catalog's point models first if it is not stored.

    Raises ``UnknownModelError`` for a name that is not a point model.
    """
    if name not in POINT_MODELS:
        raise UnknownModelError(f"unknown model name {name!r}; choose one of {', '.join(POINT_MODELS)}")
    store = store_of(spark, source)
    if not has_model(spark, store, name):
        train_point_models(spark, source)
    return load_model(spark, store, name)


def score_points_with_named_model(
    spark: SparkSession, source: str, name: str = POINT_MODELS[0]
) -> DataFrame:
    """Every labelled point with the prediction of the model stored as ``name``."""
    model = point_model(spark, source, name)
    df = require_columns(points(spark, source), POINT_COLUMNS)
    return score(df.select(*POINT_COLUMNS), model)


def evaluate_named_model(spark: SparkSession, source: str, name: str = POINT_MODELS[0]) -> DataFrame:
    """One row: the model name, all rows, rows counted and accuracy."""
    model = point_model(spark, source, name)
    df = require_columns(points(spark, source), POINT_COLUMNS)
    return evaluate(df, model, "target").select(
        F.lit(name).alias("model_name"), "n_rows", "n_counted", "accuracy"
    )


def evaluate_csv_file(spark: SparkSession, source: str, store: str = "") -> DataFrame:
    """Measure every point model on the labelled CSV at the URI ``source``, whose types nobody declared.

    One row per model, from one pass over the file. The models come from ``store``, by
    default the session's model store; a missing column is named in the error.
    """
    store = store or store_of(spark, source)
    labelled = require_columns(read_csv_typed(spark, source), POINT_COLUMNS)
    models = {name: load_model(spark, store, name) for name in POINT_MODELS}
    return evaluate_all(labelled, models, "target")
