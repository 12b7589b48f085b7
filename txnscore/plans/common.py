"""Shared pieces of the jobs: input tables, catalog settings, published models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txnscore.ml.settings import ModelSettings, catalog_settings
from txnscore.ml.store import has_model, load_model
from txnscore.sources.tables import read_table
from txnscore.workspace import job_dir, model_store

TRANSFERS = "transfers"
FRAUD_REPORTS = "fraud_reports"
PICKUPS = "pickups"
LABELLED_POINTS = "labelled_points"
MODEL_CATALOG = "model_catalog"

# Catalog names the jobs use.
PUBLISHED_MODEL = "fraud_boosted"
FOREST_MODEL = "fraud_forest"
QUICK_MODEL = "fraud_boosted_quick"
POINT_MODELS = ("points_model_a", "points_model_b", "points_model_c")


def transfers(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, TRANSFERS)


def settings_for(spark: SparkSession, source: str, name: str) -> ModelSettings:
    """The catalog settings named ``name``; ``KeyError`` if the catalog has no such row."""
    settings = catalog_settings(read_table(spark, source, MODEL_CATALOG))
    if name not in settings:
        raise KeyError(f"model {name!r} is not in the model catalog")
    return settings[name]


def all_settings(spark: SparkSession, source: str) -> dict[str, ModelSettings]:
    return catalog_settings(read_table(spark, source, MODEL_CATALOG))


def store_of(spark: SparkSession, source: str) -> str:
    return model_store(spark, source)


def holdout_uri(spark: SparkSession, source: str) -> str:
    """Where the holdout CSV of ``source`` is written."""
    return job_dir(spark, "holdout", source)


def published_model(spark: SparkSession, source: str, name: str = PUBLISHED_MODEL) -> PipelineModel:
    """The model published under ``name``, training and publishing it first if the store has none."""
    store = store_of(spark, source)
    if not has_model(spark, store, name):
        from txnscore.plans.training import train_and_publish

        train_and_publish(spark, source, name)
    return load_model(spark, store, name)
