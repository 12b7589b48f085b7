"""The model store: fitted pipelines saved by name under one root URI.

Models are saved in Spark ML's own format (JSON metadata and Parquet data), so
loading one never runs stored code. Each name has a folder of numbered versions, and the
newest one is live. A version appears there in one step and stays, so loading works
at any moment, also while a newer model is being published. Loading reads the store
each time; nothing is cached.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.ml.settings import BOOSTED, FOREST
from txnscore.workspace import child_names, move, path_exists


class ModelNotFoundError(LookupError):
    """No model is stored under the requested name."""


def model_uri(store: str, name: str) -> str:
    if not name or "/" in name:
        raise ValueError(f"invalid model name {name!r}")
    return f"{store.rstrip('/')}/{name}"


def publish_model(
    model: PipelineModel, store: str, name: str, check: Callable[[PipelineModel], None] | None = None
) -> str:
    """Save ``model`` as the newest version of ``name``, which makes it live.

    The model is written beside the store's models and moved into place when it is
    complete, so an interrupted save leaves the earlier model live. ``check`` gets the
    saved copy, loaded again, before it goes live; an error it raises leaves the earlier
    model live, too. Earlier versions are kept.
    """
    spark, turn = SparkSession.getActiveSession(), uuid.uuid4().hex
    new = f"{store.rstrip('/')}/_saving/{name}-{turn}"
    model.write().save(new)
    if check:
        check(PipelineModel.load(new))
    newest = model_version(spark, store, name)
    number = int(newest.split("-")[0]) + 1 if newest else 1
    uri = f"{model_uri(store, name)}/{number:08d}-{turn}"
    move(spark, new, uri)
    return uri


def model_version(spark: SparkSession, store: str, name: str) -> str | None:
    """The live version of ``name``, which changes with every publish; None if there is none.

    Saving a model ends with its last stage. A version without it is still being copied, on
    file systems that do not move folders in one step, and does not count yet.
    """
    folder = model_uri(store, name)
    for version in sorted(child_names(spark, folder), reverse=True):
        stages = child_names(spark, f"{folder}/{version}/stages")
        if stages and path_exists(spark, f"{folder}/{version}/stages/{max(stages)}/data/_SUCCESS"):
            return version
    return None


def has_model(spark: SparkSession, store: str, name: str) -> bool:
    """Whether a complete model is stored under ``name``."""
    return model_version(spark, store, name) is not None


def live_uri(spark: SparkSession, store: str, name: str) -> str:
    """Where the live version of ``name`` is stored; ``ModelNotFoundError`` if there is none."""
    version = model_version(spark, store, name)
    if version is None:
        raise ModelNotFoundError(f"no model named {name!r} in {store}")
    return f"{model_uri(store, name)}/{version}"


def load_model(
    spark: SparkSession, store: str, name: str, version: str | None = None
) -> PipelineModel:
    """Load a version of ``name``, by default the live one."""
    if version is None:
        return PipelineModel.load(live_uri(spark, store, name))
    return PipelineModel.load(f"{model_uri(store, name)}/{version}")


# Catalog setting name -> Spark ML parameter name, for the classifier stage.
_PARAMS = {
    "label": "labelCol",
    "num_trees": "numTrees",
    "max_depth": "maxDepth",
    "max_iter": "maxIter",
    "step_size": "stepSize",
    "seed": "seed",
}


def describe_model(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The stored model's settings as rows of (model_name, param, value).

    Read from the saved stage metadata with Spark, so the rows show what is
    stored, not what was asked for: ``algorithm``, ``label``, ``features``
    (joined with commas, in order) and the tree settings that were set.
    """
    meta = spark.read.text(live_uri(spark, store, name) + "/stages/*/metadata")
    cls = F.get_json_object("value", "$.class")
    algorithm = F.when(cls.endswith("GBTClassificationModel"), F.lit(BOOSTED)).when(
        cls.endswith("RandomForestClassificationModel"), F.lit(FOREST)
    )
    inputs = F.get_json_object("value", "$.paramMap.inputCols")
    features = F.array_join(F.from_json(inputs, "array<string>"), ",")
    entries = [
        F.struct(F.lit("algorithm").alias("param"), algorithm.alias("value")),
        F.struct(F.lit("features").alias("param"), features.alias("value")),
    ] + [
        F.struct(
            F.lit(setting).alias("param"),
            F.get_json_object("value", f"$.paramMap.{param}").alias("value"),
        )
        for setting, param in _PARAMS.items()
    ]
    rows = meta.select(F.inline(F.array(*entries)))
    return rows.where(F.col("value").isNotNull()).select(
        F.lit(name).alias("model_name"), "param", "value"
    )
