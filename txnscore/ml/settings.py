"""Model settings: one named row of the model catalog, and the Spark ML pipeline it describes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

BOOSTED = "boosted_trees"
FOREST = "random_forest"

FEATURE_VECTOR = "feature_vector"
PREDICTION = "prediction"

# Candidate thresholds per feature. Spark's default of 32 coarsens large money
# amounts too much; 256 keeps splits close to exact ones.
MAX_BINS = 256
# Where Spark ML's own learner fits these settings, it checkpoints its cached
# state every 10 tree levels, if the session has a checkpoint folder.
CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class ModelSettings:
    """How to fit one named model."""

    model_name: str
    algorithm: str
    label: str
    features: tuple[str, ...]
    max_depth: int
    seed: int
    num_trees: int | None = None
    max_iter: int | None = None
    step_size: float | None = None
    max_bins: int = MAX_BINS

    def estimator(self):
        """The Spark ML classifier for these settings."""
        common = dict(
            featuresCol=FEATURE_VECTOR,
            labelCol=self.label,
            predictionCol=PREDICTION,
            maxDepth=self.max_depth,
            seed=self.seed,
            maxBins=self.max_bins,
            checkpointInterval=CHECKPOINT_INTERVAL,
        )
        if self.algorithm == BOOSTED:
            extra = {}
            if self.max_iter is not None:
                extra["maxIter"] = self.max_iter
            if self.step_size is not None:
                extra["stepSize"] = self.step_size
            return GBTClassifier(**common, **extra)
        if self.algorithm == FOREST:
            extra = {"numTrees": self.num_trees} if self.num_trees is not None else {}
            return RandomForestClassifier(
                **common, **extra, featureSubsetStrategy="sqrt", cacheNodeIds=True
            )
        raise ValueError(f"unknown algorithm {self.algorithm!r} for model {self.model_name!r}")

    def pipeline(self) -> Pipeline:
        """Assemble the features in order, then classify.

        Missing features become NaN in the vector instead of failing, so a
        scoring run keeps every row; scoring then blanks those predictions.
        Fitting needs clean rows.
        """
        assembler = VectorAssembler(
            inputCols=list(self.features), outputCol=FEATURE_VECTOR, handleInvalid="keep"
        )
        return Pipeline(stages=[assembler, self.estimator()])


def catalog_settings(catalog: DataFrame) -> dict[str, ModelSettings]:
    """All rows of a model catalog table, by model name.

    The catalog is a handful of named settings that does not grow with the
    data, so it is read to the driver, where estimators are configured.
    """
    rows = catalog.select(
        "model_name", "algorithm", "label", "features", "num_trees",
        "max_iter", "max_depth", "step_size", "seed",
    ).collect()
    out = {}
    for r in rows:
        step = r["step_size"]
        out[r["model_name"]] = ModelSettings(
            model_name=r["model_name"],
            algorithm=r["algorithm"],
            label=r["label"],
            features=tuple(r["features"]),
            max_depth=int(r["max_depth"]),
            seed=int(r["seed"]),
            num_trees=None if r["num_trees"] is None else int(r["num_trees"]),
            max_iter=None if r["max_iter"] is None else int(r["max_iter"]),
            step_size=None if step is None or step != step else float(step),
        )
    return out
