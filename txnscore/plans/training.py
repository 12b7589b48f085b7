"""Preparing transfers, fitting models on them, measuring and publishing.

The prepared rows are the cleaned, coded transfers with their split side. The
split's boundary is computed eagerly, so the rows are a narrow plan over the
scan; the fits cache only their feature columns and checkpoint their own
iterations, so a lost executor never replays a whole fit.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.columns import type_code
from txnscore.ml.scoring import fit, fit_all, predict_holdout, score
from txnscore.ml.settings import ModelSettings
from txnscore.ml.store import describe_model, publish_model as save_model
from txnscore.operators.dedup import first_arrival
from txnscore.operators.reports import binary_metrics, class_share, pair_counts
from txnscore.operators.split import TEST, TRAIN, exact_split, hash_split
from txnscore.operators.validate import drop_incomplete, require_columns
from txnscore.plans.common import (
    FOREST_MODEL,
    FRAUD_REPORTS,
    PUBLISHED_MODEL,
    QUICK_MODEL,
    all_settings,
    holdout_uri,
    published_model,
    settings_for,
    store_of,
    transfers,
)
from txnscore.plans.labels import last_labels
from txnscore.schema import FEATURES, KEY, LABEL, TYPE, TYPE_CODES
from txnscore.sources.csv import read_csv, write_csv
from txnscore.sources.tables import read_table, stored

# Columns a table needs before it can be prepared for training.
TRAINING_COLUMNS = (*FEATURES, TYPE, LABEL)
HOLDOUT_TYPES = {"step": "bigint", **{f: "double" for f in FEATURES[1:]}, LABEL: "int"}


def prepare(df: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Validate, clean, code and split transfers.

    Fails naming any missing training column. Drops rows with NULL or NaN in
    any column; adds ``type_code`` (NULL for text without a code, keeping the
    row); keeps the key, the six features and the label; and marks exactly
    ``ceil(test_size * n)`` of the n surviving rows as 'test'.
    """
    require_columns(df, TRAINING_COLUMNS)
    keep = [KEY] if KEY in df.columns else []
    clean = drop_incomplete(df)
    coded = clean.select(
        *[F.col(c) for c in keep],
        *[F.col(f) for f in FEATURES],
        type_code(TYPE, TYPE_CODES).alias("type_code"),
        F.col(LABEL),
    )
    return exact_split(coded, test_size=test_size, seed=seed)


def prepared_transfers(
    spark: SparkSession, source: str, seed: int = 42, checkpoint: bool = False
) -> DataFrame:
    """The prepared transfers of ``source``.

    The split's boundary is found eagerly, so what is left is a short, narrow
    plan over the Parquet scan (filter, project, compare with a literal):
    reading it again, or after a lost executor, is one pruned scan. Fits cache
    their own feature columns. ``checkpoint`` writes the rows once to the
    session's checkpoint folder instead, for callers that read them many times
    from a slow source.
    """
    prepared = prepare(transfers(spark, source), seed=seed)
    return prepared.checkpoint(eager=True) if checkpoint else prepared


def write_holdout(prepared: DataFrame, uri: str) -> str:
    """Write the test rows as CSV: the six features in order, then the label."""
    test = prepared.where(F.col("split") == TEST).select(*FEATURES, LABEL)
    return write_csv(test, uri)


def read_holdout(spark: SparkSession, uri: str) -> DataFrame:
    return read_csv(spark, uri, types=HOLDOUT_TYPES)


def prepare_training_set(spark: SparkSession, source: str) -> DataFrame:
    """Prepare transfers of ``source``; returns the prepared rows.

    They are stored, so that fits and measures do not read the transfers again.
    Writes the holdout CSV, and the rows and feature columns of each side
    (the split's shapes) beside it.
    """
    prepared = stored(prepared_transfers(spark, source), "prepared")
    uri = holdout_uri(spark, source)
    write_holdout(prepared, uri)
    shapes(prepared).write.mode("overwrite").parquet(f"{uri}_shapes")
    return prepared


def shapes(prepared: DataFrame, n_features: int = len(FEATURES)) -> DataFrame:
    """Rows per side ('train' and 'test', both always present) and the feature count."""
    return class_share(prepared, "split", {TRAIN: TRAIN, TEST: TEST}, name="split").select(
        "split", F.col("n").alias("n_rows"), F.lit(n_features).cast("int").alias("n_columns")
    )


def split_shapes(spark: SparkSession, source: str) -> DataFrame:
    return shapes(prepared_transfers(spark, source))


def write_holdout_csv(spark: SparkSession, source: str) -> DataFrame:
    """Write the holdout CSV, replacing an earlier one, and read it back."""
    uri = write_holdout(prepared_transfers(spark, source), holdout_uri(spark, source))
    return read_holdout(spark, uri)


def split_train_test(spark: SparkSession, source: str) -> DataFrame:
    """Exact 80/20 split of transfers by txn_id, seed 42."""
    return exact_split(transfers(spark, source), key=KEY, test_size=0.2, seed=42)


def approx_split_train_test(spark: SparkSession, source: str) -> DataFrame:
    """About 80/20 split of transfers by txn_id, seed 42, each key on its own."""
    return hash_split(transfers(spark, source), key=KEY, test_size=0.2, seed=42)


def fit_on_training_side(settings: ModelSettings, prepared: DataFrame) -> PipelineModel:
    return fit(settings, prepared.where(F.col("split") == TRAIN))


def holdout_predictions(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """txn_id, isFraud and the model's prediction for every holdout row."""
    holdout = prepared.where(F.col("split") == TEST)
    keep = [c for c in (KEY, LABEL) if c in prepared.columns]
    return predict_holdout(model, holdout, keep)


def _fit_named(spark: SparkSession, source: str, name: str) -> DataFrame:
    prepared = prepared_transfers(spark, source)
    model = fit_on_training_side(settings_for(spark, source, name), prepared)
    return holdout_predictions(model, prepared)


def train_boosted_trees(spark: SparkSession, source: str) -> DataFrame:
    """Holdout predictions of boosted trees fitted with the published model's settings."""
    return _fit_named(spark, source, PUBLISHED_MODEL)


def train_random_forest(spark: SparkSession, source: str) -> DataFrame:
    """Holdout predictions of the catalog's random forest."""
    return _fit_named(spark, source, FOREST_MODEL)


def _stored_summary(spark: SparkSession, store: str, name: str) -> DataFrame:
    described = describe_model(spark, store, name)
    wide = described.groupBy("model_name").pivot("param", ["algorithm", "label", "features"]).agg(
        F.first("value")
    )
    return wide.select(
        "model_name",
        "algorithm",
        "label",
        F.size(F.split("features", ",")).cast("int").alias("n_features"),
    )


def publish_model(spark: SparkSession, source: str, name: str = PUBLISHED_MODEL) -> DataFrame:
    """Fit the named catalog model, publish it and describe what the store now holds."""
    prepared = prepared_transfers(spark, source)
    model = fit_on_training_side(settings_for(spark, source, name), prepared)
    store = store_of(spark, source)
    save_model(model, store, name)
    return _stored_summary(spark, store, name)


def _measure_reloaded(model: PipelineModel, reloaded: PipelineModel, holdout: DataFrame) -> tuple:
    """One pass over the holdout: (rows counted, accuracy) of the reloaded model.

    Fails unless the reloaded model predicts every holdout row exactly as the
    fitted one did.
    """
    both = score(score(holdout, model, prediction="_fitted"), reloaded)
    lab, pred = F.col(LABEL), F.col("prediction")
    counted = lab.isNotNull() & pred.isNotNull()
    differ, n_counted, measured = both.agg(
        F.count_if(~F.col("_fitted").eqNullSafe(pred)),
        F.count_if(counted),
        F.avg(F.when(counted, (lab == pred).cast("double"))),
    ).first()
    if differ:
        raise AssertionError(f"the reloaded model predicts {differ} holdout rows differently")
    return n_counted, measured


def train_and_publish(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Prepare and split, write the holdout CSV, fit ``name`` once, save that model,
    measure the saved copy on the holdout and publish it; one row of measures.

    If the saved copy predicts anything differently, the earlier model stays live.
    """
    settings = settings_for(spark, source, name)
    prepared = prepare_training_set(spark, source)
    model = fit_on_training_side(settings, prepared)
    store = store_of(spark, source)
    holdout, measures = prepared.where(F.col("split") == TEST), []
    save_model(model, store, name, lambda saved: measures.extend(_measure_reloaded(model, saved, holdout)))
    n_counted, measured = measures
    n_train, n_test = prepared.agg(
        F.count_if(F.col("split") == TRAIN), F.count_if(F.col("split") == TEST)
    ).first()
    return spark.createDataFrame(
        [(name, settings.algorithm, n_train, n_test, n_counted, measured)],
        "model_name STRING, algorithm STRING, n_train BIGINT, n_test BIGINT, "
        "n_counted BIGINT, accuracy DOUBLE",
    )


def train_and_publish_model(spark: SparkSession, source: str) -> DataFrame:
    return train_and_publish(spark, source, PUBLISHED_MODEL)


def train_and_publish_forest(spark: SparkSession, source: str) -> DataFrame:
    return train_and_publish(spark, source, FOREST_MODEL)


def with_verified_labels(feed: DataFrame, reports: DataFrame) -> DataFrame:
    """``feed`` with the newest investigated verdict in place of its label, where there is one.

    Adds ``verified``, whether the label comes from a report. Only verdicts of 0 and 1 count.
    """
    verdicts = last_labels(reports.where(F.col(LABEL).isin(0, 1)))
    joined = feed.join(verdicts, KEY, "left")
    label = F.coalesce("reported_isFraud", LABEL)
    return joined.withColumn(LABEL, label).withColumn("verified", F.col("reported_isFraud").isNotNull()).select(
        *feed.columns, "verified"
    )


def retrain_on_verified_labels(spark: SparkSession, source: str, name: str = PUBLISHED_MODEL) -> DataFrame:
    """Fit ``name`` again on investigated labels, measure it, and publish it as ``<name>_verified``.

    Labels are corrected before anything is dropped, so a transfer whose feed label is
    missing counts if it was investigated. Then one arrival per transfer stays, and 20 % of
    them are held out. The model stored as ``name`` is left as it is.
    """
    corrected = with_verified_labels(transfers(spark, source), read_table(spark, source, FRAUD_REPORTS))
    usable = drop_incomplete(corrected).where(F.col(LABEL).isin(0, 1))
    once = first_arrival(usable).select(KEY, *FEATURES, LABEL, "verified")
    prepared = stored(exact_split(stored(once, "verified-transfers"), key=KEY, test_size=0.2, seed=42), "verified-split")
    settings = replace(settings_for(spark, source, name), model_name=f"{name}_verified")
    model = fit_on_training_side(settings, prepared)
    test, fraud = F.col("split") == TEST, F.col(LABEL) == 1
    right = (F.col(LABEL) == F.col("prediction")).cast("double")
    measured = stored(
        score(prepared, model).agg(
            F.lit(settings.model_name).alias("model_name"),
            F.count_if("verified").alias("n_verified"),
            F.count_if(~test).alias("n_train"),
            F.count_if(test).alias("n_test"),
            F.avg(F.when(test, right)).alias("accuracy"),
            F.avg(F.when(test & fraud, right)).alias("recall"),
        ),
        "verified-measures",
    )
    save_model(model, store_of(spark, source), settings.model_name)
    return measured


def compare_catalog_models(spark: SparkSession, source: str) -> DataFrame:
    """Fit every fraud model of the catalog on the same training side, publish
    each under its name and measure all of them on the same holdout."""
    prepared = prepared_transfers(spark, source)
    store = store_of(spark, source)
    holdout = prepared.where(F.col("split") == TEST)
    fraud_models = [s for _, s in sorted(all_settings(spark, source).items()) if s.label == LABEL]
    models = fit_all(fraud_models, prepared.where(F.col("split") == TRAIN))
    rows, schema = [], None
    for settings in fraud_models:
        name, model = settings.model_name, models[settings.model_name]
        save_model(model, store, name)
        scored = predict_holdout(model, holdout, [LABEL])
        measured = binary_metrics(scored, LABEL, "prediction").select(
            F.lit(name).alias("model_name"),
            F.lit(settings.algorithm).alias("algorithm"),
            "n_test",
            "accuracy",
            "recall",
        )
        # One measured row per catalog model: a handful in all.
        rows.extend(measured.collect())
        schema = measured.schema
    return spark.createDataFrame(rows, schema)


def _published_holdout(spark: SparkSession, source: str) -> DataFrame:
    model = published_model(spark, source)
    return holdout_predictions(model, prepared_transfers(spark, source))


def holdout_confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Holdout rows per (isFraud, prediction) pair of the published boosted model."""
    return pair_counts(_published_holdout(spark, source), LABEL, "prediction")


def holdout_precision_recall(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy, and precision, recall and F1 of the Fraud class, on the holdout."""
    return binary_metrics(_published_holdout(spark, source), LABEL, "prediction")


def flagship_fraud_share(spark: SparkSession, source: str) -> DataFrame:
    """Prepare transfers, fit the quick boosted trees, score the holdout and
    report the share of holdout rows predicted Fraud and Fair."""
    prepared = prepared_transfers(spark, source)
    model = fit_on_training_side(settings_for(spark, source, QUICK_MODEL), prepared)
    predicted = holdout_predictions(model, prepared)
    return class_share(predicted, "prediction", {"Fraud": 1, "Fair": 0})


# Reference SQL (DuckDB) for the split sizes, over a view named ``transfers``.
SPLIT_SHAPES_SQL = """
WITH c AS (
  SELECT count(*) AS n FROM transfers
  WHERE txn_id IS NOT NULL AND type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
    AND isFraud IS NOT NULL AND isFlaggedFraud IS NOT NULL AND received_at IS NOT NULL
    AND step IS NOT NULL
    AND amount IS NOT NULL AND NOT isnan(amount)
    AND oldbalanceOrg IS NOT NULL AND NOT isnan(oldbalanceOrg)
    AND newbalanceOrig IS NOT NULL AND NOT isnan(newbalanceOrig)
    AND oldbalanceDest IS NOT NULL AND NOT isnan(oldbalanceDest)
    AND newbalanceDest IS NOT NULL AND NOT isnan(newbalanceDest))
SELECT 'train' AS split, n - CAST(ceil(n * 0.2) AS BIGINT) AS n_rows, 6 AS n_columns FROM c
UNION ALL
SELECT 'test', CAST(ceil(n * 0.2) AS BIGINT), 6 FROM c
"""
