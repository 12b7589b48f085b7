"""Scoring transfers with the published model, and reports over the scored rows.

Scoring is a narrow projection: the fitted trees run as a JVM expression in
the same stage as the scan, so the scored table streams through with no
shuffle; the reports then add one small aggregation each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.columns import day_of_step
from txnscore.ml.scoring import score
from txnscore.ml.store import describe_model as stored_settings
from txnscore.ml.store import load_model
from txnscore.operators.reports import class_share, first_rows, share_of_counts
from txnscore.operators.validate import require_columns
from txnscore.plans.cleaning import decode_fraud_label
from txnscore.plans.common import (
    PUBLISHED_MODEL,
    holdout_uri,
    published_model,
    store_of,
    transfers,
)
from txnscore.plans.training import prepare_training_set, read_holdout
from txnscore.schema import ARRIVAL, FEATURES, KEY, LABEL
from txnscore.sources.csv import read_csv, read_csv_typed, write_csv
from txnscore.workspace import job_dir


def scored_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Every transfer, unchanged, plus the published model's prediction and verdict."""
    df = require_columns(transfers(spark, source), FEATURES)
    return score(df, published_model(spark, source), verdict="verdict")


def export_uri(spark: SparkSession, source: str, name: str) -> str:
    return job_dir(spark, f"exports/{name}", source)


def score_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Score every transfer once with the published model; returns the exported rows.

    Writes, under the job's folder, the scored rows as CSV (``scored``), the
    Fraud and Fair shares (``shares``) and the first 20 scored rows
    (``preview``).
    """
    folder = job_dir(spark, "scoring", source)
    report = detect_fraud(
        transfers(spark, source), published_model(spark, source), export=f"{folder}/scored"
    )
    report.shares.write.mode("overwrite").parquet(f"{folder}/shares")
    report.preview.write.mode("overwrite").parquet(f"{folder}/preview")
    return read_csv(spark, f"{folder}/scored", types=report.scored.schema)


def score_csv_file(spark: SparkSession, source: str, name: str = PUBLISHED_MODEL, store: str = "") -> DataFrame:
    """Score the CSV at the URI ``source``, whose types nobody declared; returns the scored rows.

    Its columns may come in any order; one that the model needs and that is missing is
    named in the error. The model ``name`` comes from ``store``, by default the session's
    model store. Writes the scored rows as CSV (``scored``) and the Fraud and Fair shares
    (``shares``) under the job's folder.
    """
    model = load_model(spark, store or store_of(spark, source), name)
    folder = job_dir(spark, "csv_scoring", source)
    report = detect_fraud(read_csv_typed(spark, source), model, export=f"{folder}/scored")
    report.shares.write.mode("overwrite").parquet(f"{folder}/shares")
    return read_csv(spark, f"{folder}/scored", types=report.scored.schema)


VERDICT_CLASSES = {"Fraud": "Fraud", "Fair": "Fair"}


def verdict_share(scored: DataFrame) -> DataFrame:
    """Fraud and Fair verdicts with their percentages; NULL verdicts are not counted."""
    return class_share(scored, "verdict", VERDICT_CLASSES)


def fraud_verdict_share(spark: SparkSession, source: str) -> DataFrame:
    return verdict_share(scored_transfers(spark, source))


def fraud_verdict_share_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Per raw type value: rows, scored rows, rows called Fraud and their percentage."""
    scored = scored_transfers(spark, source)
    pred = F.col("prediction")
    agg = scored.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred.isNotNull()).alias("n_scored"),
        F.count_if(pred == 1).alias("n_pred_fraud"),
    )
    return agg.withColumn(
        "percent", F.try_divide(F.col("n_pred_fraud") * 100.0, F.col("n_scored"))
    )


def preview_scored_rows(spark: SparkSession, source: str, n: int = 20) -> DataFrame:
    """The first ``n`` transfers by txn_id, then arrival, with their scores. Only they are scored."""
    first = first_rows(transfers(spark, source), n, [F.col(KEY).asc(), F.col(ARRIVAL).asc()])
    return score(first, published_model(spark, source), verdict="verdict")


def daily_model_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Per day: rows counted, accuracy, frauds and recall of the published model."""
    scored = scored_transfers(spark, source).where(F.col("step").isNotNull())
    lab, pred = F.col(LABEL), F.col("prediction")
    counted = lab.isNotNull() & pred.isNotNull()
    agg = scored.groupBy(day_of_step("step").alias("day")).agg(
        F.count_if(counted).alias("n_counted"),
        F.avg(F.when(counted, (lab == pred).cast("double"))).alias("accuracy"),
        F.count_if(counted & (lab == 1)).alias("n_fraud"),
        F.count_if(counted & (lab == 1) & (pred == 1)).alias("_hits"),
    )
    return agg.select(
        "day",
        "n_counted",
        "accuracy",
        "n_fraud",
        F.try_divide(F.col("_hits").cast("double"), F.col("n_fraud")).alias("recall"),
    )


def score_holdout_csv(spark: SparkSession, source: str) -> DataFrame:
    """Score the holdout CSV with the published model: rows, counted rows,
    accuracy and rows called Fraud."""
    model = published_model(spark, source)
    uri = holdout_uri(spark, source)
    prepare_training_set(spark, source)  # an earlier file may come from an older table
    holdout = require_columns(read_holdout(spark, uri), FEATURES)
    scored = score(holdout, model)
    lab, pred = F.col(LABEL), F.col("prediction")
    counted = lab.isNotNull() & pred.isNotNull()
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(counted).alias("n_counted"),
        F.avg(F.when(counted, (lab == pred).cast("double"))).alias("accuracy"),
        F.count_if(pred == 1).alias("n_pred_fraud"),
    )


@dataclass
class FraudReport:
    """The scored rows of one scoring run, the Fraud/Fair shares and a preview."""

    scored: DataFrame
    shares: DataFrame
    preview: DataFrame


def detect_fraud(df: DataFrame, model, export: str | None = None, preview_rows: int = 20) -> FraudReport:
    """Check the features, score every row and label it Fraud or Fair.

    With ``export``, the scored rows are written there as CSV, and the Fraud
    and Fair counts are observed while they are written, so the shares cost
    no second pass. Without it the shares are an aggregation of their own.
    The preview is the first rows by key and arrival: a top-n, one more pass
    that keeps only n rows per task.
    """
    require_columns(df, FEATURES)
    scored = score(df, model, verdict="verdict")
    order = [F.col(c).asc() for c in (KEY, ARRIVAL) if c in df.columns]
    first = first_rows(df, preview_rows, order) if order else df.limit(preview_rows)
    preview = score(first, model, verdict="verdict")
    if not export:
        return FraudReport(scored, verdict_share(scored), preview)
    seen = Observation("verdicts")
    verdict = F.col("verdict")
    watched = scored.observe(
        seen,
        F.count_if(verdict == "Fraud").alias("Fraud"),
        F.count_if(verdict == "Fair").alias("Fair"),
    )
    write_csv(watched, export)
    counts = seen.get
    spark = df.sparkSession
    observed = spark.createDataFrame(
        [(word, int(counts[word])) for word in ("Fraud", "Fair")], "verdict STRING, n BIGINT"
    )
    return FraudReport(scored, share_of_counts(observed, "verdict", "n", VERDICT_CLASSES), preview)


def export_results_csv(spark: SparkSession, source: str) -> DataFrame:
    """Export the decoded transfers as CSV, replacing an earlier export, and read it back."""
    result = decode_fraud_label(spark, source)
    uri = write_csv(result, export_uri(spark, source, "decoded_transfers"))
    return read_csv(spark, uri, types=result.schema)


def describe_model(spark: SparkSession, source: str, name: str = PUBLISHED_MODEL) -> DataFrame:
    """The settings of the published model as (model_name, param, value) rows."""
    published_model(spark, source, name)
    return stored_settings(spark, store_of(spark, source), name)
