"""Forecasting which paying customers will be involved in fraud."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.ml.scoring import training_rows
from txnscore.plans.common import transfers
from txnscore.schema import LABEL, TYPE
from txnscore.sources.tables import stored

FORECAST_STEP, HORIZON = 576, 168
INPUTS = ["transfers", "lately", "risky", "frauds", "sent_log", "largest_log", "hours_since"]
# All frauds are of these kinds.
RISKY_TYPES = ("TRANSFER", "CASH_OUT")


def customer_history(feed: DataFrame, until: int, horizon: int = HORIZON) -> DataFrame:
    """One row per payer with transfers up to step ``until``: their history, and ``later``.

    ``later`` is 1 if one of the payer's transfers in the ``horizon`` steps after that is
    fraudulent. Only it looks past ``until``. One aggregation, so a busy payer reaches the
    shuffle as one row per task.
    """
    past = F.col("step") <= until
    fraud = F.col(LABEL) == 1
    amount = F.when(past & ~F.isnan("amount"), F.col("amount"))
    logged = F.log1p(F.greatest(F.coalesce(F.col("amount_sent"), F.lit(0.0)), F.lit(0.0)))
    history = feed.where(F.col("nameOrig").isNotNull() & (F.col("step") <= until + horizon)).groupBy("nameOrig").agg(
        F.count_if(past).alias("n_transfers"),
        F.sum(amount).alias("amount_sent"),
        F.count_if(past & fraud).alias("n_fraud"),
        F.max((~past & F.coalesce(fraud, F.lit(False))).cast("int")).alias("later"),
        F.count_if(past & (F.col("step") > until - horizon)).cast("double").alias("lately"),
        F.count_if(past & F.col(TYPE).isin(*RISKY_TYPES)).cast("double").alias("risky"),
        F.coalesce(F.log1p(F.greatest(F.max(amount), F.lit(0.0))), F.lit(0.0)).alias("largest_log"),
        (until - F.max(F.when(past, F.col("step")))).cast("double").alias("hours_since"),
    )
    return history.where(F.col("n_transfers") > 0).withColumns(
        {
            "transfers": F.col("n_transfers").cast("double"),
            "frauds": F.col("n_fraud").cast("double"),
            "sent_log": logged,
        }
    )


def predict_fraudulent_customers(
    spark: SparkSession, source: str, until: int = FORECAST_STEP, horizon: int = HORIZON
) -> DataFrame:
    """Each payer's history up to step ``until`` and its risk of fraud in the ``horizon`` steps after.

    The risk is learnt one horizon earlier: from what payers had done by then, and what
    became of them up to ``until``. Without such a past it is 0. ``fraud_later`` tells what
    really followed, and takes no part in the risk.
    """
    feed = transfers(spark, source)
    now = stored(customer_history(feed, until, horizon), "customers")
    before = customer_history(feed, until - horizon, horizon).select(*INPUTS, "later")
    assembler = VectorAssembler(inputCols=INPUTS, outputCol="_inputs")
    rows = training_rows(before, INPUTS, "later")
    try:
        if rows.isEmpty():
            risky = now.withColumn("fraud_risk", F.lit(0.0))
        else:
            forest = RandomForestRegressor(
                featuresCol="_inputs", labelCol="later", predictionCol="fraud_risk",
                numTrees=40, maxDepth=6, minInstancesPerNode=20, seed=42,
            )
            risky = forest.fit(assembler.transform(rows)).transform(assembler.transform(now))
    finally:
        rows.unpersist()
    return risky.select(
        "nameOrig", "n_transfers", "amount_sent", "n_fraud", F.col("later").alias("fraud_later"), "fraud_risk"
    )
