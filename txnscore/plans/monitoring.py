"""Watching the fraud model in use: rings of accounts, drifting features, backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.ml.scoring import fit, score
from txnscore.operators.components import linked_groups
from txnscore.operators.drift import largest_gaps
from txnscore.operators.validate import drop_incomplete
from txnscore.plans.common import QUICK_MODEL, settings_for, transfers
from txnscore.schema import FEATURES, LABEL
from txnscore.sources.tables import stored

HOURS_PER_WEEK = 168


def fraud_account_rings(spark: SparkSession, source: str) -> DataFrame:
    """Accounts that fraudulent transfers connect: ``account, ring_id, ring_size``.

    A ring is named after its smallest account. Accounts linked only to themselves are rings of one.
    """
    frauds = transfers(spark, source).where(F.col(LABEL) == 1)
    rings = linked_groups(frauds, "nameOrig", "nameDest").toDF("account", "ring_id")
    rings = stored(rings, "rings")
    sizes = rings.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return rings.join(sizes, "ring_id").select("account", "ring_id", "ring_size")


def feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare the model's money features in the latest week with all time before it."""
    feed = transfers(spark, source)
    latest = feed.agg(F.max("step")).first()[0]
    recent = F.col("step") > F.lit(latest).cast("bigint") - HOURS_PER_WEEK
    return largest_gaps(feed, [c for c in FEATURES if c != "step"], recent)


def backtest_fraud_model(spark: SparkSession, source: str, name: str = QUICK_MODEL) -> DataFrame:
    """Predict each week's frauds with a model that learnt from the weeks before it only.

    One row per week except the first. Incomplete rows and other labels than 0 and 1 are left out.
    """
    settings = settings_for(spark, source, name)
    week = (F.floor((F.col("step") - 1) / HOURS_PER_WEEK) + 1).alias("week")
    usable = drop_incomplete(transfers(spark, source)).where(F.col(LABEL).isin(0, 1))
    rows = stored(usable.select(week, *FEATURES, LABEL), "weeks")
    # A row per week of the feed.
    sizes = {r["week"]: r["count"] for r in rows.groupBy("week").count().collect()}
    tested = []
    for at in sorted(sizes)[1:]:
        model = fit(settings, rows.where(F.col("week") < at).drop("week"))
        scored = score(rows.where(F.col("week") == at), model)
        n_train = sum(n for earlier, n in sizes.items() if earlier < at)
        fraud, called = F.col(LABEL) == 1, F.col("prediction") == 1
        hits = F.count_if(fraud & called)
        measured = scored.agg(
            F.lit(at).cast("bigint").alias("week"),
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.count("*").alias("n_test"),
            F.count_if(fraud).alias("n_fraud"),
            F.avg((F.col(LABEL) == F.col("prediction")).cast("double")).alias("accuracy"),
            F.try_divide(hits, F.count_if(called)).alias("precision"),
            F.try_divide(hits, F.count_if(fraud)).alias("recall"),
        )
        tested.extend(measured.collect())
    schema = (
        "week bigint, n_train bigint, n_test bigint, n_fraud bigint, "
        "accuracy double, precision double, recall double"
    )
    return spark.createDataFrame(tested, schema)


# Reference SQL (DuckDB), over views named after the tables.
FRAUD_ACCOUNT_RINGS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT nameOrig AS a, nameDest AS b FROM transfers
  WHERE isFraud = 1 AND nameOrig IS NOT NULL AND nameDest IS NOT NULL),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  SELECT a AS account, a AS other FROM both_ways
  UNION SELECT r.account, l.b FROM reached r JOIN both_ways l ON l.a = r.other)
SELECT account, min(other) AS ring_id, count(DISTINCT other) AS ring_size FROM reached GROUP BY account
"""

FEATURE_DRIFT_SQL = """
WITH f(feature) AS (
  VALUES ('amount'), ('oldbalanceOrg'), ('newbalanceOrig'), ('oldbalanceDest'), ('newbalanceDest')),
v AS (
  SELECT feature, value, step > (SELECT max(step) FROM transfers) - 168 AS recent
  FROM (UNPIVOT (SELECT step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest FROM transfers)
        ON amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest INTO NAME feature VALUE value)
  WHERE step IS NOT NULL AND NOT isnan(value)),
n AS (
  SELECT feature, count(*) FILTER (WHERE NOT recent) AS n_before, count(*) FILTER (WHERE recent) AS n_recent
  FROM v GROUP BY feature),
c AS (
  SELECT feature, sum(CASE WHEN recent THEN 0 ELSE 1 END) OVER w AS b, sum(CASE WHEN recent THEN 1 ELSE 0 END) OVER w AS a
  FROM v WINDOW w AS (PARTITION BY feature ORDER BY value))
SELECT f.feature, coalesce(n_before, 0) AS n_before, coalesce(n_recent, 0) AS n_recent, drift
FROM f LEFT JOIN n USING (feature) LEFT JOIN (
  SELECT feature, CASE WHEN n_before > 0 AND n_recent > 0 THEN max(abs(b / n_before - a / n_recent)) END AS drift
  FROM c JOIN n USING (feature) GROUP BY feature, n_before, n_recent) USING (feature)
"""
