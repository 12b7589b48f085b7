"""Fraud reports: the current verdict per transfer, and how it relates to the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscore.operators.dedup import latest_verdicts
from txnscore.operators.join import attach_labels
from txnscore.operators.reports import pair_counts
from txnscore.plans.common import FRAUD_REPORTS, transfers
from txnscore.schema import ARRIVAL, FEATURES, KEY, LABEL
from txnscore.sources.label_table import LabelTable, fingerprint
from txnscore.sources.tables import read_table
from txnscore.workspace import job_dir


def reports(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, FRAUD_REPORTS)


def latest_fraud_labels(spark: SparkSession, source: str) -> DataFrame:
    """Merge all fraud reports into the stored label table and return it.

    The reports are identified by their content, so rerunning with the same ones
    changes nothing, and of a grown table only the new ones count.
    """
    batch = reports(spark, source)
    table = LabelTable(spark, job_dir(spark, "labels", source))
    table.merge(batch, "whole", feed=fingerprint(batch))
    return table.current()


def attach_fraud_labels(spark: SparkSession, source: str) -> DataFrame:
    """Transfers (features and label) beside their current verdict; unmatched
    rows of both sides are kept.

    Both sides are large and grow together, so this is a shuffle join on
    txn_id; the verdicts are first reduced to one row per key.
    """
    feed = transfers(spark, source).select(KEY, *FEATURES, LABEL)
    verdicts = latest_verdicts(reports(spark, source), carry=()).select(
        KEY, F.col(LABEL).alias("reported_isFraud"), "reported_at"
    )
    return attach_labels(feed, verdicts, KEY)


def fraud_report_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Transfers per (feed label, current verdict) pair over {0, 1} x {0, 1}.

    Each side is first reduced to one row per txn_id, keeping only the columns
    the comparison needs, so the join's shuffle carries three columns.
    """
    both = first_labels(transfers(spark, source)).join(last_labels(reports(spark, source)), KEY)
    return pair_counts(both, "feed_isFraud", "reported_isFraud")


def first_labels(feed: DataFrame) -> DataFrame:
    """``txn_id, feed_isFraud``: the label of each transfer's first arrival.

    Of arrivals at the same time the smallest label counts, NULL only if they have no other.
    """
    first = F.min(F.struct(F.col(ARRIVAL), F.isnull(LABEL).alias("_none"), F.col(LABEL))).alias("_first")
    return feed.groupBy(KEY).agg(first).select(KEY, F.col(f"_first.{LABEL}").alias("feed_isFraud"))


def last_labels(verdicts: DataFrame) -> DataFrame:
    """``txn_id, reported_isFraud``: the newest verdict, the smallest of those at the same time."""
    last = F.max(F.struct(F.col("reported_at"), (-F.col(LABEL)).alias("_less"))).alias("_last")
    newest = verdicts.where(F.col(LABEL).isNotNull()).groupBy(KEY).agg(last)
    return newest.select(KEY, (-F.col("_last._less")).alias("reported_isFraud"))


def label_reversal_rate(spark: SparkSession, source: str) -> DataFrame:
    """Per channel, the share of reports that reverse the verdict before them on their transfer.

    Reports of one transfer follow each other by time, then verdict, then channel; exact
    repeats count once. They are compared within days, and each day's first report with the
    last one of the transfer's day before, so that a transfer with very many reports is not
    sorted in one task.
    """
    order = ["reported_at", LABEL, "channel"]
    given = reports(spark, source).where(F.col(LABEL).isNotNull()).distinct()
    given = given.withColumn("_day", F.to_date("reported_at"))
    within = Window.partitionBy(KEY, "_day").orderBy(*order)
    same_day = given.select("channel", LABEL, F.lag(LABEL).over(within).alias("_before"), F.lit(1).alias("_n"))
    days = given.groupBy(KEY, "_day").agg(
        F.min(F.struct(*order)).alias("_first"), F.max(F.struct(*order)).alias("_last")
    )
    before = F.lag(f"_last.{LABEL}").over(Window.partitionBy(KEY).orderBy("_day"))
    next_day = days.select("_first.channel", f"_first.{LABEL}", before.alias("_before"), F.lit(0).alias("_n"))
    counts = same_day.union(next_day).groupBy("channel").agg(
        F.sum("_n").alias("n_reports"),
        F.count("_before").alias("n_followups"),
        F.count_if(F.col("_before") != F.col(LABEL)).alias("n_reversals"),
    )
    return counts.withColumn("reversal_rate", F.col("n_reversals") / F.col("n_reports"))


# Reference SQL (DuckDB), over views named ``transfers`` and ``fraud_reports``.
# Reports that tie on reported_at are decided by verdict, then channel, highest first.
LATEST_FRAUD_LABELS_SQL = """
SELECT txn_id, isFraud, reported_at, channel, n_reports FROM (
  SELECT *,
         row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC, isFraud DESC, channel DESC) AS rn,
         count(*) OVER (PARTITION BY txn_id) AS n_reports
  FROM fraud_reports WHERE isFraud IS NOT NULL)
WHERE rn = 1
"""

ATTACH_FRAUD_LABELS_SQL = """
WITH l AS (""" + LATEST_FRAUD_LABELS_SQL + """)
SELECT coalesce(t.txn_id, l.txn_id) AS txn_id, t.step, t.amount, t.oldbalanceOrg, t.newbalanceOrig,
       t.oldbalanceDest, t.newbalanceDest, t.isFraud, l.isFraud AS reported_isFraud, l.reported_at
FROM transfers t FULL OUTER JOIN l ON t.txn_id = l.txn_id
"""

# Of rows that tie on their time, the smallest label counts.
FRAUD_REPORT_AGREEMENT_SQL = """
WITH l AS (
  SELECT txn_id, isFraud FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC, isFraud) AS rn
    FROM fraud_reports WHERE isFraud IS NOT NULL)
  WHERE rn = 1),
f AS (
  SELECT txn_id, isFraud FROM (
    SELECT txn_id, isFraud,
           row_number() OVER (PARTITION BY txn_id ORDER BY received_at, isFraud NULLS LAST) AS rn
    FROM transfers)
  WHERE rn = 1),
v(x) AS (VALUES (0), (1))
SELECT a.x AS feed_isFraud, b.x AS reported_isFraud,
       (SELECT count(*) FROM f JOIN l USING (txn_id) WHERE f.isFraud = a.x AND l.isFraud = b.x) AS n
FROM v a, v b
"""

LABEL_REVERSAL_RATE_SQL = """
WITH r AS (SELECT DISTINCT * FROM fraud_reports WHERE isFraud IS NOT NULL),
o AS (
  SELECT channel, isFraud,
         lag(isFraud) OVER (PARTITION BY txn_id ORDER BY reported_at NULLS FIRST, isFraud, channel NULLS FIRST) AS before
  FROM r)
SELECT channel, count(*) AS n_reports, count(before) AS n_followups,
       count(*) FILTER (WHERE before <> isFraud) AS n_reversals,
       count(*) FILTER (WHERE before <> isFraud) / count(*) AS reversal_rate
FROM o GROUP BY channel
"""
