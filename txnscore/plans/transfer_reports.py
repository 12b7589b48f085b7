"""Reports over the raw transfer feed: label counts, rates, volumes, profiles.

Each report is one scan of the columns it needs and one aggregation with a
map-side partial step. The feed is skewed (one merchant receives a tenth of
all rows, one payer sends a twentieth), but partial aggregation reduces every
hot key to one row per task before the shuffle, so no task sees the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.columns import day_of_step, hour_of_step, nan_safe, type_code
from txnscore.operators.reports import (
    accuracy,
    class_share,
    missing_profile,
    pair_counts,
    top_k,
    value_counts,
    zero_filled,
)
from txnscore.plans.common import transfers
from txnscore.schema import FLAG, LABEL, LABEL_WORDS, TRANSFERS_DDL, TYPE, TYPE_CODES

# Allowed rank error of the approximate quantiles, as a share of the group size.
QUANTILE_RANK_ERROR = 0.001
# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01


def fraud_class_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows per non-NULL value of the fraud label."""
    return value_counts(transfers(spark, source), LABEL)


def fraud_class_share(spark: SparkSession, source: str) -> DataFrame:
    """Fraud and Fair rows by recorded label, with their percentages."""
    classes = {word: value for value, word in LABEL_WORDS.items()}
    return class_share(transfers(spark, source), LABEL, classes)


def transfer_hour_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Transfers and frauds per hour of day (24 rows) from the hourly step counter."""
    df = transfers(spark, source).where(F.col("step").isNotNull())
    agg = df.groupBy(hour_of_step("step").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("n_fraud")
    )
    return zero_filled(agg, "hour", range(24), ["n", "n_fraud"])


def flagged_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy of the bank's own flag as a prediction of the label."""
    return accuracy(transfers(spark, source), LABEL, FLAG)


def flagged_vs_fraud_confusion(spark: SparkSession, source: str) -> DataFrame:
    """Rows per (isFlaggedFraud, isFraud) pair over {0, 1} x {0, 1}."""
    return pair_counts(transfers(spark, source), FLAG, LABEL)


def fraud_rate_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Per raw type value (NULL as one group): rows, labelled rows, frauds and fraud rate."""
    label = F.col(LABEL)
    agg = transfers(spark, source).groupBy(TYPE).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(label.isin(0, 1)).alias("n_labelled"),
        F.count_if(label == 1).alias("n_fraud"),
    )
    return agg.withColumn("fraud_rate", F.try_divide(F.col("n_fraud").cast("double"), F.col("n_labelled")))


def daily_transfer_volume(spark: SparkSession, source: str) -> DataFrame:
    """Per day of the span: rows, money moved (NaN skipped) and frauds."""
    df = transfers(spark, source).where(F.col("step").isNotNull())
    return df.groupBy(day_of_step("step").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(nan_safe("amount")).alias("total_amount"),
        F.count_if(F.col(LABEL) == 1).alias("n_fraud"),
    )


def missing_value_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per column: rows, NULLs and NaNs."""
    return missing_profile(transfers(spark, source))


def unknown_type_report(spark: SparkSession, source: str) -> DataFrame:
    """Type values without a fixed code (NULL as one row), with their row counts."""
    df = transfers(spark, source)
    unknown = df.where(type_code(TYPE, TYPE_CODES).isNull())
    return unknown.groupBy(TYPE).agg(F.count(F.lit(1)).alias("n"))


def top_fraud_destinations(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` receiving accounts with the most frauds, ties by name."""
    frauds = transfers(spark, source).where((F.col(LABEL) == 1) & F.col("nameDest").isNotNull())
    per_account = frauds.groupBy("nameDest").agg(
        F.count(F.lit(1)).alias("n_fraud"), F.sum(nan_safe("amount")).alias("fraud_amount")
    )
    ranked = top_k(per_account, k, [F.col("n_fraud").desc(), F.col("nameDest").asc()])
    return ranked.select(F.col("rank").cast("int"), "nameDest", "n_fraud", "fraud_amount")


def account_activity_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per paying account: rows, money sent, frauds, first and last step."""
    df = transfers(spark, source).where(F.col("nameOrig").isNotNull())
    return df.groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(nan_safe("amount")).alias("total_amount"),
        F.count_if(F.col(LABEL) == 1).alias("n_fraud"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per known type.

    Mergeable quantile sketches per task; the rank error is at most
    ``QUANTILE_RANK_ERROR`` of the group size.
    """
    df = transfers(spark, source)
    known = df.where(type_code(TYPE, TYPE_CODES).isNotNull()).where(
        F.col("amount").isNotNull() & ~F.isnan("amount")
    )
    accuracy_param = int(round(1 / QUANTILE_RANK_ERROR))
    agg = known.groupBy(TYPE).agg(
        F.count(F.lit(1)).alias("n_amounts"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy_param).alias("q"),
    )
    return agg.select(
        TYPE,
        "n_amounts",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_distinct_payers(spark: SparkSession, source: str) -> DataFrame:
    """Per day: rows and an estimate of distinct paying accounts (HyperLogLog++)."""
    df = transfers(spark, source).where(F.col("step").isNotNull())
    return df.groupBy(day_of_step("step").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("nameOrig", rsd=DISTINCT_RSD).alias("payers"),
    )


# Reference SQL (DuckDB) for the reports above, over a view named ``transfers``.

FRAUD_CLASS_COUNTS_SQL = """
SELECT isFraud, count(*) AS n
FROM transfers
WHERE isFraud IS NOT NULL
GROUP BY isFraud
"""

FRAUD_CLASS_SHARE_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE isFraud = 1) AS fraud,
         count(*) FILTER (WHERE isFraud = 0) AS fair
  FROM transfers)
SELECT 'Fraud' AS verdict, fraud AS n,
       CASE WHEN fraud + fair > 0 THEN CAST(fraud AS DOUBLE) * 100 / (fraud + fair) END AS percent
FROM c
UNION ALL
SELECT 'Fair', fair,
       CASE WHEN fraud + fair > 0 THEN CAST(fair AS DOUBLE) * 100 / (fraud + fair) END
FROM c
"""

TRANSFER_HOUR_HISTOGRAM_SQL = """
WITH h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
a AS (
  SELECT CAST((step - 1) % 24 AS INTEGER) AS hour, count(*) AS n,
         count(*) FILTER (WHERE isFraud = 1) AS n_fraud
  FROM transfers WHERE step IS NOT NULL GROUP BY 1)
SELECT h.hour, coalesce(a.n, 0) AS n, coalesce(a.n_fraud, 0) AS n_fraud
FROM h LEFT JOIN a USING (hour)
"""

FLAGGED_ACCURACY_SQL = """
SELECT count(*) FILTER (WHERE isFraud IS NOT NULL AND isFlaggedFraud IS NOT NULL) AS n_counted,
       avg(CASE WHEN isFraud IS NOT NULL AND isFlaggedFraud IS NOT NULL
                THEN CAST(isFraud = isFlaggedFraud AS DOUBLE) END) AS accuracy
FROM transfers
"""

FLAGGED_VS_FRAUD_CONFUSION_SQL = """
WITH v(x) AS (VALUES (0), (1))
SELECT f.x AS isFlaggedFraud, l.x AS isFraud,
       (SELECT count(*) FROM transfers t WHERE t.isFlaggedFraud = f.x AND t.isFraud = l.x) AS n
FROM v f, v l
"""

FRAUD_RATE_BY_TYPE_SQL = """
SELECT type, count(*) AS n,
       count(*) FILTER (WHERE isFraud IN (0, 1)) AS n_labelled,
       count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       CASE WHEN count(*) FILTER (WHERE isFraud IN (0, 1)) > 0
            THEN CAST(count(*) FILTER (WHERE isFraud = 1) AS DOUBLE)
                 / count(*) FILTER (WHERE isFraud IN (0, 1)) END AS fraud_rate
FROM transfers
GROUP BY type
"""

DAILY_TRANSFER_VOLUME_SQL = """
SELECT CAST((step - 1) // 24 + 1 AS BIGINT) AS day, count(*) AS n,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS total_amount,
       count(*) FILTER (WHERE isFraud = 1) AS n_fraud
FROM transfers
WHERE step IS NOT NULL
GROUP BY 1
"""

_TRANSFER_COLUMNS = [c.split()[0] for c in TRANSFERS_DDL.split(", ")]
_TRANSFER_DOUBLES = {c.split()[0] for c in TRANSFERS_DDL.split(", ") if c.split()[1] == "DOUBLE"}

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, "
    f'count(*) FILTER (WHERE "{c}" IS NULL) AS n_null, '
    + (f'count(*) FILTER (WHERE isnan("{c}"))' if c in _TRANSFER_DOUBLES else "CAST(0 AS BIGINT)")
    + " AS n_nan FROM transfers"
    for c in _TRANSFER_COLUMNS
)

UNKNOWN_TYPE_REPORT_SQL = """
SELECT type, count(*) AS n
FROM transfers
WHERE type IS NULL OR type NOT IN ('CASH_OUT', 'PAYMENT', 'CASH_IN', 'TRANSFER', 'DEBIT')
GROUP BY type
"""

TOP_FRAUD_DESTINATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_fraud DESC, nameDest) AS INTEGER) AS rank,
       nameDest, n_fraud, fraud_amount
FROM (SELECT nameDest, count(*) AS n_fraud,
             sum(amount) FILTER (WHERE NOT isnan(amount)) AS fraud_amount
      FROM transfers
      WHERE isFraud = 1 AND nameDest IS NOT NULL
      GROUP BY nameDest)
ORDER BY rank
LIMIT 10
"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = """
SELECT nameOrig, count(*) AS n,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS total_amount,
       count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       min(step) AS first_step, max(step) AS last_step
FROM transfers
WHERE nameOrig IS NOT NULL
GROUP BY nameOrig
"""
