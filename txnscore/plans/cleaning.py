"""Validating, cleaning, coding and projecting the transfer feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.columns import day_of_step, label_word, type_code
from txnscore.operators.dedup import first_arrival
from txnscore.operators.project import drop_label, select_features
from txnscore.operators.reports import first_rows
from txnscore.operators.validate import drop_incomplete, require_columns, tag_problems
from txnscore.plans.common import transfers
from txnscore.schema import ARRIVAL, FEATURES, KEY, LABEL, TYPE, TYPE_CODES
from txnscore.sources.tables import read_table
from txnscore.workspace import job_dir, path_exists


class UnknownCodeError(ValueError):
    """A value has no fixed code and the coding was asked to be strict."""


def encode_types(df: DataFrame, col: str = TYPE, out: str = "type_code", strict: bool = False) -> DataFrame:
    """Add the fixed type code. Unknown text gives NULL, or an error naming it if ``strict``."""
    coded = df.withColumn(out, type_code(col, TYPE_CODES))
    if strict:
        bad = coded.where(F.col(out).isNull() & F.col(col).isNotNull()).select(col).limit(1).collect()
        if bad:
            raise UnknownCodeError(f"no code for {col} value {bad[0][0]!r}")
    return coded


def require_transfer_columns(spark: SparkSession, source: str) -> DataFrame:
    """The transfers unchanged, after checking that the six features are present."""
    return require_columns(transfers(spark, source), FEATURES)


def drop_incomplete_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Transfers without NULL in any column and without NaN in any double column."""
    return drop_incomplete(transfers(spark, source))


def select_model_features(spark: SparkSession, source: str) -> DataFrame:
    """txn_id, the six features in order, then the label."""
    return select_features(transfers(spark, source))


def drop_label_for_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Every column but the label."""
    return drop_label(transfers(spark, source), LABEL)


def encode_transfer_type(spark: SparkSession, source: str) -> DataFrame:
    """All columns plus the fixed ``type_code``."""
    return encode_types(transfers(spark, source))


def decode_fraud_label(spark: SparkSession, source: str) -> DataFrame:
    """All columns plus ``verdict``: Fraud for 1, Fair for 0, else NULL."""
    return transfers(spark, source).withColumn("verdict", label_word(LABEL))


def deduplicate_transfers(spark: SparkSession, source: str) -> DataFrame:
    """One row per txn_id: its first arrival."""
    return first_arrival(transfers(spark, source), KEY, ARRIVAL)


def feed_replay_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per day of the span: how much of the feed is replayed or resent.

    n_rows counts rows and n_transfers distinct txn_ids. n_exact_repeats
    counts rows that copy an earlier row in every column (each group of
    identical rows adds its size minus one). n_resent counts rows that arrive
    later than the first arrival of their txn_id. Rows with NULL step are left
    out of the days but still fix first arrivals.

    Identical rows are counted by one aggregation over all columns, which
    reduces copies map-side; first arrivals are a second aggregation, by
    txn_id, over those groups; the two meet in a left join that adaptive
    execution can split on a hot key.
    """
    df = transfers(spark, source)
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    firsts = groups.groupBy(KEY).agg(F.min(ARRIVAL).alias("_first"))
    joined = groups.join(firsts, KEY, "left").where(F.col("step").isNotNull())
    copies = F.col("_copies")
    return joined.groupBy(day_of_step("step").alias("day")).agg(
        F.sum(copies).alias("n_rows"),
        F.countDistinct(KEY).alias("n_transfers"),
        F.sum(copies - 1).alias("n_exact_repeats"),
        F.sum(F.when(F.col(ARRIVAL) > F.col("_first"), copies).otherwise(0)).alias("n_resent"),
    )


def fetch_transfer_preview(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """The first ``n`` transfers by txn_id, then arrival, read by URI."""
    df = read_table(spark, source, "transfers")
    return first_rows(df, n, [F.col(KEY).asc(), F.col(ARRIVAL).asc()])


def quarantine(df: DataFrame, uri: str) -> tuple[DataFrame, DataFrame]:
    """Write rows fit for use as ``uri``/clean and the others, with their problem,
    as ``uri``/quarantine, in one pass; return both tables as written.
    """
    tagged = tag_problems(df)
    table = F.when(F.col("problem").isNull(), "clean").otherwise("quarantine")
    tagged.withColumn("_table", table).write.mode("overwrite").partitionBy("_table").parquet(uri)
    spark = df.sparkSession
    empty = tagged.limit(0)

    def written(part: str) -> DataFrame:
        path = f"{uri}/_table={part}"
        return spark.read.schema(tagged.schema).parquet(path) if path_exists(spark, path) else empty

    return written("clean").drop("problem"), written("quarantine")


def quarantine_bad_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Every transfer with ``problem`` (NULL when fit to use), as written to the
    clean and quarantine tables."""
    df = transfers(spark, source)
    clean, held = quarantine(df, job_dir(spark, "quarantine", source))
    clean = clean.withColumn("problem", F.lit(None).cast("string"))
    return clean.unionByName(held).select(*df.columns, "problem")


# Reference SQL (DuckDB) for the jobs above, over a view named ``transfers``.

_FEATURES_OK = " AND ".join(
    f"{f} IS NOT NULL" + ("" if f == "step" else f" AND NOT isnan({f})") for f in FEATURES
)

REQUIRE_TRANSFER_COLUMNS_SQL = "SELECT * FROM transfers"

DROP_INCOMPLETE_TRANSFERS_SQL = """
SELECT * FROM transfers
WHERE txn_id IS NOT NULL AND type IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
  AND isFraud IS NOT NULL AND isFlaggedFraud IS NOT NULL AND received_at IS NOT NULL
  AND """ + _FEATURES_OK

SELECT_MODEL_FEATURES_SQL = """
SELECT txn_id, step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, isFraud
FROM transfers
"""

DROP_LABEL_FOR_SCORING_SQL = "SELECT * EXCLUDE (isFraud) FROM transfers"

ENCODE_TRANSFER_TYPE_SQL = """
SELECT *, CAST(CASE type WHEN 'CASH_OUT' THEN 1 WHEN 'PAYMENT' THEN 2 WHEN 'CASH_IN' THEN 3
                         WHEN 'TRANSFER' THEN 4 WHEN 'DEBIT' THEN 5 END AS INTEGER) AS type_code
FROM transfers
"""

DECODE_FRAUD_LABEL_SQL = """
SELECT *, CASE isFraud WHEN 1 THEN 'Fraud' WHEN 0 THEN 'Fair' END AS verdict
FROM transfers
"""

# Ties on the earliest arrival are decided by the other columns in table order.
DEDUPLICATE_TRANSFERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY txn_id
    ORDER BY received_at NULLS LAST, step NULLS FIRST, type NULLS FIRST, amount NULLS FIRST,
             nameOrig NULLS FIRST, oldbalanceOrg NULLS FIRST, newbalanceOrig NULLS FIRST,
             nameDest NULLS FIRST, oldbalanceDest NULLS FIRST, newbalanceDest NULLS FIRST,
             isFraud NULLS FIRST, isFlaggedFraud NULLS FIRST) AS rn
  FROM transfers)
WHERE rn = 1
"""

FETCH_TRANSFER_PREVIEW_SQL = "SELECT * FROM transfers ORDER BY txn_id, received_at LIMIT 10"

QUARANTINE_BAD_TRANSFERS_SQL = """
SELECT *,
  CASE WHEN NOT (""" + _FEATURES_OK + """) THEN 'missing_feature'
       WHEN type IS NULL OR type NOT IN ('CASH_OUT', 'PAYMENT', 'CASH_IN', 'TRANSFER', 'DEBIT')
         THEN 'unknown_type'
       WHEN isFraud IS NULL OR isFraud NOT IN (0, 1) THEN 'missing_label'
  END AS problem
FROM transfers
"""

FEED_REPLAY_PROFILE_SQL = """
WITH g AS (
  SELECT txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
         oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, received_at, count(*) AS c
  FROM transfers GROUP BY ALL),
f AS (SELECT txn_id, min(received_at) AS first FROM transfers GROUP BY txn_id)
SELECT CAST((g.step - 1) // 24 + 1 AS BIGINT) AS day,
       CAST(sum(c) AS BIGINT) AS n_rows,
       count(DISTINCT g.txn_id) AS n_transfers,
       CAST(sum(c - 1) AS BIGINT) AS n_exact_repeats,
       CAST(sum(CASE WHEN g.received_at > f.first THEN c ELSE 0 END) AS BIGINT) AS n_resent
FROM g LEFT JOIN f ON g.txn_id = f.txn_id
WHERE g.step IS NOT NULL
GROUP BY 1
"""
