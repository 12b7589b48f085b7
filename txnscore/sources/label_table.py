"""A keyed table of current fraud verdicts, fed by batches of reports.

The table lives in one folder: ``batches`` holds one folder per merged batch, with its
distinct reports and how often each occurs, so that merging costs what the batch costs. A
batch appears there only when it is complete, and a batch that is there is not merged
again: a replayed stream batch or a rerun job cannot count reports twice.

Batches of one feed add up. Feeds are taken to deliver the same reports, as when a grown
report table is merged again or a stream starts over: a report then counts as often as the
feed with most copies of it says, and only what is new changes the table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators.dedup import newest_report
from txnscore.schema import KEY, LABEL
from txnscore.workspace import move, path_exists

REPORT = (KEY, LABEL, "reported_at", "channel")
BATCH_DDL = (
    "txn_id BIGINT, isFraud INT, reported_at TIMESTAMP_NTZ, channel STRING, copies BIGINT, feed STRING"
)


def fingerprint(df: DataFrame) -> str:
    """A content identifier of a table that ignores row order and partitioning."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")).alias("h"),
    ).collect()[0]
    return f"rows={row['n']}:hash={row['h']}"


class LabelTable:
    """Current verdict per key, stored under ``uri``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def current(self) -> DataFrame:
        """The newest verdict of every key; empty before the first merge."""
        batches = f"{self.uri}/batches"
        if path_exists(self.spark, batches):
            rows = self.spark.read.schema(BATCH_DDL).option("recursiveFileLookup", "true").parquet(batches)
        else:
            rows = self.spark.createDataFrame([], BATCH_DDL)
        fed = rows.groupBy("feed", *REPORT).agg(F.sum("copies").alias("copies"))
        reports = fed.groupBy(*REPORT).agg(F.max("copies").alias("copies"))
        return newest_report(reports, F.sum("copies"))

    def merge(self, reports: DataFrame, batch: str, feed: str) -> bool:
        """Merge a batch of a feed; False when that feed's ``batch`` was merged before."""
        name = hashlib.sha1(f"{feed}\n{batch}".encode()).hexdigest()
        target = f"{self.uri}/batches/{name}"
        if path_exists(self.spark, target):
            return False
        counted = reports.where(F.col(LABEL).isNotNull()).groupBy(*REPORT).agg(F.count("*").alias("copies"))
        staged = f"{self.uri}/incoming/{uuid.uuid4().hex}"
        counted.withColumn("feed", F.lit(feed)).write.parquet(staged)
        move(self.spark, staged, target)
        return True
