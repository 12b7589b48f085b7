"""Structured Streaming versions of the scoring and reporting jobs.

Each job reads its table folder (or file) as a file stream with a declared
schema, keeps its progress in a checkpoint under the job's folder and writes
to a sink that tolerates replays:

* scored rows go to Spark's file sink, whose commit log makes every input
  row appear exactly once even across stops and restarts;
* running aggregates keep their totals in the checkpointed state store and
  publish the whole (small, bounded) result after every batch, each batch to
  its own folder, so a replayed batch rewrites its own output only;
* label upserts merge each batch into the label table, which skips batches of
  the same stream that it has already applied.

``run`` drives a job with ``availableNow``: it processes everything present and
stops, which is how a scheduled job catches up. The same queries run
continuously with a processing-time trigger.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnscore.functions.columns import local_time, nan_safe
from txnscore.ml.scoring import score
from txnscore.ml.store import ModelNotFoundError, load_model, model_version
from txnscore.operators.reports import share_of_counts, zero_filled
from txnscore.operators.validate import lowercase_columns, require_columns
from txnscore.plans.common import (
    FRAUD_REPORTS,
    PICKUPS,
    PUBLISHED_MODEL,
    TRANSFERS,
    published_model,
    store_of,
)
from txnscore.schema import (
    FEATURES,
    FEED_EPOCH,
    FRAUD_REPORTS_DDL,
    LABEL,
    PICKUPS_DDL,
    TRANSFERS_DDL,
)
from txnscore.sources.label_table import LabelTable
from txnscore.sources.tables import read_table, table_uri
from txnscore.workspace import child_names, file_version, is_directory, job_dir


def read_stream(
    spark: SparkSession,
    folder: str,
    ddl: str,
    files: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """A file stream of the Parquet files arriving in ``folder``, with a declared schema.

    ``files`` is a glob on file names (such as ``transfers*.parquet``) for a
    folder that holds other files too; ``max_files`` caps files per batch.
    """
    reader = spark.readStream.schema(ddl).format("parquet")
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(folder)


def table_stream(
    spark: SparkSession, source: str, table: str, ddl: str, needed: Iterable[str] = ()
) -> DataFrame:
    """The named table of an input folder, read as a stream.

    A table stored as a folder of Parquet files is streamed from that folder,
    so new files landing in it are picked up; a table stored as one file is
    streamed from the input folder, filtered to that file's name. The declared
    schema would fill absent columns with NULL, so files that are already there
    are checked for the ``needed`` ones.
    """
    folder = table_uri(source, table)
    landing = is_directory(spark, folder)
    if needed and (not landing or child_names(spark, folder)):
        require_columns(read_table(spark, source, table), needed)
    if landing:
        return read_stream(spark, folder, ddl)
    return read_stream(spark, source, ddl, files=f"{table}.parquet")


def stream_dir(spark: SparkSession, job: str, source: str, table: str) -> str:
    """The folder of a stream over a table of ``source``.

    A folder of files only gains files and keeps its progress. A table stored as one
    file changes by being rewritten, so each version of it is a new stream.
    """
    folder, uri = job_dir(spark, f"streams/{job}", source), table_uri(source, table)
    return folder if is_directory(spark, uri) else f"{folder}/{file_version(spark, uri)}"


def start(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a query that keeps its progress at ``checkpoint``.

    With ``every`` (such as ``"1 minute"``) it keeps running and picks up new
    files on that schedule; without it, it processes what is there and stops.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available, then stop; progress is kept at ``checkpoint``."""
    start(writer, checkpoint).awaitTermination()


def _latest_epoch(spark: SparkSession, folder: str) -> DataFrame | None:
    """The output of the newest batch under ``folder`` (one sub-folder per batch).

    Only folder names are listed to find it, so the cost does not grow with
    the number of batches published before.
    """
    epochs = [int(n.split("=", 1)[1]) for n in child_names(spark, folder) if n.startswith("epoch=")]
    if not epochs:
        return None
    return spark.read.parquet(f"{folder}/epoch={max(epochs)}")


def _publish_each_batch(folder: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")

    return write


# ---------------------------------------------------------------- scoring


def scoring_stream(stream: DataFrame, model) -> DataFrame:
    """Scored rows of a transfer stream: prediction and verdict added."""
    require_columns(stream, FEATURES)
    return score(stream, model, verdict="verdict")


def score_stream_to(stream: DataFrame, model, folder: str) -> DataFrame:
    """Append scored rows to ``folder``/sink exactly once; return the sink's rows."""
    spark = stream.sparkSession
    scored = scoring_stream(stream, model)
    writer = scored.writeStream.format("parquet").outputMode("append").option("path", f"{folder}/sink")
    run(writer, f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/sink")


def stream_score_transfers(spark: SparkSession, source: str) -> DataFrame:
    stream = table_stream(spark, source, TRANSFERS, TRANSFERS_DDL, FEATURES)
    model = published_model(spark, source)
    return score_stream_to(stream, model, stream_dir(spark, "scored_transfers", source, TRANSFERS))


def verdict_counts_to(stream: DataFrame, model, folder: str) -> DataFrame:
    """Keep running Fraud and Fair counts of a scored stream; return the shares."""
    spark = stream.sparkSession
    scored = scoring_stream(stream, model).where(F.col("verdict").isNotNull())
    counts = scored.groupBy("verdict").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _publish_each_batch(f"{folder}/results")
    )
    run(writer, f"{folder}/checkpoint")
    latest = _latest_epoch(spark, f"{folder}/results")
    if latest is None:
        latest = spark.createDataFrame([], "verdict STRING, n BIGINT")
    return share_of_counts(latest, "verdict", "n", {"Fraud": "Fraud", "Fair": "Fair"})


def stream_fraud_verdict_counts(spark: SparkSession, source: str) -> DataFrame:
    stream = table_stream(spark, source, TRANSFERS, TRANSFERS_DDL, FEATURES)
    model = published_model(spark, source)
    return verdict_counts_to(stream, model, stream_dir(spark, "verdict_counts", source, TRANSFERS))


def start_scoring_with_refresh(
    stream: DataFrame, store: str, name: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start scoring each batch with the model currently published as ``name``.

    Before every batch the store is asked for the model's version; a newly
    published model is loaded and used from that batch on, with no restart.
    Each batch writes its own folder under ``folder``/sink, so a replayed
    batch replaces its rows; ``model_version`` tells which model scored a row.
    """
    spark = stream.sparkSession
    require_columns(stream, FEATURES)
    current: dict = {}

    def write(batch: DataFrame, epoch: int) -> None:
        version = model_version(spark, store, name)
        if version is None:
            raise ModelNotFoundError(f"no model named {name!r} in {store}")
        if version != current.get("version"):
            current.update(model=load_model(spark, store, name, version), version=version)
        scored = score(batch, current["model"], verdict="verdict")
        scored = scored.withColumn("model_version", F.lit(current["version"]))
        scored.write.mode("overwrite").parquet(f"{folder}/sink/batch={epoch}")

    return start(stream.writeStream.foreachBatch(write), f"{folder}/checkpoint", every)


def refreshed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The rows scored so far by ``start_scoring_with_refresh`` into ``folder``."""
    return spark.read.parquet(f"{folder}/sink").drop("batch")


def score_with_refresh_to(stream: DataFrame, store: str, name: str, folder: str) -> DataFrame:
    """Score what has arrived with the current model of ``name`` and stop."""
    start_scoring_with_refresh(stream, store, name, folder).awaitTermination()
    return refreshed_scores(stream.sparkSession, folder)


def stream_score_with_model_refresh(spark: SparkSession, source: str) -> DataFrame:
    stream = table_stream(spark, source, TRANSFERS, TRANSFERS_DDL, FEATURES)
    published_model(spark, source)
    folder = stream_dir(spark, "scored_with_refresh", source, TRANSFERS)
    return score_with_refresh_to(stream, store_of(spark, source), PUBLISHED_MODEL, folder)


# ---------------------------------------------------------------- volumes


def step_volume_to(stream: DataFrame, folder: str, epoch_start: str = FEED_EPOCH) -> DataFrame:
    """Per step: rows, money, frauds and late arrivals, updated as rows arrive.

    Rows count in their own step however late they come, so there is no
    watermark; the state holds one row per step, and steps span a fixed
    number of hours, so the state does not grow with the data.
    """
    spark = stream.sparkSession
    step_end = F.timestamp_add("HOUR", F.col("step"), F.lit(epoch_start).cast("timestamp_ntz"))
    agg = stream.where(F.col("step").isNotNull()).groupBy("step").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(nan_safe("amount")).alias("total_amount"),
        F.count_if(F.col(LABEL) == 1).alias("n_fraud"),
        F.count_if(F.col("received_at") > step_end).alias("n_late"),
    )
    writer = agg.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(f"{folder}/results"))
    run(writer, f"{folder}/checkpoint")
    latest = _latest_epoch(spark, f"{folder}/results")
    if latest is None:
        return spark.createDataFrame(
            [], "step BIGINT, n BIGINT, total_amount DOUBLE, n_fraud BIGINT, n_late BIGINT"
        )
    return latest


def stream_step_volume(spark: SparkSession, source: str) -> DataFrame:
    stream = table_stream(spark, source, TRANSFERS, TRANSFERS_DDL)
    return step_volume_to(stream, stream_dir(spark, "step_volume", source, TRANSFERS))


# ---------------------------------------------------------------- pickups


def hourly_pickups_to(stream: DataFrame, folder: str) -> DataFrame:
    """Keep the 24-bin hourly profile of a pickup stream current; unparsed
    time text is set aside in ``folder``/unparsed. Returns the profile."""
    spark = stream.sparkSession
    named = lowercase_columns(stream)
    parsed = named.withColumn("_t", local_time("date_time"))
    hours = parsed.where(F.col("_t").isNotNull()).groupBy(F.hour("_t").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    run(
        hours.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(f"{folder}/results")),
        f"{folder}/checkpoint",
    )
    unparsed = parsed.where(F.col("date_time").isNotNull() & F.col("_t").isNull()).drop("_t")
    run(
        unparsed.writeStream.format("parquet").outputMode("append").option("path", f"{folder}/unparsed"),
        f"{folder}/checkpoint_unparsed",
    )
    latest = _latest_epoch(spark, f"{folder}/results")
    if latest is None:
        latest = spark.createDataFrame([], "hour INT, n BIGINT")
    return zero_filled(latest, "hour", range(24), ["n"])


def stream_hourly_pickups(spark: SparkSession, source: str) -> DataFrame:
    stream = table_stream(spark, source, PICKUPS, PICKUPS_DDL)
    return hourly_pickups_to(stream, stream_dir(spark, "hourly_pickups", source, PICKUPS))


# ---------------------------------------------------------------- labels


def latest_labels_to(stream: DataFrame, folder: str) -> DataFrame:
    """Upsert each batch of fraud reports into the label table at ``folder``/labels."""
    spark = stream.sparkSession
    table = LabelTable(spark, f"{folder}/labels")

    def merge(batch: DataFrame, epoch: int) -> None:
        # The checkpoint names its stream; after a reset, numbers start again under a new name.
        record = spark.read.text(f"{folder}/checkpoint/metadata").first()
        table.merge(batch, str(epoch), feed=json.loads(record["value"])["id"])

    run(stream.writeStream.foreachBatch(merge), f"{folder}/checkpoint")
    return table.current()


def stream_latest_fraud_labels(spark: SparkSession, source: str) -> DataFrame:
    stream = table_stream(spark, source, FRAUD_REPORTS, FRAUD_REPORTS_DDL)
    return latest_labels_to(stream, stream_dir(spark, "latest_labels", source, FRAUD_REPORTS))


# Reference SQL (DuckDB) for the final results of the aggregating streams, over
# views named ``transfers``, ``pickups`` and ``fraud_reports``.
STREAM_STEP_VOLUME_SQL = """
SELECT step, count(*) AS n,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS total_amount,
       count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
       count(*) FILTER (WHERE received_at > TIMESTAMP '2026-05-01 00:00:00' + to_hours(step)) AS n_late
FROM transfers
WHERE step IS NOT NULL
GROUP BY step
"""
