"""Streaming jobs over a landing folder that fills in steps, with stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from tests.compare import normalised
from tests.conftest import data_dir
from txnscore.ml.scoring import fit, score
from txnscore.ml.settings import BOOSTED, FOREST, ModelSettings
from txnscore.ml.store import publish_model
from txnscore.operators.dedup import latest_verdicts
from txnscore.operators.validate import MissingColumnsError
from txnscore.plans import labels, pickups
from txnscore.schema import FEATURES, FRAUD_REPORTS_DDL, PICKUPS_DDL, TRANSFERS_DDL
from txnscore.sources.label_table import LabelTable
from txnscore.sources.tables import read_table
from txnscore.streaming import jobs

QUICK = ModelSettings("quick", BOOSTED, "isFraud", FEATURES, max_depth=3, seed=42, max_iter=5, step_size=0.3)


def land(df, folder, parts, start=0):
    """Drop ``df`` into ``folder`` as ``parts`` Parquet files, as a feed would."""
    chunks = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"batch_{start + i:03d}")
        )


def stream_of(spark, folder, ddl):
    return spark.readStream.schema(ddl).format("parquet").option("recursiveFileLookup", "true").load(folder)


@pytest.fixture(scope="module")
def transfers(spark):
    return read_table(spark, data_dir("sf0.001"), "transfers")


@pytest.fixture(scope="module")
def model(transfers):
    return fit(QUICK, transfers.na.drop())


def _multiset(df):
    return normalised(df.collect())


def test_scored_stream_survives_restart_exactly_once(spark, scratch, transfers, model):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    half = transfers.where("txn_id % 2 = 0")
    land(half, landing, 2)
    first = jobs.score_stream_to(stream_of(spark, landing, TRANSFERS_DDL), model, out)
    assert first.count() == half.count()
    land(transfers.where("txn_id % 2 = 1"), landing, 3, start=2)
    sink = jobs.score_stream_to(stream_of(spark, landing, TRANSFERS_DDL), model, out)
    # A restart with nothing new changes nothing.
    again = jobs.score_stream_to(stream_of(spark, landing, TRANSFERS_DDL), model, out)
    batch = score(transfers, model, verdict="verdict")
    assert _multiset(sink) == _multiset(batch)
    assert _multiset(again) == _multiset(batch)


def test_stream_requires_features_before_start(spark, scratch, model):
    landing = os.path.join(scratch, "empty")
    os.makedirs(landing)
    stream = stream_of(spark, landing, TRANSFERS_DDL).drop("amount")
    with pytest.raises(Exception, match="amount"):
        jobs.score_stream_to(stream, model, os.path.join(scratch, "job"))


def test_running_counts_equal_batch_shares(spark, scratch, transfers, model):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    land(transfers.where("step <= 300"), landing, 2)
    jobs.verdict_counts_to(stream_of(spark, landing, TRANSFERS_DDL), model, out)
    land(transfers.where("step > 300 OR step IS NULL"), landing, 2, start=2)
    got = jobs.verdict_counts_to(stream_of(spark, landing, TRANSFERS_DDL), model, out)
    scored = score(transfers, model, verdict="verdict")
    want = {v: scored.where(F.col("verdict") == v).count() for v in ("Fraud", "Fair")}
    assert {r.verdict: r.n for r in got.collect()} == want


def test_step_volume_folds_late_rows_in(spark, scratch, transfers):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    step_end = F.timestamp_add("HOUR", F.col("step"), F.lit("2026-05-01").cast("timestamp_ntz"))
    ordered = transfers.withColumn("_late", F.col("received_at") > step_end)
    land(ordered.where("NOT _late").drop("_late"), landing, 2)
    jobs.step_volume_to(stream_of(spark, landing, TRANSFERS_DDL), out)
    land(ordered.where("_late").drop("_late"), landing, 1, start=2)
    got = jobs.step_volume_to(stream_of(spark, landing, TRANSFERS_DDL), out)
    want = transfers.where("step IS NOT NULL").groupBy("step").count()
    assert _multiset(got.select("step", "n")) == _multiset(want)
    assert got.agg(F.sum("n_late")).collect()[0][0] == ordered.where("_late").count()


def test_hourly_pickups_stream_equals_batch(spark, scratch):
    source = data_dir("odd")
    rows = read_table(spark, source, "pickups")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    land(rows, landing, 3)
    got = jobs.hourly_pickups_to(stream_of(spark, landing, PICKUPS_DDL), out)
    want = pickups.hourly_pickup_activity(spark, source)
    assert _multiset(got) == _multiset(want)
    unparsed = spark.read.parquet(os.path.join(out, "unparsed"))
    bad = rows.where(F.col("date_time").isNotNull()).count() - sum(r.n for r in got.collect())
    assert unparsed.count() == bad


def test_label_upserts_are_order_free_and_replay_safe(spark, scratch):
    source = data_dir("odd")
    reports = read_table(spark, source, "fraud_reports")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    # Newest reports land first, older ones later: the newest must still win.
    newest_first = reports.where("reported_at >= '2026-07-01'")
    land(newest_first, landing, 2)
    jobs.latest_labels_to(stream_of(spark, landing, FRAUD_REPORTS_DDL), out)
    land(reports.where("reported_at < '2026-07-01'"), landing, 2, start=2)
    got = jobs.latest_labels_to(stream_of(spark, landing, FRAUD_REPORTS_DDL), out)
    want = labels.latest_fraud_labels(spark, source)
    assert _multiset(got) == _multiset(want)
    table = jobs.LabelTable(spark, os.path.join(out, "labels"))
    assert table.merge(reports, "0", feed="again") is True
    assert table.merge(reports, "0", feed="again") is False
    assert _multiset(table.current()) == _multiset(want)


def test_labels_after_growth_overlap_and_a_reset_checkpoint(spark, scratch):
    reports = read_table(spark, data_dir("odd"), "fraud_reports")
    want = _multiset(latest_verdicts(reports))
    part = reports.where("txn_id % 3 = 0")
    table = LabelTable(spark, os.path.join(scratch, "grown"))
    table.merge(part, "0", feed="first")
    table.merge(reports, "0", feed="grown")
    table.merge(reports.where("txn_id % 2 = 0"), "0", feed="overlap")
    assert _multiset(table.current()) == want
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    land(part, landing, 1)
    jobs.latest_labels_to(stream_of(spark, landing, FRAUD_REPORTS_DDL), out)
    os.rename(os.path.join(out, "checkpoint"), os.path.join(out, "lost"))
    land(reports.where("txn_id % 3 != 0 OR txn_id IS NULL"), landing, 1, start=1)
    assert _multiset(jobs.latest_labels_to(stream_of(spark, landing, FRAUD_REPORTS_DDL), out)) == want


def test_streams_follow_a_rewritten_file(spark, scratch, transfers):
    source, file = os.path.join(scratch, "in"), os.path.join(scratch, "in", "transfers.parquet")
    os.makedirs(source)
    for rows in (transfers.where("txn_id % 5 = 0"), transfers):
        parquet.write_table(rows.toArrow(), file)
        assert jobs.stream_step_volume(spark, source).agg(F.sum("n")).first()[0] == rows.where("step IS NOT NULL").count()


@pytest.mark.parametrize("job", [jobs.stream_score_transfers, jobs.stream_score_with_model_refresh])
def test_streams_name_a_missing_feature(spark, scratch, transfers, job):
    for name, rows in (("absent", transfers.drop("amount")), ("case", transfers.withColumnRenamed("amount", "Amount"))):
        rows.write.parquet(os.path.join(scratch, name, "transfers.parquet"))
        with pytest.raises(MissingColumnsError, match="amount"):
            job(spark, os.path.join(scratch, name))


def test_model_refresh_switches_without_restart(spark, scratch, transfers, model):
    store, out = os.path.join(scratch, "store"), os.path.join(scratch, "job")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    publish_model(model, store, "fraud")
    stream = stream_of(spark, landing, TRANSFERS_DDL)
    query = jobs.start_scoring_with_refresh(stream, store, "fraud", out, every="200 milliseconds")
    try:
        land(transfers.where("txn_id % 2 = 0"), landing, 1)
        query.processAllAvailable()
        first = jobs.refreshed_scores(spark, out)
        assert first.select("model_version").distinct().count() == 1
        forest = ModelSettings("fraud", FOREST, "isFraud", FEATURES, max_depth=4, seed=1, num_trees=3)
        publish_model(fit(forest, transfers.na.drop()), store, "fraud")
        land(transfers.where("txn_id % 2 = 1"), landing, 1, start=1)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    both = jobs.refreshed_scores(spark, out)
    assert both.select("model_version").distinct().count() == 2
    assert both.count() == transfers.count()
    newer = both.where("txn_id % 2 = 1").select("model_version").distinct().collect()
    older = first.select("model_version").distinct().collect()
    assert newer != older


def test_table_stream_reads_a_table_folder(spark, scratch, transfers):
    source = os.path.join(scratch, "input")
    transfers.repartition(3).write.parquet(os.path.join(source, "transfers.parquet"))
    got = jobs.stream_step_volume(spark, source)
    want = transfers.where("step IS NOT NULL").groupBy("step").count()
    assert _multiset(got.select("step", "n")) == _multiset(want)
