"""Physical plans: scoring and reports stay on the JVM, scans are pruned, and
no window puts all input rows in one partition. Empty inputs give empty or
zero results instead of errors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from txnscore.ml.scoring import fit, score
from txnscore.ml.settings import BOOSTED, ModelSettings
from txnscore.operators.split import exact_split
from txnscore.plans import cleaning, labels, pickups, transfer_reports
from txnscore.schema import FEATURES
from txnscore.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark):
    rows = read_table(spark, data_dir("sf0.001"), "transfers").na.drop()
    return fit(ModelSettings("m", BOOSTED, "isFraud", FEATURES, 3, 42, max_iter=3, step_size=0.3), rows)


def test_scoring_runs_without_python(spark, model):
    df = read_table(spark, data_dir("sf0.001"), "transfers")
    plan = _plan(score(df, model, verdict="verdict"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        transfer_reports.account_activity_summary,
        transfer_reports.top_fraud_destinations,
        transfer_reports.transfer_hour_histogram,
        cleaning.deduplicate_transfers,
        labels.attach_fraud_labels,
        pickups.pickup_date_hour_matrix,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_stay_on_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_k_window_sees_only_k_rows(spark):
    plan = _plan(transfer_reports.top_fraud_destinations(spark, data_dir("sf0.001")))
    window_at = plan.index("Window")
    assert "TakeOrderedAndProject" in plan[window_at:]


def test_scans_read_only_needed_columns(spark):
    df = transfer_reports.fraud_rate_by_type(spark, data_dir("sf0.001"))
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<type:string,isFraud:int>" in scan
    frauds = transfer_reports.top_fraud_destinations(spark, data_dir("sf0.001"))
    scan = [line for line in _plan(frauds).splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(isFraud,1)" in scan


def test_empty_inputs(spark, model):
    empty = read_table(spark, data_dir("sf0.001"), "transfers").limit(0)
    assert score(empty, model).count() == 0
    assert exact_split(empty.select("txn_id"), key="txn_id").count() == 0
    assert exact_split(empty).count() == 0
    hist = pickups.hour_histogram(empty.select(F.lit(None).cast("timestamp_ntz").alias("date_time")))
    assert sorted(r.n for r in hist.collect()) == [0] * 24
