"""The command line: job discovery, writing a result, refusing unknown jobs."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from txnscore.__main__ import jobs, main


def test_jobs_are_discovered():
    names = jobs()
    assert {"fraud_class_counts", "score_transfers", "stream_step_volume", "feed_replay_profile"} <= set(names)
    assert "export_uri" not in names and "table_stream" not in names


def test_runs_a_job_into_a_folder(spark, scratch):
    out = os.path.join(scratch, "counts")
    assert main(["fraud_class_counts", data_dir("sf0.001"), "--output", out]) == 0
    assert sorted(r.isFraud for r in spark.read.parquet(out).collect()) == [0, 1]


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])


def test_job_parameters_are_typed(spark, scratch):
    out = os.path.join(scratch, "nine")
    assert main(["pickups_at_hour", data_dir("sf0.001"), "--set", "hour=9", "--output", out]) == 0
    hours = {r.h for r in spark.read.parquet(out).selectExpr("hour(date_time) AS h").distinct().collect()}
    assert hours == {9}
    with pytest.raises(SystemExit):
        main(["pickups_at_hour", data_dir("sf0.001"), "--set", "minute=3"])
