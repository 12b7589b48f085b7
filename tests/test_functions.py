"""Column expressions: type codes, label words, missing values, time parsing."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from txnscore.functions.columns import (
    any_missing,
    day_of_step,
    hour_of_step,
    label_word,
    local_time,
    type_code,
)
from txnscore.plans.cleaning import UnknownCodeError, encode_types
from txnscore.plans.pickups import UnparsedTimeError, parse_times


def test_type_codes_are_fixed_and_exact(spark):
    df = spark.createDataFrame(
        [("CASH_OUT",), ("PAYMENT",), ("CASH_IN",), ("TRANSFER",), ("DEBIT",), ("REFUND",),
         (" payment ",), ("payment",), (None,)],
        "type string",
    )
    got = [r[0] for r in df.select(type_code("type")).collect()]
    assert got == [1, 2, 3, 4, 5, None, None, None, None]


def test_label_words(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "isFraud int")
    assert [r[0] for r in df.select(label_word("isFraud")).collect()] == ["Fraud", "Fair", None, None]


def test_missing_means_null_or_nan_not_infinity(spark):
    df = spark.createDataFrame(
        [(1.0, 1), (float("nan"), 1), (None, 1), (float("inf"), 1), (2.0, None)], "a double, b int"
    )
    got = [r[0] for r in df.select(any_missing(df, ["a", "b"])).collect()]
    assert got == [False, True, True, False, True]


def test_step_hour_and_day(spark):
    df = spark.createDataFrame([(1,), (24,), (25,), (744,)], "step bigint")
    rows = df.select(hour_of_step("step"), day_of_step("step")).collect()
    assert [tuple(r) for r in rows] == [(0, 1), (23, 1), (0, 2), (23, 31)]


def test_local_time_accepts_one_or_two_digits_and_padding(spark):
    texts = [
        "9/1/2014 0:01:00",
        "09/01/2014 00:01:00",
        "  12/3/2026 17:00:59 ",
        "9/30/2014 23:59:59",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(local_time("t")).collect()]
    assert got == [
        datetime.datetime(2014, 9, 1, 0, 1, 0),
        datetime.datetime(2014, 9, 1, 0, 1, 0),
        datetime.datetime(2026, 12, 3, 17, 0, 59),
        datetime.datetime(2014, 9, 30, 23, 59, 59),
    ]


def test_local_time_rejects_other_forms_and_impossible_times(spark):
    texts = [
        "9/31/2026 10:00:00",
        "9/1/2026 25:00:00",
        "9/1/2026 10:61:00",
        "9/1/2026 10:00:60",
        "2026-09-04T10:11:12",
        "unknown",
        "9/1/26 10:00:00",
        "9/1/2026 10:0:00",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(local_time("t")).collect()] == [None] * len(texts)


def test_local_time_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("3/8/2026 2:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(local_time("t").cast("string")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "2026-03-08 02:30:00"


def test_hour_of_parsed_time(spark):
    df = spark.createDataFrame([("9/2/2014 17:59:59",)], "t string")
    assert df.select(F.hour(local_time("t"))).collect()[0][0] == 17


def test_strict_modes_name_the_bad_value(spark):
    types = spark.createDataFrame([("PAYMENT",), (None,), (" payment ",)], "type string")
    assert [r.type_code for r in encode_types(types).collect()] == [2, None, None]
    with pytest.raises(UnknownCodeError, match="' payment '"):
        encode_types(types, strict=True)
    assert encode_types(types.where("type = 'PAYMENT' OR type IS NULL"), strict=True).count() == 2

    times = spark.createDataFrame([("9/1/2026 0:01:00",), (None,), ("9/31/2026 10:00:00",)], "date_time string")
    assert parse_times(times).where("date_time IS NULL").count() == 2
    with pytest.raises(UnparsedTimeError, match="9/31/2026"):
        parse_times(times, strict=True)


def test_local_time_other_patterns(spark):
    df = spark.createDataFrame([("2026-09-04T10:11:12",), ("2026-9-4T10:11:12",), ("04.09.2026",)], "t string")
    iso = [r[0] for r in df.select(local_time("t", "yyyy-MM-dd'T'HH:mm:ss")).collect()]
    assert iso == [datetime.datetime(2026, 9, 4, 10, 11, 12), None, None]
    dates = [r[0] for r in df.select(local_time("t", "dd.MM.yyyy")).collect()]
    assert dates == [None, None, datetime.datetime(2026, 9, 4)]
    with pytest.raises(ValueError, match="unsupported"):
        local_time("t", "yyyy-MM-dd hh:mm")
    with pytest.raises(ValueError, match="exactly once"):
        local_time("t", "HH:mm")


def test_parse_times_tries_formats_in_order(spark):
    df = spark.createDataFrame([("9/4/2026 10:11:12",), ("2026-09-04T10:11:12",), ("junk",)], "date_time string")
    parsed = parse_times(df, formats=("M/d/yyyy H:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"))
    got = [r.date_time for r in parsed.collect()]
    assert got == [datetime.datetime(2026, 9, 4, 10, 11, 12)] * 2 + [None]
    with pytest.raises(UnparsedTimeError, match="junk"):
        parse_times(df, strict=True, formats=("M/d/yyyy H:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"))
