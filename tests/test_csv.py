"""CSV reading and writing: values survive a round trip, headers bind by name, bad rows fail."""

from __future__ import annotations

import datetime
import gzip
import math
import os

import pytest

from txnscore.sources.csv import read_csv, read_csv_capped, write_csv

SCHEMA = "id bigint, note string, amount double, flag int, at timestamp_ntz"
# Made-up rows that stress quoting, spacing, NULL versus empty text, NaN and infinity.
ROWS = [
    (1, 'said "urgent", twice', 25.5, 1, datetime.datetime(2026, 5, 1, 0, 2, 12, 135380)),
    (2, "  padded  ", float("nan"), 0, datetime.datetime(2026, 5, 1, 0, 0, 0)),
    (3, "", float("inf"), None, None),
    (4, None, None, 1, datetime.datetime(2026, 5, 31, 23, 59, 59, 999999)),
    (5, "line\nbreak", 1.23456789e7, 0, datetime.datetime(2026, 5, 2, 1, 2, 3, 4)),
    (5, "line\nbreak", 1.23456789e7, 0, datetime.datetime(2026, 5, 2, 1, 2, 3, 4)),
    (6, "x" * 400, -0.01, 1, datetime.datetime(2026, 5, 3)),
]


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    uri = write_csv(df, os.path.join(scratch, "out"))
    back = read_csv(spark, uri, types=df.schema)
    assert back.columns == df.columns
    assert back.dtypes == df.dtypes
    assert sorted(map(_key, back.collect()), key=repr) == sorted(map(_key, df.collect()), key=repr)


def test_overwrite_replaces_folder(spark, scratch):
    uri = os.path.join(scratch, "out")
    write_csv(spark.createDataFrame(ROWS, SCHEMA), uri)
    write_csv(spark.createDataFrame(ROWS[:1], SCHEMA), uri)
    assert read_csv(spark, uri).count() == 1


def test_header_binds_by_name_and_tokens_become_null(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('flag,amount,note\n1,NA,"a, b"\n0,null,NA\n,7.5,\n')
    df = read_csv(spark, path, types={"flag": "int", "amount": "double", "note": "string"})
    assert df.columns == ["flag", "amount", "note"]
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == sorted([(1, None, "a, b"), (0, None, "NA"), (None, 7.5, None)], key=repr)


@pytest.mark.parametrize("line", ["1,2\n", "1,2,3,4\n"])
def test_wrong_field_count_fails(spark, scratch, line):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("a,b,c\n1,2,3\n" + line)
    with pytest.raises(Exception):
        read_csv(spark, path, types={"a": "int", "b": "int", "c": "int"}).collect()


def test_capped_gzip_read_keeps_file_order(spark, scratch):
    path = os.path.join(scratch, "pickups.csv.gz")
    lines = ["Date/Time,Lat,Lon,Base"] + [f"9/1/2014 0:{i % 60:02d}:00,40.{i:04d},-74.0,B{i}" for i in range(50)]
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    df = read_csv_capped(spark, path, nrows=7, types={"Lat": "double", "Lon": "double"})
    rows = df.collect()
    assert df.columns == ["Date/Time", "Lat", "Lon", "Base"]
    assert [r.Base for r in rows] == [f"B{i}" for i in range(7)]
    assert read_csv_capped(spark, path, nrows=500).count() == 50
