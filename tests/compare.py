"""Comparing a Spark result with rows from DuckDB, as multisets of normalised rows."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

TABLES = ("transfers", "fraud_reports", "pickups", "labelled_points", "model_catalog")


def _norm(value):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return float(f"{value:.12g}")
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_rel, columns_too: bool = True) -> None:
    if columns_too:
        assert list(spark_df.columns) == list(duck_rel.columns)
    got = normalised(spark_df.collect())
    want = normalised(duck_rel.fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs: {g} != {w}"
