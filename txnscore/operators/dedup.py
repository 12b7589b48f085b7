"""Keep one row per key: the first arrival of a replayed feed, the newest report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.schema import ARRIVAL, KEY, LABEL


def first_arrival(df: DataFrame, key: str = KEY, order: str = ARRIVAL) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value, columns unchanged.

    A single aggregation by key with a map-side partial step, so a key replayed
    many times in one file costs one row in the shuffle. Rows that tie on
    ``order`` are decided by their other values, the same way every time; a
    NULL ``order`` only wins when the key has nothing else.
    """
    others = [c for c in df.columns if c not in (key, order)]
    pick = F.min(F.struct(F.isnull(order).alias("_late"), F.col(order), *others)).alias("_first")
    kept = df.groupBy(key).agg(pick)
    return kept.select(*[F.col(key) if c == key else F.col(f"_first.`{c}`").alias(c) for c in df.columns])


def latest_verdicts(
    reports: DataFrame,
    key: str = KEY,
    label: str = LABEL,
    at: str = "reported_at",
    carry: tuple[str, ...] = ("channel",),
) -> DataFrame:
    """One row per key with a non-NULL verdict: the newest report wins.

    Output: key, label, ``at``, the ``carry`` columns and ``n_reports`` (reports
    with a verdict, exact repeats included). Reports that tie on ``at`` are
    decided by their values, the same way every time.
    """
    return newest_report(reports.where(F.col(label).isNotNull()), F.count(F.lit(1)), key, label, at, carry)


def newest_report(
    reports: DataFrame,
    count: Column,
    key: str = KEY,
    label: str = LABEL,
    at: str = "reported_at",
    carry: tuple[str, ...] = ("channel",),
) -> DataFrame:
    """The newest row of each key, with the aggregate ``count`` as ``n_reports``."""
    newest = F.max(F.struct(F.col(at), F.col(label), *[F.col(c) for c in carry])).alias("_newest")
    kept = reports.groupBy(key).agg(newest, count.alias("n_reports"))
    return kept.select(
        key,
        F.col(f"_newest.{label}").alias(label),
        F.col(f"_newest.{at}").alias(at),
        *[F.col(f"_newest.{c}").alias(c) for c in carry],
        "n_reports",
    )
