"""Aggregate reports: counts, shares, accuracy, confusion counts, profiles, top-k.

Every report is one aggregation with a map-side partial step, so a hot value
(one merchant receiving a tenth of all rows) reaches the shuffle as one row per
task. Reports with a fixed set of output rows (two classes, four label pairs,
24 hours) never depend on which values happen to occur: absent ones show 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def value_counts(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Rows per distinct non-NULL value of ``col``."""
    return df.where(_c(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))


def _shares(one: DataFrame, classes: Mapping[str, object], name: str) -> DataFrame:
    """Turn one row of per-class counts n0, n1, ... into (name, n, percent) rows."""
    total = sum((F.col(f"n{i}") for i in range(len(classes))), F.lit(0))
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias(name),
                F.col(f"n{i}").alias("n"),
                F.try_divide(F.col(f"n{i}") * 100.0, total).alias("percent"),
            )
            for i, label in enumerate(classes)
        ]
    )
    return one.select(F.inline(rows))


def class_share(
    df: DataFrame,
    col: str,
    classes: Mapping[str, object],
    name: str = "verdict",
) -> DataFrame:
    """One row per class (name, n, percent), classes paired with counts by value.

    ``n`` counts rows whose ``col`` equals the class value; other values and
    NULL count nowhere. ``percent`` is 100 * n over the sum of all class counts,
    NULL when that sum is 0.
    """
    counts = [F.count_if(_c(col) == F.lit(v)).alias(f"n{i}") for i, v in enumerate(classes.values())]
    return _shares(df.agg(*counts), classes, name)


def share_of_counts(
    counts: DataFrame, col: str, n: str, classes: Mapping[str, object], name: str = "verdict"
) -> DataFrame:
    """As ``class_share``, from a table that already holds a count per value."""
    sums = [
        F.coalesce(F.sum(F.when(_c(col) == F.lit(v), _c(n))), F.lit(0)).cast("bigint").alias(f"n{i}")
        for i, v in enumerate(classes.values())
    ]
    return _shares(counts.agg(*sums), classes, name)


def pair_counts(
    df: DataFrame,
    a: str,
    b: str,
    values: Sequence[int] = (0, 1),
    names: tuple[str, str] | None = None,
) -> DataFrame:
    """Rows for every pair of ``values`` of ``a`` and ``b``, with the rows holding that pair.

    Pairs that never occur show 0; NULL and other values are not counted.
    """
    out_a, out_b = names or (a, b)
    pairs = [(x, y) for x in values for y in values]
    counts = [
        F.count_if((_c(a) == F.lit(x)) & (_c(b) == F.lit(y))).alias(f"n{i}")
        for i, (x, y) in enumerate(pairs)
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(x).cast("int").alias(out_a),
                F.lit(y).cast("int").alias(out_b),
                F.col(f"n{i}").alias("n"),
            )
            for i, (x, y) in enumerate(pairs)
        ]
    )
    return df.agg(*counts).select(F.inline(rows))


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``n_counted`` (both non-NULL) and ``accuracy`` (share equal, NULL if none)."""
    both = _c(label).isNotNull() & _c(prediction).isNotNull()
    hit = F.when(both, (_c(label) == _c(prediction)).cast("double"))
    return df.agg(F.count_if(both).alias("n_counted"), F.avg(hit).alias("accuracy"))


def binary_metrics(df: DataFrame, label: str, prediction: str, positive: int = 1) -> DataFrame:
    """One row: n_test, accuracy, precision, recall and F1 of the positive class."""
    lab, pred = _c(label), _c(prediction)
    tp = F.count_if((lab == positive) & (pred == positive))
    pp = F.count_if(pred == positive)
    ap = F.count_if(lab == positive)
    both = lab.isNotNull() & pred.isNotNull()
    one = df.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.when(both, (lab == pred).cast("double"))).alias("accuracy"),
        F.try_divide(tp.cast("double"), pp).alias("precision"),
        F.try_divide(tp.cast("double"), ap).alias("recall"),
    )
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(p.isNotNull() & r.isNotNull() & ((p + r) > 0), 2 * p * r / (p + r))
    return one.select("n_test", "accuracy", "precision", "recall", f1.alias("f1"))


def zero_filled(
    agg: DataFrame,
    key: str,
    keys: range,
    counts: Iterable[str],
    key_type: str = "int",
) -> DataFrame:
    """Give every key in ``keys`` a row: absent keys get 0 in the ``counts`` columns.

    ``agg`` has at most one row per key of a fixed, small key range, so it is
    broadcast; the size bound comes from the key range, not from the data.
    """
    spark = agg.sparkSession
    frame = spark.range(keys.start, keys.stop, keys.step, numPartitions=1)
    frame = frame.select(F.col("id").cast(key_type).alias(key))
    joined = frame.join(F.broadcast(agg), key, "left")
    return joined.fillna(0, subset=list(counts))


def missing_profile(df: DataFrame) -> DataFrame:
    """One row per column: n_rows, n_null, and n_nan (0 unless floating point)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_c(f.name).isNull()).alias(f"null{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(_c(f.name))).alias(f"nan{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"null{i}").alias("n_null"),
                (
                    F.col(f"nan{i}")
                    if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                    else F.lit(0).cast("bigint")
                ).alias("n_nan"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return one.select(F.inline(rows))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1 to k.

    Each task keeps only its own best k rows before anything moves, so the
    numbering runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank, *[c for c in df.columns])


def first_rows(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-n per task, then one merge of n-row lists."""
    return df.orderBy(*order).limit(n)


def table_shape(df: DataFrame, by: Sequence[str] = (), n_columns: int | None = None) -> DataFrame:
    """Rows per group of ``by`` (or in total) and a column count (all columns by default)."""
    width = len(df.columns) if n_columns is None else n_columns
    counted = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.withColumn("n_columns", F.lit(width).cast("int"))
