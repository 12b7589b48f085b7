"""How far apart two samples of a number are distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.sources.tables import stored


def largest_gaps(df: DataFrame, columns: Sequence[str], recent: Column) -> DataFrame:
    """Compare rows where ``recent`` holds with the others: ``feature, n_before, n_recent, drift``.

    ``drift`` is the exact Kolmogorov-Smirnov distance: the largest difference, over all
    numbers v, between both sides' shares of values up to v; NULL if a side has no values.
    NULL and NaN are left out, infinities count. Equal values are counted before the
    shuffle. They are then dealt by range, and each range adds what the ranges before it
    hold, so no task sorts a whole column.
    """
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns]
    values = (
        df.select(recent.alias("recent"), F.inline(F.array(*pairs)))
        .where(F.col("recent").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("feature", "value")
        .agg(F.count_if(~F.col("recent")).alias("before"), F.count_if("recent").alias("after"))
    )
    ranges = stored(
        values.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()), "value-counts"
    )
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("feature", "range").agg(F.sum("before").alias("b"), F.sum("after").alias("a"))
    whole = Window.partitionBy("feature")
    starts = sums.select(
        "feature",
        "range",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in "ba"],
        F.sum("b").over(whole).alias("n_before"),
        F.sum("a").over(whole).alias("n_recent"),
    )
    up_to = Window.partitionBy("feature", "range").orderBy("value")
    share = [
        F.try_divide(F.col(f"{c}_start") + F.sum(counted).over(up_to), F.col(total))
        for c, counted, total in (("b", "before", "n_before"), ("a", "after", "n_recent"))
    ]
    gaps = ranges.join(starts, ["feature", "range"]).select(
        "feature", "n_before", "n_recent", F.abs(share[0] - share[1]).alias("gap")
    )
    measured = gaps.groupBy("feature").agg(
        F.max("n_before").alias("n_before"), F.max("n_recent").alias("n_recent"), F.max("gap").alias("drift")
    )
    named = df.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return named.join(measured, "feature", "left").fillna(0, ["n_before", "n_recent"])
