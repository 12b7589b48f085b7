"""Intermediate tables in the shared work folder, and gapless numbering of large groups."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.workspace import work_root


def stored(rows: DataFrame, step: str) -> DataFrame:
    """Write ``rows`` as Parquet in a new folder of the shared work folder and read them back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    The folder belongs to the caller's result and can be deleted once that is saved.
    """
    spark = rows.sparkSession
    uri = f"{work_root(spark)}/llm/{step}-{uuid.uuid4().hex}"
    rows.write.parquet(uri)
    return spark.read.schema(rows.schema).parquet(uri)


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as ``row, doc_id, text``, ``row`` holding all its columns.

    An operator can then add columns of any name; ``row.*`` gives the given ones back.
    """
    every = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(every.alias("row"), "doc_id", "text")


def numbered(
    rows: DataFrame, group: str, unique: str, name: str, rows_per_block: int = 10_000
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each value of ``group``.

    ``rows`` is read twice, so it should be a stored table; ``unique`` is a column
    without repeats. Each group is numbered in hashed blocks of about
    ``rows_per_block`` rows, whose starts come from a table of block sizes, so a
    group that holds most rows is still spread over many tasks.
    """
    blocks = max(64, math.ceil(rows.count() / rows_per_block))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(unique), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_block")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_block").orderBy(unique)
    return (
        dealt.join(starts, [group, "_block"])
        .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_block", "_start")
    )
