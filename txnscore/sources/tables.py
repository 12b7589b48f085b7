"""Reading the named Parquet tables of an input folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from txnscore.workspace import work_root


def table_uri(source: str, name: str) -> str:
    """The URI of table ``name`` in the input folder ``source``."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source`` with its own schema.

    Parquet keeps the scan columnar: filters and the selected columns reach the
    reader, so later projections read only the columns they use.
    """
    return spark.read.parquet(table_uri(source, name))


def stored(rows: DataFrame, step: str) -> DataFrame:
    """Write ``rows`` to a new folder of the shared work folder and read them back.

    This cuts the plan between the rounds of a loop, and a lost executor costs a re-read.
    """
    spark = rows.sparkSession
    uri = f"{work_root(spark)}/steps/{step}-{uuid.uuid4().hex}"
    rows.write.parquet(uri)
    return spark.read.schema(rows.schema).parquet(uri)
