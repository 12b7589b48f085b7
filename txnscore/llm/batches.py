"""Small Arrow batches, read row by row, so that a task holds few texts, and each of them once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
_SPARKS_DEFAULT, _TEXTS_PER_BATCH = "10000", "500"


def send_few_texts_at_once(spark: SparkSession) -> None:
    """Let the session send 500 rows at a time to Python, unless it has a number of its own.

    Spark's 10,000 rows are tens of megabytes of text, which both the executor and its
    Python workers hold several times. Spark reads the setting when a query starts, so it stays.
    """
    if spark.conf.get(ROWS_PER_BATCH) == _SPARKS_DEFAULT:
        spark.conf.set(ROWS_PER_BATCH, _TEXTS_PER_BATCH)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all ``batches`` as tuples; each value becomes a Python object when its row is due."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)
