"""Putting separately stored labels beside the rows they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_labels(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Full outer match of ``rows`` and ``labels`` (one row per key) on ``key``.

    Every row appears once, with its key's label columns or NULLs; each label
    whose key has no row adds one row whose other columns are NULL.

    Written as a left join plus an anti join rather than one full outer join:
    adaptive execution can split a skewed key of the left side of a left join
    into several tasks, which it cannot do for a full outer join, and the anti
    join only needs the distinct keys of ``rows``, reduced map-side first. So
    one key holding a third of all rows does not end up in one task.
    """
    matched = rows.join(labels, key, "left")
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = labels.join(keys, key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
