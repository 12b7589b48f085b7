"""Connected components of a link table, joined in Spark without gathering the links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.storage import stored


def least_reached(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of ``ids``, the smallest one reachable through the links of the square table ``near``."""
    least = ids
    while len(ids):
        # A few rows at a time, as the table of partners takes eight times the memory of ``near``.
        parts = (near[at : at + 512] for at in range(0, len(ids), 512))
        reached = [np.where(part, least[None], np.iinfo(np.int64).max).min(axis=1) for part in parts]
        reached = np.minimum(np.concatenate(reached), least)
        if (reached == least).all():
            break
        least = reached
    return least


def _nearest(links: DataFrame) -> DataFrame:
    """For each node on the ``high`` side, its smallest partner. Hubs are reduced before the shuffle."""
    return links.groupBy("high").agg(F.min("low").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has the columns ``a`` and ``b``; NULLs and links of a node to itself are
    ignored. Alternating star operations (Kiveris et al., 2014) hang every node on ever
    smaller partners until each hangs on its component's smallest, in a number of rounds
    that grows with the logarithm of the table. Each round is stored.
    """
    edges = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            ).union(edges.select("low", "low").distinct())
        before = state
        # Every node hangs its larger partners on the smallest node around it.
        both = edges.union(edges.select("low", "high"))
        least = _nearest(both).withColumn("least", F.least("high", "least"))
        large = (
            both.join(least, "high")
            .where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        # Then it hangs itself and its smaller partners on the smallest of them.
        joined = large.join(_nearest(large), "high")
        edges = stored(
            joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(joined.select("high", F.col("least").alias("low")))
            .where(F.col("high") != F.col("low"))
            .distinct(),
            "small-star",
        )
