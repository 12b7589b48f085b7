"""Groups of keys that links join, directly or through other keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.sources.tables import stored


def linked_groups(links: DataFrame, one: str, other: str) -> DataFrame:
    """``key, group``: for every key in the two columns of ``links``, the smallest key it reaches.

    Keys may be text or numbers; rows with a NULL key are left out, and a key linked only
    to itself is a group of its own. Every round first hangs a key's larger neighbours on
    its smallest one, then the key and its smaller neighbours, so that chains halve and
    hubs are reduced to one row per task before they are shuffled.
    """
    given = links.select(F.col(one).alias("a"), F.col(other).alias("b")).dropna()
    keys = stored(given.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "linked-keys")
    edges = given.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges, seen = stored(edges.distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38, 0)"))).first()
        if now == seen:
            break
        seen = now
        around = edges.union(edges.select("low", "high")).toDF("key", "near")
        least = around.groupBy("key").agg(F.min("near").alias("least"))
        larger = (
            around.join(least, "key")
            .where(F.col("near") > F.col("key"))
            .select(F.col("near").alias("key"), F.least("key", "least").alias("near"))
            .distinct()
        )
        smallest = larger.groupBy("key").agg(F.min("near").alias("least"))
        hung = larger.join(smallest, "key").select(F.explode(F.array("key", "near")).alias("high"), F.col("least").alias("low"))
        edges = stored(hung.where("high <> low").distinct(), "links")
    found = edges.select(F.col("high").alias("key"), F.col("low").alias("group"))
    return keys.join(found, "key", "left").select("key", F.coalesce("group", "key").alias("group"))
