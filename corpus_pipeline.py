"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a table with the
same columns, except the last, which returns token pieces and their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm.batches import send_few_texts_at_once
from txnscore.llm.contamination import find_benchmark_items
from txnscore.llm.near_duplicates import deduplicated
from txnscore.llm.packing import pack_documents
from txnscore.llm.privacy import sanitised
from txnscore.llm.storage import stored, whole_rows
from txnscore.llm.toxicity import score_toxicity
from txnscore.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the network, trained on the ``labels`` table, does not find toxic."""
    send_few_texts_at_once(spark)
    scored = score_toxicity(whole_rows(docs), docs, read_table(spark, source, "labels"))
    return scored.where(F.col("toxicity") < 0.5).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    send_few_texts_at_once(spark)
    return deduplicated(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    send_few_texts_at_once(spark)
    found = find_benchmark_items(whole_rows(docs), read_table(spark, source, "benchmark"))
    return found.where(F.size("leaks") == 0).select("row.*")


def mask_private_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return sanitised(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Each document's token pieces, with their ids and places in training sequences."""
    send_few_texts_at_once(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("private_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each returns."""
    docs = read_table(spark, source, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), name)
    return docs
