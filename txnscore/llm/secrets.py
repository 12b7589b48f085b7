"""Finding leaked credentials with a trigram index.

Every rule is a regular expression. From it follows a Boolean query over trigrams,
the three-letter strings that a matching text must hold. Postings list the texts in
which each queried trigram occurs; intersecting them leaves the texts worth matching.
Rules without a mandatory trigram, such as long hexadecimal strings, scan every text.
Only the rules are read in Python; the index and the matching are Spark SQL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm.spans import NO_SPANS, match_spans, span_text
from txnscore.llm.storage import stored
from txnscore.sources.tables import read_table

# Kind of credential and its pattern; for "assign" the value is group 1.
RULES = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]++)",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
    "pem": r"-----BEGIN (?:(?!PRIVATE KEY-----)[A-Z]++ )*+PRIVATE KEY-----",
    "github": r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}+",
    "slack": r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    "jwt": r"eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++",
    "stripe": r"[rs]k_live_[A-Za-z0-9]{16,}+",
}
BASE = ("assign", "access", "hex")
_MOST_FORMS = 64


def _value_is_long(match: Column) -> Column:
    return F.length(F.regexp_extract(match, RULES["assign"], 1)) >= 6


ACCEPT = {"assign": _value_is_long}


def trigram_query(pattern: str) -> list[set[str]]:
    """The trigrams that a match of ``pattern`` must hold, as alternatives of sets, in lower case.

    A text can only match if it holds all trigrams of one alternative. An empty list
    means that nothing is mandatory, so the pattern has to scan every text.
    """
    forms = _literal_forms(re._parser.parse(pattern), [("",)])
    queries = []
    for form in forms:
        query = {run[i : i + 3] for run in form for i in range(len(run) - 2)}
        if query not in queries:
            queries.append(query)
    return queries if all(queries) else []


def _literal_forms(nodes, forms: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Extend each form, a tuple of literal runs whose last one is still open, by ``nodes``."""
    for kind, value in nodes:
        name = str(kind)
        if name == "LITERAL":
            forms = [(*form[:-1], form[-1] + chr(value).lower()) for form in forms]
        elif name == "SUBPATTERN":
            forms = _literal_forms(value[-1], forms)
        elif name == "BRANCH":
            forms = [form for branch in value[1] for form in _literal_forms(branch, forms)]
        elif name.endswith("REPEAT"):
            least, most, inner = value
            repeated = _literal_forms(inner, forms) if least or most == 1 else forms
            if most == 1 and not least:
                forms = forms + repeated
            else:
                forms = [(*form, "") for form in repeated] if most != 1 else repeated
        elif name not in ("AT", "ASSERT", "ASSERT_NOT"):
            forms = [(*form, "") for form in forms]
        if len(forms) > _MOST_FORMS:
            forms = [("",)]
    return forms


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of ``trigrams``: ``trigram, text_key``, one row per trigram and text."""
    # A column of its own, so that a text is put in lower case once and not for each trigram.
    lowered = docs.select(F.xxhash64("text").alias("text_key"), F.lower("text").alias("lowered"))
    held = F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams])
    return lowered.select("text_key", F.explode(F.array_compact(held)).alias("trigram")).distinct()


def candidates(index: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """Intersect postings: ``text_key, rules`` for each text that some rule could match."""
    held = index.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))

    def holds(query: set[str]) -> Column:
        wanted = F.array(*[F.lit(t) for t in sorted(query)])
        return F.size(F.array_intersect(wanted, "held")) == len(query)

    rules = []
    for rule, alternatives in queries.items():
        possible = F.lit(False)
        for query in alternatives:
            possible = possible | holds(query)
        rules.append(F.when(possible, F.lit(rule)))
    return held.select("text_key", F.array_compact(F.array(*rules)).alias("rules")).where(
        F.size("rules") > 0
    )


def find_secrets(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Add ``secrets``, the spans of credentials, to every row of ``docs``.

    A NULL or empty text has none; repeated rows get the same spans; other columns
    pass through, but one named ``secrets`` is replaced.
    """
    rules = RULES if rules is None else rules
    queries = {rule: trigram_query(pattern) for rule, pattern in rules.items()}
    indexed = {rule: query for rule, query in queries.items() if query}
    given = [c for c in docs.columns if c != "secrets"]
    rows = docs.select(*given, F.xxhash64("text").alias("_text_key"))
    if indexed:
        trigrams = sorted(set().union(*[q for query in indexed.values() for q in query]))
        index = stored(postings(docs, trigrams), "postings")
        found = stored(candidates(index, indexed), "candidates")
        found = found.select(F.col("text_key").alias("_text_key"), F.col("rules").alias("_rules"))
        rows = rows.join(found, "_text_key", "left")
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = []
    for rank, (rule, pattern) in enumerate(rules.items()):
        matched = match_spans(text, F.lit(pattern), rank, rule, ACCEPT.get(rule))
        if rule in indexed:
            possible = F.array_contains("_rules", rule)
            matched = F.when(possible, matched).otherwise(F.array().cast(NO_SPANS))
        spans.append(matched)
    return rows.withColumn("secrets", F.concat(*spans)).select(*given, "secrets")


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Counts and places of credentials in the ``documents`` table."""
    found = find_secrets(read_table(spark, source, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(span_text(of(*BASE)), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
    )
