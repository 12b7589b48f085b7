"""Finding and masking personal data, and words that give it away.

Direct identifiers (e-mail addresses, IP addresses, card and phone numbers) are found
by pattern. The corpus shows which words disclose them: a word is held back when it and
one identifier mostly occur in the same documents, in several different texts, and far more
often than chance has it. Common words stay, also where many documents share an address.
Everything is Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm.spans import masked, match_spans, span_text
from txnscore.llm.storage import stored, whole_rows
from txnscore.sources.tables import read_table

# Possessive quantifiers and look-behinds keep matching linear on long runs; they find
# the same matches as the plain forms. Looking behind the first digit instead of before it
# spares all other characters.
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Characters that every match holds. Most texts lack them, which is cheaper to see than to match.
MARKS = {"email": "@", "phone": "+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

WORD = r"\p{L}{3,}"
MIN_SURROUNDINGS = 3
MIN_DISCLOSURE = 0.5
MIN_LIFT = 2.0


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    """14 to 19 digits whose Luhn sum ends in 0."""
    digits = _digits(match)
    doubled = F.array(*[F.lit(2 * d // 10 + 2 * d % 10) for d in range(10)])

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, F.get(doubled, digit)).otherwise(digit)

    luhn = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(14, 19), luhn % 10 == 0).otherwise(F.lit(False))


ACCEPT = {
    "email": None,
    "ip": lambda match: match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": _is_card,
    "phone": lambda match: F.length(_digits(match)).between(10, 15),
}


def with_identifiers(docs: DataFrame) -> DataFrame:
    """Add an array column of spans for each kind of identifier; a NULL text has none."""

    def searched(kind: str) -> Column:
        return F.when(F.contains("text", F.lit(MARKS.get(kind, ""))), F.col("text")).otherwise("")

    found = {
        f"_{kind}": match_spans(searched(kind), F.lit(pattern), rank, kind, ACCEPT[kind])
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
    }
    return docs.withColumns(found)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _words_beside_addresses(text: Column) -> Column:
    """The distinct words of ``text`` outside e-mail addresses, the only identifiers with letters."""
    without = F.when(F.contains(text, F.lit(MARKS["email"])), F.regexp_replace(text, PATTERNS["email"], " "))
    return F.array_distinct(_words(without.otherwise(text)))


def disclosing_words(
    docs: DataFrame,
    min_surroundings: int = MIN_SURROUNDINGS,
    min_disclosure: float = MIN_DISCLOSURE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Words that reveal an identifier: ``word, disclosure, surroundings``.

    ``disclosure`` estimates P(identifier | word) over all documents for the identifier
    that the word reveals most, wherever in a document the two stand. It and P(word |
    identifier) must reach ``min_disclosure``, and the word must make the identifier at
    least ``min_lift`` times as likely as it is anyway. ``surroundings`` counts the
    different texts that hold both; copies of a text count as one.
    """
    text_key = F.xxhash64("text").alias("text_key")
    spans = F.concat(*[F.col(f"_{kind}") for kind in PATTERNS])

    def identifier(span: Column) -> Column:
        return F.xxhash64(F.substr("text", span["start"] + 1, span["end"] - span["start"]))

    holding = with_identifiers(docs.select("text")).select(
        text_key, F.explode(F.array_distinct(F.transform(spans, identifier))).alias("identifier")
    )
    holding = stored(holding.groupBy("text_key", "identifier").agg(F.count("*").alias("copies")), "identifiers")
    # Only an identifier in so many texts can be revealed, and not one that most documents hold.
    everything = docs.count()
    common = (
        holding.groupBy("identifier")
        .agg(F.count("*").alias("texts"), F.sum("copies").alias("holders"))
        .where((F.col("texts") >= min_surroundings) & (min_lift * F.col("holders") <= everything))
    )
    holding = (
        holding.join(common, "identifier")
        .groupBy("text_key")
        .agg(
            F.first("copies").alias("copies"),
            F.collect_set(F.struct("identifier", "holders")).alias("identifiers"),
        )
    )
    texts = docs.select(text_key, "text").join(stored(holding, "common-identifiers"), "text_key")
    words = texts.select("copies", "identifiers", F.explode(_words_beside_addresses(F.col("text"))).alias("word"))
    # A word that mostly stands in documents without any of them reveals none.
    beside = words.groupBy("word").agg(F.count("*").alias("beside")).where(F.col("beside") >= min_surroundings)
    beside = stored(beside, "beside-identifiers")
    totals = (
        docs.select(F.explode(_words_beside_addresses(F.col("text"))).alias("word"))
        .join(beside.select("word"), "word", "left_semi")
        .groupBy("word")
        .agg(F.count("*").alias("total"))
        .join(beside, "word")
        .where(F.col("beside") >= min_disclosure * F.col("total"))
        .select("word", "total")
    )
    # Both shares can only be reached by words and identifiers that are about as frequent.
    alike = F.filter(
        "identifiers",
        lambda i: F.least(i["holders"], F.col("total")) >= min_disclosure * F.greatest(i["holders"], F.col("total")),
    )
    together = F.col("together")
    return (
        words.join(stored(totals, "word-totals"), "word")
        .select("copies", "word", "total", F.explode(alike).alias("met"))
        .groupBy("word", "total", "met")
        # The copies of a text add up to one.
        .agg(F.count("*").alias("together"), F.round(F.sum(1 / F.col("copies"))).cast("long").alias("surroundings"))
        .where(F.col("surroundings") >= min_surroundings)
        .where(together >= min_disclosure * F.greatest("total", "met.holders"))
        .where(together * everything >= min_lift * F.col("total") * F.col("met.holders"))
        .groupBy("word")
        .agg(F.max(together / F.col("total")).alias("disclosure"), F.max("surroundings").alias("surroundings"))
    )


def find_private_data(docs: DataFrame, **thresholds: float) -> DataFrame:
    """Add ``private``, the spans of identifiers and disclosing words, to every row of ``docs``.

    Also adds ``identifiers``, the spans found by pattern alone. A NULL or empty text
    has no spans; repeated rows get the same spans; other columns pass through, but
    columns named like the added ones are replaced.
    """
    words = stored(disclosing_words(docs, **thresholds), "disclosing-words")
    key = F.xxhash64("text")
    # Texts with a disclosing word, by hash: a hash that two texts share only adds words to look for.
    holding = stored(
        docs.select(key.alias("_text_key"), F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
        .join(words, "word", "left_semi")
        .groupBy("_text_key")
        .agg(F.collect_set("word").alias("_words")),
        "holding-words",
    )
    given = [c for c in docs.columns if c not in ("private", "identifiers")]
    rows = docs.select(*given).withColumn("_text_key", key).join(holding, "_text_key", "left")
    pattern = F.concat(
        F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_words", "|"), F.lit(r")(?!\p{L})")
    )
    identifiers = F.concat(*[F.col(f"_{kind}") for kind in PATTERNS])
    terms = match_spans(F.col("text"), pattern, len(PATTERNS), "term")
    return (
        with_identifiers(rows)
        .withColumn("identifiers", identifiers)
        .withColumn(
            "private",
            F.when(F.col("_words").isNull(), F.col("identifiers")).otherwise(
                F.concat("identifiers", terms)
            ),
        )
        .select(*given, "identifiers", "private")
    )


def sanitised(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with private data in ``text`` generalised to its kind, such as ``[EMAIL]``.

    All columns stay, whatever their names; ``n_chars``, if the table has it, follows a
    changed text.
    """
    found = find_private_data(whole_rows(docs), **thresholds)
    clean = F.when(F.size("private") > 0, masked(F.col("text"), F.col("private"))).otherwise(F.col("text"))
    found = found.select("row", "private", clean.alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        counted = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("private") > 0, counted).otherwise(F.col("row.n_chars"))
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def private_spans(spark: SparkSession, source: str) -> DataFrame:
    """Counts and places of personal data in the ``documents`` table."""
    found = find_private_data(read_table(spark, source, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(span_text(F.col("identifiers")), 256).alias("base_sha256"),
        span_text(F.col("private")).alias("spans"),
    )
