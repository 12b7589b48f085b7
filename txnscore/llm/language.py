"""Language identification with a linear-chain conditional random field.

Every word of a text gets a language from its affixes, character n-grams and the
lexicon of known words, and from the languages of its neighbours, by forward-backward.
Texts that switch languages are labelled word by word; a document's language is the
one that most of its words are expected to have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm.wordgrams import WordMemory, batches_of_texts, word_grams
from txnscore.sources.tables import read_table

UNKNOWN = "und"
_SIZES = (2, 3, 4)
_BUCKETS = 1 << 16
_CHAIN = 64


def words_of(text: str | None) -> list[str]:
    """Lower-case words with at least one letter, without punctuation at their ends."""
    words = (text or "").lower().split()
    return [w if w.isalpha() else w.strip(".,;:!?\"'()[]") for w in words if not w.isdigit()]


@dataclass
class LanguageModel:
    """Languages, weights of hashed word features, and transition scores between neighbours."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        """Each word's score for each language; 0 for words without a letter."""
        owner, bucket = word_grams(words, _SIZES, _BUCKETS)
        scores = [
            np.bincount(owner, self.weights[bucket, k], minlength=len(words))
            for k in range(len(self.languages))
        ]
        scores = np.stack(scores, axis=1) / np.bincount(owner, minlength=len(words))[:, None] ** 0.5
        lettered = np.fromiter((any(map(str.isalpha, w)) for w in words), bool, len(words))
        return np.column_stack([scores * lettered[:, None], lettered]).astype(np.float32)


def marginals(emissions: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of equal length.

    ``emissions`` has the shape (steps, chains, languages). Returns each word's language
    probabilities in that shape and the summed probabilities of neighbouring pairs.
    """
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(local), np.empty_like(local)
    forward[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for t in range(1, len(local)):
        reached = (forward[t - 1] @ step) * local[t]
        forward[t] = reached / reached.sum(axis=1, keepdims=True)
    backward[-1] = 1
    for t in range(len(local) - 2, -1, -1):
        ahead = (backward[t + 1] * local[t + 1]) @ step.T
        backward[t] = ahead / ahead.sum(axis=1, keepdims=True)
    single = forward * backward
    single /= single.sum(axis=2, keepdims=True)
    ahead = backward[1:] * local[1:]
    total = np.einsum("tci,ij,tcj->tc", forward[:-1], step, ahead)
    pairs = np.einsum("tci,tcj->ij", forward[:-1] / total[:, :, None], ahead) * step
    return single, pairs


def fit_language_model(
    texts: list[str], languages: list[str], rounds: int = 4, rate: float = 0.3, seed: int = 7
) -> LanguageModel:
    """Learn the field from texts in one language each.

    Chains are made code-switched by joining runs of words from different texts, so
    that transitions are learned as well.
    """
    names = sorted(set(languages))
    number = {name: k for k, name in enumerate(names)}
    random = np.random.default_rng(seed)
    runs = []
    for text, language in zip(texts, languages):
        words = [w for w in words_of(text) if any(map(str.isalpha, w))]
        runs += [(words[i : i + 16], number[language]) for i in range(0, len(words), 16)]
    model = LanguageModel(names, np.zeros((_BUCKETS, len(names))), np.zeros((len(names),) * 2))
    square, square_steps = np.full_like(model.weights, 1e-3), np.full_like(model.transitions, 1e-3)
    for _ in range(rounds):
        order = random.permutation(len(runs))
        words = [w for i in order for w in runs[i][0]]
        truth = np.array([runs[i][1] for i in order for _ in runs[i][0]], dtype=np.int64)
        size = _CHAIN * 128
        for at in range(0, len(words), size):
            part, right = words[at : at + size], truth[at : at + size]
            chains = len(part) // _CHAIN
            if not chains:
                part, right, chains = part[: len(part)], right, 1
            steps = len(part) // chains
            part, right = part[: steps * chains], right[: steps * chains]
            distinct, place = np.unique(np.array(part, dtype=object), return_inverse=True)
            scores = model.emissions(distinct.tolist())[:, :-1].astype(float)
            shaped = scores[place].reshape(chains, steps, -1).transpose(1, 0, 2)
            single, pairs = marginals(shaped, model.transitions)
            answer = np.eye(len(names))[right].reshape(chains, steps, -1).transpose(1, 0, 2)
            miss = (answer - single).transpose(1, 0, 2).reshape(len(part), -1) / len(part) * _CHAIN
            owner, bucket = word_grams(distinct.tolist(), _SIZES, _BUCKETS)
            share = np.bincount(owner) ** -0.5
            for k in range(len(names)):
                by_word = np.bincount(place.ravel(), miss[:, k], minlength=len(distinct)) * share
                slope = np.bincount(bucket, by_word[owner], minlength=_BUCKETS)
                square[:, k] += slope**2
                model.weights[:, k] += rate * slope / np.sqrt(square[:, k])
            seen = np.einsum("tci,tcj->ij", answer[:-1], answer[1:])
            slope = (seen - pairs) / len(part) * _CHAIN
            square_steps += slope**2
            model.transitions += rate * slope / np.sqrt(square_steps)
    model.weights = model.weights.astype(np.float32)
    return model


class LanguageTagger:
    """Applies a model to whole texts, remembering the scores of words."""

    def __init__(self, model: LanguageModel, remembered: int = 400_000):
        self._model = model
        self._memory = WordMemory(model.emissions, remembered)

    def shares(self, texts: list[str]) -> np.ndarray:
        """For each text, the expected share of its words in each language; 0 without words.

        Chains of 64 words are labelled together; the last one of a text may be shorter.
        """
        out = np.zeros((len(texts), len(self._model.languages)))
        for start, end in batches_of_texts(texts):
            each = [words_of(text) for text in texts[start:end]]
            places = self._memory.places([w for words in each for w in words])
            if not len(places):
                continue
            counts = np.array([len(words) for words in each])
            chains = -(-counts // _CHAIN)
            owner = np.repeat(np.arange(len(each)), chains)
            first = np.cumsum(chains) - chains
            before = np.cumsum(counts) - counts
            text_of = np.repeat(np.arange(len(each)), counts)
            within = np.arange(len(places)) - before[text_of]
            scores = np.zeros((_CHAIN, len(owner), self._memory.rows.shape[1]), dtype=np.float32)
            scores[within % _CHAIN, first[text_of] + within // _CHAIN] = self._memory.rows[places]
            single, _ = marginals(scores[:, :, :-1], self._model.transitions.astype(np.float32))
            by_chain = (single * scores[:, :, -1:]).sum(axis=0)
            for k in range(out.shape[1]):
                out[start:end, k] = np.bincount(owner, by_chain[:, k], minlength=len(each))
        return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-9)


def training_sample(docs: DataFrame, most: int, characters: int) -> pd.DataFrame:
    """Passages of up to ``most`` documents chosen by a hash, equally many for each language.

    A first pass keeps the smallest hash in each of ``most`` buckets of every language, a
    second one fetches the passages of the smallest of those. What reaches the driver
    depends on ``most`` and the number of languages, not on the number of documents.
    """
    named = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    order = F.xxhash64("doc_id", "text")
    lowest = (
        named.select("lang", order.alias("order"))
        .groupBy("lang", F.pmod("order", F.lit(most)).alias("bucket"))
        .agg(F.min("order").alias("order"))
        .select("lang", "order")
        .toPandas()
        .sort_values("order")
    )
    each = max(most // max(lowest["lang"].nunique(), 1), 1)
    chosen = lowest.groupby("lang").head(each)["order"].tolist()
    room = F.greatest(F.length("text") - characters, F.lit(0)) + 1
    passage = F.substr("text", F.pmod(F.xxhash64("doc_id"), room).cast("int") + 1, F.lit(characters))
    found = named.where(order.isin(chosen)).select("lang", passage.alias("text"), order.alias("order"))
    return found.dropDuplicates(["lang", "order"]).toPandas().sort_values(["order", "lang"])


def identify_languages(
    docs: DataFrame,
    training: DataFrame,
    sample_size: int = 2_000,
    sample_characters: int = 1_500,
) -> DataFrame:
    """Add ``language``, ``language_score`` and ``language_shares`` to every row of ``docs``.

    The model is fitted to a passage of ``sample_characters`` from each of at most
    ``sample_size`` rows of ``training`` (``doc_id, text, lang``). Whole texts are
    labelled. A NULL text, one without letters, and every text when ``training`` has no
    usable row get ``und`` and score 0. ``language_shares`` maps languages to the share
    of words. Other columns pass through, but columns named like the added ones are replaced.
    """
    sample = training_sample(training, sample_size, sample_characters)
    model = fit_language_model(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None

    @F.pandas_udf("language string, language_score double, language_shares map<string,double>")
    def tag(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = LanguageTagger(model) if model else None
        names = model.languages if model else []
        for texts in parts:
            texts = texts.fillna("").tolist()
            shares = tagger.shares(texts) if tagger else np.zeros((len(texts), 1))
            best, top = shares.argmax(axis=1), shares.max(axis=1, initial=0)
            yield pd.DataFrame(
                {
                    "language": [names[k] if p > 0 else UNKNOWN for k, p in zip(best, top)],
                    "language_score": np.minimum(top, 1.0),
                    "language_shares": [dict(zip(names, map(float, row))) for row in shares],
                }
            )

    added = ("language", "language_score", "language_shares")
    given = [c for c in docs.columns if c not in added]
    return docs.select(*given, tag("text").alias("_tagged")).select(*given, "_tagged.*")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of the ``documents`` table, keeping a fifth out of training."""
    docs = read_table(spark, source, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )
