"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as the sum of vectors for itself and for its character
n-grams, so that new forms of known insults are recognised. Two gated recurrent
layers read each window of words from either side, attention picks the states that
matter, and a document's score is that of its most toxic window. Windows overlap and
cover the whole text. The network is written and trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm.wordgrams import WordMemory, batches_of_texts, word_grams
from txnscore.sources.tables import read_table

WINDOW, STRIDE = 32, 24
_SIZES = (3, 4, 5, 6)
_BUCKETS = 1 << 15
_INPUT, _STATE = 12, 8
# Words whose n-grams are held at once.
_WORDS_AT_ONCE = 10_000


def words_of(text: str | None) -> list[str]:
    """Lower-case words; full stops, commas and exclamation marks separate words."""
    return (text or "").lower().replace(".", " ").replace(",", " ").replace("!", " ").split()


def windows_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts laid end to end: ``(text number, first word)`` of each.

    A text with at most one window's words has one window, and an empty text has none.
    """
    windows = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(counts)), windows)
    within = np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner]
    return owner, (np.cumsum(counts) - counts)[owner] + within * STRIDE


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityNetwork:
    """Weights of the network, its scores for windows, and one training step."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)

        def some(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / shape[-2] ** 0.5).astype(np.float32)

        self.parts = {
            "grams": some(_BUCKETS, _INPUT),
            "inputs": some(2, _INPUT, 3 * _STATE),
            "states": some(2, _STATE, 3 * _STATE),
            "shift": np.zeros((2, 1, 3 * _STATE), np.float32),
            "attend": some(2 * _STATE, 1),
            "judge": some(2 * _STATE, 1),
            "level": np.zeros((1, 1), np.float32),
        }
        self._moments = {name: (np.zeros_like(p), np.zeros_like(p)) for name, p in self.parts.items()}
        self._steps = 0

    def word_vectors(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Input vectors of words, and the features and weights that made them."""
        owner, bucket = word_grams(words, _SIZES, _BUCKETS)
        weight = (np.bincount(owner, minlength=len(words)) ** -0.5)[owner].astype(np.float32)
        vectors = np.stack(
            [
                np.bincount(owner, self.parts["grams"][bucket, k] * weight, minlength=len(words))
                for k in range(_INPUT)
            ],
            axis=1,
        )
        return vectors.astype(np.float32), owner, bucket, weight

    def gate_inputs(self, words: list[str]) -> np.ndarray:
        """What each word adds to the gates of both directions."""
        gates = np.empty((len(words), 6 * _STATE), np.float32)
        for at in range(0, len(words), _WORDS_AT_ONCE):
            vectors = self.word_vectors(words[at : at + _WORDS_AT_ONCE])[0]
            both = vectors @ self.parts["inputs"] + self.parts["shift"]
            gates[at : at + _WORDS_AT_ONCE] = np.concatenate([both[0], both[1]], axis=1)
        return gates

    def read(self, gates: np.ndarray, real: np.ndarray, keep: bool = False):
        """States of both directions for ``gates`` of shape (steps, 2, windows, 3 * state).

        The second direction's gates must already be reversed. Where ``real`` is 0, the
        state stays as it was.
        """
        recurrent = self.parts["states"]
        size = _STATE
        state = np.zeros((2, gates.shape[2], size), np.float32)
        states, trace = np.empty((len(gates), *state.shape), np.float32), []
        for t in range(len(gates)):
            fed = state @ recurrent
            both = _squash(gates[t, :, :, : 2 * size] + fed[:, :, : 2 * size])
            update, reset = both[:, :, :size] * real[t], both[:, :, size:]
            fresh = np.tanh(gates[t, :, :, 2 * size :] + reset * fed[:, :, 2 * size :])
            if keep:
                trace.append((state, both, update, fresh, fed[:, :, 2 * size :]))
            state = state + update * (fresh - state)
            states[t] = state
        return states, trace

    def logits(self, gates: np.ndarray, real: np.ndarray, keep: bool = False):
        """Each window's toxicity before squashing, and what training needs of the way there."""
        states, trace = self.read(gates, real, keep)
        joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        attention = (joined @ self.parts["attend"])[:, :, 0] + (real[:, 0, :, 0] - 1) * 1e4
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", attention, joined)
        return (pooled @ self.parts["judge"] + self.parts["level"])[:, 0], (joined, attention, pooled, trace)

    def learn(self, vocabulary: list[str], places: np.ndarray, real: np.ndarray, truth: np.ndarray) -> None:
        """One step of Adam on windows whose words are ``vocabulary[places]``, (steps, windows)."""
        vectors, owner, bucket, weight = self.word_vectors(vocabulary)
        both_ways = np.stack([places, places[::-1]], axis=1)
        masks = np.stack([real, real[::-1]], axis=1)[..., None].astype(np.float32)
        fed = vectors[both_ways]
        gates = np.einsum("tdbi,dig->tdbg", fed, self.parts["inputs"], optimize=True) + self.parts["shift"]
        score, (joined, attention, pooled, trace) = self.logits(gates, masks, keep=True)
        miss = ((_squash(score) - truth) / len(truth)).astype(np.float32)[:, None]
        slopes = {"judge": pooled.T @ miss, "level": miss.sum(keepdims=True)}
        to_pooled = miss @ self.parts["judge"].T
        to_attention = np.einsum("tbs,bs->tb", joined, to_pooled)
        to_attention = attention * (to_attention - (attention * to_attention).sum(axis=0))
        slopes["attend"] = np.einsum("tbs,tb->s", joined, to_attention)[:, None]
        to_joined = attention[..., None] * to_pooled + to_attention[..., None] * self.parts["attend"][:, 0]
        to_states = np.stack([to_joined[:, :, :_STATE], to_joined[::-1, :, _STATE:]], axis=1)
        recurrent = self.parts["states"]
        to_gates, to_recurrent = np.empty_like(gates), np.zeros_like(recurrent)
        carried = np.zeros_like(to_states[0])
        for t in range(len(gates) - 1, -1, -1):
            state, both, update, fresh, recalled = trace[t]
            carried = carried + to_states[t]
            z, r = both[:, :, :_STATE], both[:, :, _STATE:]
            to_fresh = carried * update * (1 - fresh**2)
            to_z = carried * (fresh - state) * masks[t] * z * (1 - z)
            to_r = to_fresh * recalled * r * (1 - r)
            to_gates[t] = np.concatenate([to_z, to_r, to_fresh], axis=2)
            back = np.concatenate([to_z, to_r, to_fresh * r], axis=2)
            to_recurrent += state.transpose(0, 2, 1) @ back
            carried = carried * (1 - update) + back @ recurrent.transpose(0, 2, 1)
        slopes["states"] = to_recurrent
        slopes["shift"] = to_gates.sum(axis=(0, 2))[:, None]
        slopes["inputs"] = np.einsum("tdbi,tdbg->dig", fed, to_gates, optimize=True)
        to_words = np.einsum("tdbg,dig->tdbi", to_gates, self.parts["inputs"], optimize=True)
        flat = both_ways.ravel()
        grams = np.empty_like(self.parts["grams"])
        for k in range(_INPUT):
            by_word = np.bincount(flat, to_words[..., k].ravel(), minlength=len(vocabulary))
            grams[:, k] = np.bincount(bucket, by_word[owner] * weight, minlength=_BUCKETS)
        slopes["grams"] = grams
        self._steps += 1
        for name, slope in slopes.items():
            mean, square = self._moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            pace = 0.01 * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
            self.parts[name] -= pace * mean / (np.sqrt(square) + 1e-7)
        self.parts["grams"] *= 0.998  # n-grams that tell nothing fade out


class ToxicityScorer:
    """Scores whole texts with a trained network, remembering what words add to the gates."""

    def __init__(self, network: ToxicityNetwork, remembered: int = 100_000):
        self._network = network
        self._memory = WordMemory(network.gate_inputs, remembered)

    def places(self, words: list[str]) -> np.ndarray:
        """The remembered row of each word; valid until the next call."""
        return self._memory.places(words)

    def window_scores(self, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text number and score of every window."""
        owner, first = windows_of(counts)
        end = np.cumsum(counts)[owner]
        scores = np.empty(len(owner), np.float32)
        steps = np.arange(WINDOW)[:, None]
        for at in range(0, len(owner), 1024):
            part = slice(at, at + 1024)
            where = first[part] + steps
            real = where < end[part]
            rows = self._memory.rows[places[np.minimum(where, len(places) - 1)]]
            half = rows.shape[2] // 2
            gates = np.stack([rows[:, :, :half], rows[::-1, :, half:]], axis=1)
            masks = np.stack([real, real[::-1]], axis=1)[..., None].astype(np.float32)
            scores[part] = _squash(self._network.logits(gates, masks)[0])
        return owner, scores

    def scores(self, texts: list[str]) -> np.ndarray:
        """The highest window score of each text; 0 for a text without words."""
        out = np.zeros(len(texts))
        for start, end in batches_of_texts(texts):
            each = [words_of(text) for text in texts[start:end]]
            places = self.places([w for words in each for w in words])
            owner, scores = self.window_scores(places, np.array([len(words) for words in each]))
            np.maximum.at(out, start + owner, scores)
        return out


def numbered_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all ``texts`` in turn as places in a vocabulary, each text's count, and the vocabulary."""
    number: dict[str, int] = {}
    each = []
    for text in texts:
        words = words_of(text)
        each.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int32, len(words)))
    counts = np.array([len(words) for words in each], dtype=np.int64)
    return np.concatenate([np.zeros(0, np.int32), *each]), counts, np.array(list(number), dtype=object)


def rare_grams(places: np.ndarray, counts: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Which n-grams only one or two texts use. They say nothing about others; their vectors stay at zero."""
    in_texts = np.zeros(len(vocabulary))
    for words in np.split(places, np.cumsum(counts)[:-1]):
        in_texts[np.unique(words)] += 1
    used = np.zeros(_BUCKETS)
    for at in range(0, len(vocabulary), _WORDS_AT_ONCE):
        gram_of, bucket = word_grams(vocabulary[at : at + _WORDS_AT_ONCE].tolist(), _SIZES, _BUCKETS)
        used += np.bincount(bucket, in_texts[at + gram_of], minlength=_BUCKETS)
    return used < 3


def train_network(texts: list[str], toxic: list[int], steps: int = 300, seed: int = 11) -> ToxicityNetwork:
    """Train on texts of which only the whole is labelled.

    First every window takes its text's label. Later, only the windows of toxic texts
    that the network itself finds toxic count as such, and the clean windows it finds
    most toxic are shown more often.
    """
    random = np.random.default_rng(seed)
    network = ToxicityNetwork(seed)
    places, counts, vocabulary = numbered_texts(texts)
    rare = rare_grams(places, counts, vocabulary)
    owner, first = windows_of(counts)
    end = np.cumsum(counts)[owner]
    label = np.asarray(toxic)[owner]
    bad, good = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    hard = good
    if not len(bad) or not len(good):
        return network
    for step in range(steps):
        network.parts["grams"][rare] = 0
        if step and step % max(1, steps // 6) == 0:
            scorer = ToxicityScorer(network, remembered=len(vocabulary))
            known = scorer.places(vocabulary.tolist())[places]
            scores = scorer.window_scores(known, counts)[1]
            best = np.zeros(len(counts), np.float32)
            np.maximum.at(best, owner, scores)
            found = (label == 1) & (scores >= np.minimum(0.98, best[owner]))
            bad = np.flatnonzero(found)
            hard = good[np.argsort(-scores[good], kind="stable")[: max(64, len(good) // 50)]]
        picked = np.concatenate([random.choice(bad, 64), random.choice(good, 64), random.choice(hard, 64)])
        where = first[picked] + np.arange(WINDOW)[:, None]
        real = where < end[picked]
        words = places[np.minimum(where, len(places) - 1)]
        used, within = np.unique(words, return_inverse=True)
        network.learn(vocabulary[used].tolist(), within.reshape(words.shape), real, label[picked])
    network.parts["grams"][rare] = 0
    return network


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int, characters: int) -> pd.DataFrame:
    """Whole texts of at most ``most`` labelled documents, up to a third of them toxic.

    The chosen ids are few, so they travel to the documents, not the other way round. The
    label of a text beyond ``characters`` says little about any part of it; it is not used.
    """
    judged = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    most_of = {0: most - most // 3, 1: most // 3}
    chosen = [judged.where(F.col("toxic") == k).orderBy(order).limit(n) for k, n in most_of.items()]
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, characters))
    found = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    return found.toPandas().drop_duplicates("doc_id").sort_values("doc_id")


def score_toxicity(
    docs: DataFrame,
    training: DataFrame,
    labels: DataFrame,
    sample_size: int = 6_000,
    sample_characters: int = 8_000,
) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row of ``docs``.

    The network learns from at most ``sample_size`` whole texts of up to ``sample_characters``
    of ``training`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks. Every word of every text is scored. A NULL text or one without words
    scores 0, as does every text when nothing toxic or nothing clean is labelled. Other
    columns pass through, but one named ``toxicity`` is replaced.
    """
    sample = labelled_texts(training, labels, sample_size, sample_characters)
    network = None
    if sample["toxic"].nunique() == 2:
        network = train_network(sample["text"].tolist(), sample["toxic"].tolist())
        network._moments = {}

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ToxicityScorer(network) if network else None
        for texts in parts:
            texts = texts.fillna("").tolist()
            yield pd.Series(scorer.scores(texts) if scorer else np.zeros(len(texts)))

    given = [c for c in docs.columns if c != "toxicity"]
    return docs.select(*given, score("text").alias("toxicity"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score the ``documents`` table, keeping a fifth of it out of training."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    labels = read_table(spark, source, "labels").where(~held_out)
    scored = score_toxicity(docs, docs.where(~held_out), labels)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
