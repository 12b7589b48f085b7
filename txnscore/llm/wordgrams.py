"""Hashed character n-grams of words, and a bounded memory of what was computed for a word."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np

_SPREAD = np.uint32(2654435761)


def word_grams(words: list[str], sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of each word as ``(word number, bucket)`` pairs.

    Features are the word itself and its character n-grams of the given sizes, where a
    space at either end marks the word's start and end. Words must not hold spaces.
    """
    whole = np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint32, len(words))
    owners = [np.arange(len(words))]
    found = [(whole % np.uint32(buckets)).astype(np.int64)]
    line = (" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(line, dtype=np.uint32)
    space = codes == 32
    word = np.cumsum(space) - 1
    for size in sizes:
        if len(codes) < size:
            continue
        last = len(codes) - size + 1
        hashed = np.full(last, size, dtype=np.uint32)
        inside = np.ones(last, dtype=bool)
        for at in range(size):
            hashed = (hashed ^ codes[at : at + last]) * _SPREAD
            hashed ^= hashed >> np.uint32(15)
            if 0 < at < size - 1:
                inside &= ~space[at : at + last]
        owners.append(word[:last][inside])
        found.append((hashed[inside] % np.uint32(buckets)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(found)


class WordMemory:
    """Rows of numbers computed once per distinct word, for as many words as ``most`` at a time."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], most: int):
        self._compute, self._most = compute, most
        self._place: dict[str, int] = {}
        self.rows: np.ndarray | None = None

    def places(self, words: list[str]) -> np.ndarray:
        """The row of ``self.rows`` that belongs to each word."""
        new = list(set(words).difference(self._place))
        if self.rows is not None and len(self._place) + len(new) > self._most:
            self._place, self.rows = {}, None
            new = list(set(words))
        if new:
            start = len(self._place)
            self._place.update(zip(new, range(start, start + len(new))))
            rows = self._compute(new)
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
        return np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))


def batches_of_texts(texts: list[str], characters: int = 2_000_000) -> list[tuple[int, int]]:
    """Ranges of ``texts`` with about so many characters each, so that memory stays bounded."""
    ranges, start, held = [], 0, 0
    for at, text in enumerate(texts):
        held += len(text)
        if held >= characters:
            ranges.append((start, at + 1))
            start, held = at + 1, 0
    return ranges + ([(start, len(texts))] if start < len(texts) else [])
