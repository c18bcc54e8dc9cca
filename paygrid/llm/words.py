"""Hashed word shingles of many texts at once, and a bounded per-process word cache."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers of a multiplicative hash and the splitmix64 finaliser.
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
CHUNK_BYTES = 1_000_000
TEXTS_AT_ONCE = 500


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def chunks(texts: list[str], most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about ``most`` characters (one text at least)."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield start, i
            start, held = i, 0
        held += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``TEXTS_AT_ONCE`` at most in a batch: a worker holds several copies of a batch's texts."""
    for batch in batches:
        for start in range(0, max(len(batch), 1), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(n, BASE), np.full(n, inverse)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


_power_cache: list[tuple[np.ndarray, np.ndarray]] = []


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and per text the index of its first word (one more at the end).

    Words are runs of characters other than ASCII blanks, with A-Z lower-cased.
    """
    parts = [text.encode("utf-8", "surrogatepass").lower() for text in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    if not _power_cache or len(_power_cache[0][0]) < len(data):
        _power_cache[:] = [_powers(max(len(data), CHUNK_BYTES))]
    up, down = _power_cache[0]
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    before, last = edges[0::2], edges[1::2]
    total = np.cumsum((data + np.uint64(1)) * up[:len(data)])
    hashed = mix((total[last] - total[before]) * down[before])
    firsts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return hashed, np.searchsorted(before, firsts)


def shingle_sets(texts: list[str], width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    for start, end in chunks(texts):
        words, firsts = word_hashes(texts[start:end])
        n = len(words)
        rolled = np.zeros(n, np.uint64)
        for k in range(min(width, n)):
            rolled[:n - k] = mix(rolled[:n - k] * BASE + words[k:])
            if k < width - 1:
                rolled[n - k - 1:] = 0
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= width:
                yield np.unique(rolled[a:b - width + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for word in words[a:b]:
                    whole = mix(np.array([whole]) * MIX_1 + word)[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


class Growing:
    """A numpy array that grows by doubling."""

    def __init__(self, dtype: type):
        self.data, self.size = np.zeros(1024, dtype), 0

    def extend(self, values: np.ndarray) -> None:
        need = self.size + len(values)
        if need > len(self.data):
            larger = np.zeros(max(need, 2 * len(self.data)), self.data.dtype)
            larger[:self.size] = self.data[:self.size]
            self.data = larger
        self.data[self.size:need] = values
        self.size = need


class WordTable:
    """Number of each distinct word, in order of arrival, kept for the life of a worker.

    ``fill`` is called with the words not seen before and stores what belongs
    to them in the same order. Memory is bounded: beyond ``most`` words only
    those that came again in later texts stay, half of ``most`` at the highest,
    as most words of a corpus come once. ``keep`` is called with their numbers,
    rising, and drops what was stored for the others; from then on they are
    numbered anew. A worker serves many jobs, so only the table used last keeps
    its words.
    """

    last_used: WordTable | None = None

    def __init__(self, fill: Callable[[list[str]], None], keep: Callable[[np.ndarray], None],
                 most: int = 1_200_000):
        self.fill, self.keep, self.most = fill, keep, most
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.again = Growing(np.bool_)

    @classmethod
    def release(cls) -> None:
        """Forget the words of the table used last."""
        if cls.last_used is not None:
            cls.last_used._forget()
            cls.last_used.keep(np.zeros(0, np.int64))
            cls.last_used = None

    def _thin_out(self) -> None:
        stay = np.flatnonzero(self.again.data[:self.again.size])[:self.most // 2]
        kept = np.zeros(len(self.index), np.bool_)
        kept[stay] = True
        words = list(compress(self.index, kept.tolist()))
        self._forget()
        self.index.update(zip(words, range(len(words))))
        self.again.extend(np.zeros(len(words), np.bool_))
        self.keep(stay)

    def lookup(self, words: list[str]) -> np.ndarray:
        if WordTable.last_used is not self:
            WordTable.release()
            WordTable.last_used = self
        if len(self.index) > self.most:
            self._thin_out()
        index = self.index
        found = np.fromiter(map(index.get, words, repeat(-1)), np.int64, len(words))
        self.again.data[found[found >= 0]] = True
        missing = np.flatnonzero(found < 0).tolist()
        if missing:
            new = list(dict.fromkeys([words[i] for i in missing]))
            self.fill(new)
            index.update(zip(new, range(len(index), len(index) + len(new))))
            self.again.extend(np.zeros(len(new), np.bool_))
            found[missing] = [index[words[i]] for i in missing]
        return found
