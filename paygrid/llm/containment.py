"""Threshold-scaled text fingerprints.

A fingerprint keeps every character-shingle hash below a fixed fraction of the
hash range, so its size follows the text's. Fingerprints of parts merge by
union, and two texts of very different lengths can be compared by how much of
the shorter one the longer one contains. The lowest hash is always kept, so
short texts have a fingerprint too.

As a string, a fingerprint is the sorted hashes, eight hexadecimal digits
each. An empty text has an empty fingerprint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from .words import BASE, chunks, mix

SHINGLE_CHARS = 12
KEPT_BITS = 4  # one hash in 2 ** 4 is kept


def _rolling(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` values."""
    n = len(codes) - width + 1
    hashed = np.zeros(max(0, n), np.uint64)
    done, block, size = 0, codes + np.uint64(1), 1
    # Runs of doubling length are combined into one of the wanted width.
    while n > 0:
        if width & size:
            hashed = (hashed ^ (hashed >> np.uint64(31))) * BASE + block[done:done + n]
            done += size
        if done == width:
            break
        block = (block[:-size] ^ (block[:-size] >> np.uint64(29))) * BASE + block[size:]
        size *= 2
    return mix(hashed)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct 32-bit hashes kept of each text's character shingles.

    A text shorter than a shingle is one shingle.
    """
    out = []
    for start, end in chunks(texts):
        some = texts[start:end]
        codes = np.frombuffer("".join(some).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        hashed = _rolling(codes, SHINGLE_CHARS)
        kept = np.flatnonzero(hashed < np.uint64(1 << (64 - KEPT_BITS)))
        at = 0
        for text in some:
            last = at + len(text) - SHINGLE_CHARS + 1
            if last > at:
                low, high = np.searchsorted(kept, (at, last))
                own = hashed[kept[low:high]] if high > low else hashed[at:last].min(keepdims=True)
            else:
                own = _rolling(codes[at:at + len(text)], len(text)) if text else hashed[:0]
            out.append(np.unique((own >> np.uint64(32 - KEPT_BITS)).astype(np.uint32)))
            at += len(text)
    return out


def to_text(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4")


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of both texts together."""
    return np.union1d(a, b)


def likeness_of(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of shingles that two texts have in common; two empty texts are alike."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    united = len(a) + len(b) - both
    return both / united if united else 1.0


def contained_in(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; of an empty text, all."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint of a text column; null counts as empty."""
    return pd.Series([to_text(f) for f in fingerprints(text.fillna("").tolist())], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns, from 0 to 1."""
    return pd.Series([likeness_of(from_text(x), from_text(y)) for x, y in zip(a, b)], dtype=float)
