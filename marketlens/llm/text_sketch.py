"""Fingerprints of documents for estimating how much of one is in another.

A fingerprint keeps the hashes of a text's word shingles that fall below a fixed
share of all values. Whether a hash is kept does not depend on the text's
length, so fingerprints of a sentence and of a book can be compared, and the
fingerprint of several texts together is the union of theirs.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import small_batches

SHINGLE_WORDS = 5
KEPT_SHARE = 8  # one hash in eight


class Words(dict):
    """Hashes of the words met so far, up to ``remembered``."""

    def __init__(self, remembered: int = 500_000):
        super().__init__()
        self.remembered = remembered

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found

    def shingles(self, text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
        """One hash per run of ``size`` words (all words, if there are fewer)."""
        words = (text or b"").lower().split()
        if len(self) > self.remembered:
            self.clear()
        own = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(size, len(own))
        runs = np.full(len(own) - size + 1 if size else 0, size, np.uint64)
        for i in range(size):
            runs = (runs ^ own[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
            runs ^= runs >> np.uint64(32)
        return runs


WORDS = Words()  # shared by all tasks of a worker process


def kept(hashes: np.ndarray, share: int = KEPT_SHARE) -> np.ndarray:
    """The distinct hashes below the fixed limit, ascending; if there are none, the
    smallest one, so that only texts without words have an empty fingerprint."""
    low = np.unique(hashes[hashes < np.uint64((1 << 64) // share)])
    return low if len(low) or not len(hashes) else hashes.min(keepdims=True)


def sketch(text: bytes | None, share: int = KEPT_SHARE) -> bytes:
    """The fingerprint of a UTF-8 text: ascending big-endian 64-bit hashes."""
    return kept(WORDS.shingles(text), share).astype(">u8").tobytes()


def union(sketches: Iterable[bytes | None], share: int = KEPT_SHARE) -> bytes:
    """The fingerprint of several texts taken together, from theirs alone."""
    return kept(np.frombuffer(b"".join(s or b"" for s in sketches), ">u8").astype(np.uint64), share
                ).astype(">u8").tobytes()


def overlap(a: bytes | None, b: bytes | None) -> float:
    """Share of the smaller fingerprint that is also in the other one: an estimate
    of how much of the shorter text the longer one contains. Two empty
    fingerprints are alike (1), an empty and another one are not (0)."""
    if not a or not b:
        return float(not a and not b)
    if a == b:
        return 1.0
    left, right = np.frombuffer(a, ">u8"), np.frombuffer(b, ">u8")
    return len(np.intersect1d(left, right, assume_unique=True)) / min(len(left), len(right))


def sketches(text: Column, share: int = KEPT_SHARE) -> Column:
    """The fingerprint of each whole text as binary; NULL counts as an empty text."""
    small_batches(SparkSession.active())

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([sketch(t, share) for t in texts], dtype=object)

    return of(text.cast("binary"))


def containment(a: Column, b: Column) -> Column:
    """:func:`overlap` of two columns of fingerprints."""

    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([overlap(x, y) for x, y in zip(left, right)], dtype=float)

    return of(a, b)
