"""Language identification with character language models.

One interpolated Kneser-Ney model of letter 5-grams per language. An n-gram is
one 64-bit number (12 bits a character), and each order is a sorted array of
these numbers beside a matrix with a column per language, so that one binary
search serves all languages. A text gets the language with the lowest
cross-entropy per character; texts far above what that language's own
documents reach are rejected.
"""

from __future__ import annotations

import dataclasses
import functools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read, shared, slices, small_batches

ORDER = 5
BITS = 12
UNDETERMINED = "und"
RESULT = "lang_pred string, score double, bits double, letters long, rejected boolean"


@functools.cache
def _symbols() -> np.ndarray:
    """Per code point: 0 if it is no letter, else a symbol of BITS bits that is
    unique below U+0FFD."""
    points = np.arange(sys.maxunicode + 1)
    letter = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(letter, points % ((1 << BITS) - 3) + 1, 0).astype(np.uint16)


def ngrams(text: str | None) -> np.ndarray:
    """The 5-gram that ends at each letter, and at the first other character
    after a letter; runs of other characters count as one space."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbols()[points]
    keep = symbols > 0
    if not keep.any():
        return np.empty(0, np.uint64)
    keep[1:] |= keep[:-1].copy()
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint64), symbols[keep].astype(np.uint64)])
    n = len(padded) - ORDER + 1
    grams = np.zeros(n, np.uint64)
    for i in range(ORDER):
        grams = (grams << np.uint64(BITS)) | padded[i:i + n]
    return grams


def _at(sorted_codes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each code, and whether it is there."""
    found = np.minimum(np.searchsorted(sorted_codes, codes), len(sorted_codes) - 1)
    return found, sorted_codes[found] == codes


@dataclasses.dataclass
class LanguageModels:
    """``levels``: per order from 1 up the sorted n-grams with their discounted
    probability, and the sorted contexts with the weight of the next lower
    order, each with a column per language. ``limits``: per language the mean
    cross-entropy of its documents and their spread per root of length."""
    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    limits: np.ndarray
    slack_bits: float = 1.0

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Bits that the last character of each n-gram costs in each language."""
        p = np.full((len(grams), len(self.languages)), 1.0 / max(2, len(self.levels[0][0]) + 1))
        for order, (codes, probability, contexts, weight) in enumerate(self.levels, 1):
            own = grams & np.uint64((1 << (BITS * order)) - 1)
            at, there = _at(contexts, own >> np.uint64(BITS))
            p *= np.where(there[:, None], weight[at], 1.0)
            at, there = _at(codes, own)
            p += np.where(there[:, None], probability[at], 0.0)
        return -np.log2(p)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean bits per character in each language (NaN for texts without a
        letter), and the number of characters scored."""
        grams = [ngrams(t) for t in texts]
        lengths = np.array([len(g) for g in grams])
        bits = np.full((len(texts), len(self.languages)), np.nan)
        full = np.flatnonzero(lengths)
        if len(full):
            # Each distinct n-gram of the batch is looked up once.
            codes, distinct = pd.factorize(np.concatenate(grams))
            costs = self.costs(distinct)
            starts = np.concatenate([[0], np.cumsum(lengths[full])[:-1]])
            for k in range(len(self.languages)):
                bits[full, k] = np.add.reduceat(costs[:, k][codes], starts) / lengths[full]
        return bits, lengths

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        bits, n = self.entropies(texts)
        known = n > 0
        best = np.where(known, np.argmin(np.where(np.isnan(bits), np.inf, bits), axis=1), 0)
        lowest = bits[np.arange(len(n)), best]
        # Share of the best language if up to 20 characters were seen.
        odds = np.exp2(-(bits - lowest[:, None]) * np.minimum(n, 20)[:, None]).sum(axis=1)
        mean, spread = self.limits[best].T
        limit = mean + self.slack_bits + 6 * spread / np.sqrt(np.maximum(n, 1))
        return pd.DataFrame({
            "lang_pred": np.where(known, np.array(self.languages, object)[best], UNDETERMINED),
            "score": np.where(known, 1 / np.where(known, odds, 1.0), 0.0),
            "bits": pd.Series(lowest).astype(object).where(known, None).astype("Float64"),
            "letters": n.astype("int64"),
            "rejected": ~known | (np.where(known, lowest, 0) > limit)})


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> list:
    """Levels for :class:`LanguageModels` from sorted 5-grams and their counts
    per language. Orders below the highest count in how many different longer
    n-grams they occur."""
    levels = []
    for order in range(ORDER, 0, -1):
        once, twice = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts, first, of = np.unique(codes >> np.uint64(BITS), return_index=True,
                                        return_inverse=True)
        total = np.add.reduceat(counts, first)
        kinds = np.add.reduceat((counts > 0).astype(float), first)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        probability = np.maximum(counts - discount, 0) / np.maximum(total, 1)[of]
        levels.insert(0, (codes, probability.astype(np.float32), contexts,
                          weight.astype(np.float32)))
        shorter = codes & np.uint64((1 << (BITS * (order - 1))) - 1)
        by = np.argsort(shorter, kind="stable")
        codes, first = np.unique(shorter[by], return_index=True)
        counts = np.add.reduceat((counts > 0).astype(float)[by], first)
    return levels


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, languages = (batch.column(i).to_pylist() for i in range(2))
        for a, b in slices(texts):
            grams = [ngrams(t) for t in texts[a:b]]
            codes, names = pd.factorize(np.array(languages[a:b], object))
            frame = pd.DataFrame({"language": np.repeat(codes, [len(g) for g in grams]),
                                  "gram": np.concatenate(grams).view(np.int64)})
            counts = frame.groupby(["language", "gram"], sort=False).size().reset_index(name="n")
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(names[counts["language"]], pa.string()),
                "gram": counts["gram"].to_numpy(), "n": counts["n"].to_numpy()})


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
        sample_chars: int = 4_000_000) -> LanguageModels | None:
    """Models of the languages in ``labelled``; None if it has no labelled letter.

    The models are fitted on documents with about ``sample_chars`` characters
    per language, chosen by the hash of ``key``; this bounds their size. A
    quarter of these calibrates the rejection and is not counted. The first
    document by that hash always counts, so that no language is left out.
    """
    small_batches(labelled.sparkSession)
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"),
                           F.col(language).alias("lang")).where("text is not null and lang is not null")
    draw = F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sizes = [r for r in rows.groupBy("lang").agg(
        F.sum(F.length("text")).alias("n"),
        F.min(F.when(F.col("text").rlike(r"\p{L}"), draw)).alias("first")).collect() if r["first"] is not None]
    if not sizes:
        return None
    rates = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, sample_chars / r["n"]))])
    first = draw <= F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], r["first"])])[F.col("lang")]
    sample = rows.where((draw < rates[F.col("lang")]) | first)
    calibrates = (F.pmod(F.xxhash64("key", F.lit(11)), F.lit(4)) == 0) & ~first
    grams = (sample.where(~calibrates).select("text", "lang")
             .mapInArrow(_counted, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    if grams.empty:
        return None
    languages = sorted(grams["lang"].unique())
    codes, of = np.unique(grams["gram"].to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(codes), len(languages)))
    counts[of, np.searchsorted(languages, grams["lang"].to_numpy(str))] = grams["n"]
    models = LanguageModels(languages, kneser_ney(codes, counts), np.zeros((len(languages), 2)))
    bits, n = F.col("r.bits"), F.col("r.letters")
    # A filter on the result would make Spark score each text twice, so texts
    # without a letter, which have no bits, are left out by the sums.
    moments = (sample.where(calibrates).select(identify(models, F.col("text")).alias("r"))
               .groupBy("r.lang_pred")
               .agg(F.sum(n), F.sum(n * bits), F.sum(n * bits * bits), F.count(bits)).collect())
    moments = [m for m in moments if m[0] in languages and m[1]]
    for name, total, once, squared, documents in moments:
        mean = once / total
        models.limits[languages.index(name)] = mean, np.sqrt(
            max(0.0, squared - mean * once) / documents)
    # Languages without calibration rows take the widest limits of the others.
    widest = models.limits.max(axis=0) if moments else np.array([np.inf, 0.0])
    models.limits[models.limits[:, 0] == 0] = widest
    return models


def identify(models: LanguageModels, text: Column) -> Column:
    """A struct of :data:`RESULT` for each text, whatever its length.

    A text that is NULL or has no letter gets ``und`` with score 0 and is
    rejected. Ties go to the language first in code point order.
    """
    held = shared(models)

    @F.pandas_udf(RESULT)
    def languages(texts: pd.Series) -> pd.DataFrame:
        known = [t if isinstance(t, str) else None for t in texts]
        parts = [held.value.predict(known[a:b]) for a, b in slices(known)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
            {c.split()[0]: [] for c in RESULT.split(", ")})

    return languages(text)


def learnable(doc_id: str = "doc_id") -> Column:
    """Documents to learn from: three in four, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 != 2, F.lit(True))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = read(spark, tables, "documents")
    models = fit(documents.where(learnable()))
    if models is None:
        return documents.select("doc_id", (~learnable()).alias("held_out"),
                                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                                F.lit(True).alias("rejected"))
    return (documents.select("doc_id", (~learnable()).alias("held_out"),
                             identify(models, F.col("text")).alias("r"))
            .select("doc_id", "held_out", "r.lang_pred", "r.score", "r.rejected"))
