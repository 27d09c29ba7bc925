"""Drawing the documents of a corpus that resemble a target collection.

Runs of one to three words are counted in 10,000 hashed buckets, once over the
corpus and once over the target. A document's weight is the sum, over its runs,
of how much more common their buckets are in the target. Gumbel noise on the
weights makes taking the highest scores a draw without replacement in which a
document's chance follows its weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read, shared, small_batches, stored
from marketlens.llm.radix_sort import sorted_positions

BUCKETS = 10_000

#: Lower-cases A-Z, keeps digits, a-z and all bytes of other characters, and blanks the rest.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                for b in range(256))


def through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Apply a linear map of 32-bit values, given per byte and place of the byte."""
    return (table[..., 0, :].reshape(-1)[crc & 255] ^ table[..., 1, :].reshape(-1)[(crc >> 8) & 255]
            ^ table[..., 2, :].reshape(-1)[(crc >> 16) & 255] ^ table[..., 3, :].reshape(-1)[crc >> 24])


def appended_zeros() -> tuple[np.ndarray, np.ndarray]:
    """What zero bytes after a text do to its CRC-32: maps for 0 to 63 bytes, and
    for 64, 128, 256, ... bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(0xEDB88320), one >> 1)
    step = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    few = []
    for _ in range(65):
        few.append(step)
        step = one[step & 255] ^ (step >> 8)
    many = [few.pop()]
    while len(many) < 26:
        many.append(through(many[-1], many[-1]))
    return np.stack(few), np.stack(many)


FEW, MANY = appended_zeros()
SPACE = np.uint32(zlib.crc32(b" "))


def joined(first: np.ndarray, crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts of which ``first`` is the CRC, followed by a space and a
    word with the given CRC and length."""
    first = through(FEW[1], first) ^ SPACE
    offset = (length & 63) * 1024
    flat = FEW.reshape(-1)
    first = (flat[offset + (first & 255)] ^ flat[offset + 256 + ((first >> 8) & 255)]
             ^ flat[offset + 512 + ((first >> 16) & 255)] ^ flat[offset + 768 + (first >> 24)])
    more = length >> 6
    for table in MANY:
        if not more.any():
            break
        odd = (more & 1).astype(bool)
        first[odd] = through(table, first[odd])
        more = more >> 1
    return first ^ crc


class Features(dict):
    """Buckets of a text's word runs. Remembers CRC-32 and length of the words
    met so far, up to ``remembered``."""

    def __init__(self, remembered: int = 500_000):
        super().__init__()
        self.remembered = remembered

    def __missing__(self, word: bytes) -> int:
        found = self[word] = zlib.crc32(word) | len(word) << 32
        return found

    def of(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """Number of words, and the bucket of every run of one to three words."""
        words = (text or b"").translate(LETTERS).split()
        if len(self) > self.remembered:
            self.clear()
        known = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        crc, length = (known & 0xFFFFFFFF).astype(np.uint32), known >> 32
        pairs = joined(crc[:-1], crc[1:], length[1:])
        triples = joined(pairs[:-1], crc[2:], length[2:])
        return len(words), np.concatenate([crc, pairs, triples]) % np.uint32(BUCKETS)


FEATURES = Features()  # shared by all tasks of a worker process


def features_of(text: bytes | None) -> tuple[int, np.ndarray]:
    """:meth:`Features.of` with the worker's own memory of words."""
    return FEATURES.of(text)


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(features_of(value.as_py())[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total})

    small_batches(texts.sparkSession)
    counts = np.zeros(BUCKETS)
    for row in (texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1,000 times the log of its share in the target against that in
    the corpus, each count plus one, rounded down."""
    s, t = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + BUCKETS) / ((a + 1) * (t + BUCKETS))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn: those with the highest scores, ties to the smaller id. Their
    ranks count from 1; all others have a NULL rank. A NULL or wordless text
    has weight 0 and is never drawn while ``min_words`` is positive. Repeated
    rows are documents of their own; rows without an id lose ties. The same
    rows and ``seed`` give the same draw.
    """
    gain = shared(gains(bucket_counts(documents, text), bucket_counts(target, target_text)))

    @F.pandas_udf("words long, features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = [(n, len(buckets), int(gain.value[buckets].sum())) for n, buckets in map(features_of, texts)]
        return pd.DataFrame(found, columns=["words", "features", "weight"])

    noise = (F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256), 1, 8),
                    16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(
        documents.select(F.col(doc_id).cast("long").alias("doc_id"), weigh(F.col(text).cast("binary")).alias("of"))
        .select("doc_id", F.col("of.words").alias("words"), F.col("of.features").alias("n_features"),
                F.col("of.weight").alias("weight"),
                (F.col("of.weight") + F.floor(-1000 * F.ln(-F.ln(noise)))).cast("long").alias("score")),
        "importance-scores")
    eligible = F.col("words") >= min_words
    candidates = scored.where(eligible).withColumn("falling", -F.col("score"))
    drawn = candidates.count() * percent // 100
    ranked = (sorted_positions(candidates, ["falling", "doc_id"])
              .withColumn("rank", F.when(F.col("position") < drawn, F.col("position") + 1)))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).union(
        scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")).select(*columns))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Draw the twentieth of all documents that most resembles the benchmark texts."""
    return resample(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
