"""Token ids in compact files.

Documents are written in ascending id order as rows of blocks. A block ranks
its token ids by frequency, the most common first, and stores each rank in one
to four bytes. How many is told by two bits, kept apart in control bytes with
four ranks each, so that a block is decoded by looking its control bytes up in
one table.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import read, slices, small_batches
from marketlens.session import work_path

BLOCKS = ("part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "ranked binary, control binary, data binary")

#: Per control byte: which of its 4 x 4 value bytes are stored.
STORED = np.arange(4) <= ((np.arange(256)[:, None] >> (2 * np.arange(4))) & 3)[..., None]


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    more = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = more
    control = (codes.reshape(-1, 4) << (2 * np.arange(4, dtype=np.uint8))).sum(axis=1, dtype=np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    stored = STORED[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:n]
    values = np.zeros((n, 4), np.uint8)
    values[stored] = np.frombuffer(data, np.uint8)
    return values.view("<u4").ravel()


#: How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class Encoder(dict):
    """Token ids of texts with a byte-level vocabulary of the tokenizers library.

    Such a vocabulary never joins what stands before a single space with what
    stands after it, so texts are encoded word by word. This dictionary holds
    the ids of words (with a space before them) met so far, up to
    ``remembered``. Names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, remembered: int = 800_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        self.irregular = re.compile(r" (?!\S)")
        # Bytes are written as themselves or, in order, as the further letters of the alphabet.
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        others = iter(c for c in alphabet if ord(c) > 255)
        self.letters = {b: chr(b) if chr(b) in alphabet else next(others) for b in range(256)}

        self.other = functools.lru_cache(50_000)(self.merged)  # numbers, punctuation, line starts

    def merged(self, piece: str) -> bytes:
        """Ids of one piece of the split."""
        letters = piece.encode().decode("latin-1").translate(self.letters)
        ids = [token.id for token in self.tokenizer.model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            found = self.merged(" " + word)
        else:
            found = b"".join([self[p[1:]] if p[0] == " " and p[1:].isalpha() else self.other(p)
                              for p in SPLIT.findall(" " + word)])
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        first, *rest = [text] if self.irregular.search(text) else text.split(" ")
        if len(self) > self.remembered:
            self.clear()
        ids = self.tokenizer.encode(first, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids) + b"".join(map(self.__getitem__, rest))


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker process, which so share known words."""
    return Encoder(path)


def write_tokens(documents: DataFrame, path: str, vocabulary: str, end_id: int,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, add ``end_id`` and write the files to ``path``.

    A NULL text counts as empty. Rows without an id come first; rows with the
    same id follow each other. ``vocabulary`` must be readable on every worker.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, start = encoder(vocabulary).encode, 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                encoded = [encode(t or "") + end for t in texts[a:b]]
                ids = np.frombuffer(b"".join(encoded), "<u4")
                counts = np.bincount(ids)
                ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
                rank = np.empty(len(counts), np.uint32)
                rank[ranked] = np.arange(len(ranked))
                control, data = pack(rank[ids])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "start": [start],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.array([batch.column(0)[a:b].to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([[len(e) // 4 for e in encoded]], pa.list_(pa.int64())),
                    "ranked": [ranked.tobytes()], "control": [control], "data": [data]})
                start += len(ids)

    small_batches(documents.sparkSession)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian
    unsigned 32-bit integers) from files of :func:`write_tokens`."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = np.frombuffer(block["ranked"], "<u4")[
                    unpack(block["control"], block["data"], block["n_ids"])]
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(block["doc_ids"], pa.int64()), "start": starts + block["start"],
                    "ids": pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary())})

    files = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per written partition
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (files.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))
            .select(*[c.split()[0] for c in BLOCKS.split(", ")])
            .mapInArrow(decoded, "doc_id long, start long, ids binary"))


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids in the token files."""
    path = work_path(spark, "llm", "tokens", unique=True)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read(spark, tables, "documents"), path, vocabulary, end_id=2)
    return read_tokens(spark, path).select(
        "doc_id", "start", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
