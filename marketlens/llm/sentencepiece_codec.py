"""SentencePiece encoding and decoding in one pass over each text.

The best segmentation is found by the Viterbi algorithm while reading on. Only
places within the longest piece's reach can still be continued; as soon as the
best paths to all of them pass through one boundary, what lies before it is
final and its ids are given out.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.common import read, slices, small_batches

MARK = "▁"  # how pieces write a space

#: Parts of a text: letters or other characters, with the spaces before them.
PART = re.compile(r" *[^\W\d_¹²³]+| *(?:(?! )[\W\d_¹²³])+| +")
LONG_PART = 40  # characters; longer parts are not remembered


class Codec:
    """Ids for texts and texts for ids, by a SentencePiece model file.

    A model of merge ranks has no piece probabilities; they are then taken to
    fall with the rank by Zipf's law. Characters without a piece become byte
    pieces, so every text comes back exactly. As usual for these models, a
    space is put before the text and taken off again.
    """

    def __init__(self, path: str, remembered: int = 250_000):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = {i: model.id_to_piece(i).replace(MARK, " ") for i in ids
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        scores = np.array([model.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            share = 1 / (2.7 - scores)
            scores = np.log(share / share.sum())
        self.pieces = {text: (i, score) for (i, text), score in zip(plain.items(), scores.tolist())}
        # The pieces as a tree of characters: (following characters, piece or None).
        self.root: dict = {}
        for text, (i, score) in sorted(self.pieces.items()):
            following = self.root
            for char in text[:-1]:
                following = following.setdefault(char, ({}, None))[0]
            following[text[-1]] = {}, ((i,), score)
        self.longest = max(map(len, self.pieces))
        self.byte_score = min(scores.tolist()) - 5
        self.texts = [b""] * len(ids)
        for i, text in plain.items():
            self.texts[i] = text.encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        # If every piece lies within one part, all paths meet between parts.
        self.apart = all(PART.fullmatch(t) for t in self.pieces)
        self.known = functools.lru_cache(remembered)(self.ids)

    def stream(self, text: str) -> Iterator[int]:
        """Ids of ``text``, each given out once no later character can change it."""
        root, pieces, longest = self.root, self.pieces, self.longest
        # Best score up to each place, the place before it on that path, and the ids between them.
        best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, 0, ())}
        final, size = 0, len(text)
        for i in range(size):
            score, following = best[i][0], root
            for j, char in enumerate(text[i:i + longest], i + 1):
                if char not in following:
                    break
                following, piece = following[char]
                if piece:
                    total = score + piece[1]
                    if j not in best or total > best[j][0]:
                        best[j] = total, i, piece[0]
            if text[i] not in pieces:
                raw = text[i].encode("utf-8", "surrogatepass")
                total = score + self.byte_score * len(raw)
                if i + 1 not in best or total > best[i + 1][0]:
                    best[i + 1] = total, i, tuple(self.bytes[b] for b in raw)
            if (i + 1) % longest == 0 or i + 1 == size:
                # The places that can still be continued, traced back until they meet.
                open_ = {size} if i + 1 == size else {j for j in best if j > i}
                while len(open_) > 1:
                    last = max(open_)
                    open_.remove(last)
                    open_.add(best[last][1])
                at = met = open_.pop()
                path = []
                while at > final:
                    path.append(best[at][2])
                    at = best[at][1]
                for ids in reversed(path):
                    yield from ids
                if met > final:
                    best = {j: step for j, step in best.items() if j >= met}
                    final = met

    def ids(self, text: str) -> bytes:
        return array("i", self.stream(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers; none for an empty text."""
        if not text:
            return b""
        text = " " + text
        if not self.apart:
            return self.ids(text)
        known, ids = self.known, self.ids
        return b"".join([known(part) if len(part) < LONG_PART else ids(part) for part in PART.findall(text)])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


@functools.cache
def codec(path: str) -> Codec:
    """One codec for all tasks of a worker process, which so share known words."""
    return Codec(path)


def encode_documents(documents: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``exact``: whether the ids decode to the same text.

    A NULL text counts as empty and has no ids. ``model`` must be readable on
    every worker.
    """
    kind = documents.schema[doc_id].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                ids = [np.frombuffer(own.encode(t or ""), "<i4") for t in texts[a:b]]
                ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b], pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                    pa.array([own.decode(i) == (t or "") for i, t in zip(ids, texts[a:b])], pa.bool_())],
                    ["doc_id", "ids", "exact"])

    small_batches(documents.sparkSession)
    return documents.select(doc_id, text).mapInArrow(encoded, f"doc_id {kind}, ids array<int>, exact boolean")


def document_pieces(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read(spark, tables, "documents"), model)
