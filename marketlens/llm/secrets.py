"""Finding credentials in text, with a random forest against false alarms.

Candidates are long runs of key-like characters, and whatever is assigned to a
credential's name. The forest judges each by its length, how its characters
follow each other, how much of it ordinary words cover, the document's path and
the words around it. It is trained by Spark on labelled findings; its trees are
then evaluated where the text is, so that texts are never shuffled.
"""

from __future__ import annotations

import dataclasses
import functools
import math
import operator
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read, shared, stored
from marketlens.session import work_path

CANDIDATE = re.compile(r"[A-Za-z0-9_+/\-]{12,}={0,2}")
BEFORE = 48  # characters of context on either side
CREDENTIAL = re.compile(r"pass(word|wd|phrase)?|pwd|secret|token|api|key|auth|credential|bearer|private", re.I)
HARMLESS = re.compile(r"commit|sha\d*|md5|checksum|hash|uuid|guid|version|order|invoice|phone|isbn|card|example|sample", re.I)
ASSIGNED = re.compile(r"""[=:]\s*["'`]?$""")
TO_CREDENTIAL = re.compile(
    r"""(pass(word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|auth)\w*["']?\s*[=:]\s*["'`]?$""", re.I)
#: A credential's name right before its value is assigned. Names such as
#: token_count or secretary hold no credential.
NAME = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private)[_-]?key|auth)(?:[_-]?key)?(?![a-z])"""
    r"""(?!\w*(?:count|length|limit|size|type|name|url|path|file|expir))\w*["']?\s*$""", re.I)
#: The whole value: in quotes, or up to white space or the next assignment.
VALUE = re.compile(r"""\s*(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`|((?:(?![;&,]\w+=)[^\s])+))""")
CLOSING = ".,;:)]}>\"'`"  # after a value without quotes these belong to the text
#: Values that only say where the credential comes from, or stand for one.
REFERENCE = re.compile(r"""\$\{.*|\$\(.*|\$[A-Z_]+|<.*|\{\{.*|[*.xX]+|[A-Za-z_][\w.]*[(\[].*""")
#: Runs written as words are: one case but for first letters, no digits.
WORDED = re.compile(r"[/_\-]*([A-Z]?[a-z]+|[A-Z]+)([/_\-]+([A-Z]?[a-z]+|[A-Z]+))*[/_\-]*|[/_+=\-]+")
#: First characters of keys that well-known services issue.
ISSUED = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "xoxb-", "xoxp-",
          "sk_live_", "rk_live_", "eyJ")
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
TRIAL_PATH = re.compile(r"test|example|sample|fixture|docs?\b|mock", re.I)
SETTINGS_PATH = re.compile(r"config|settings|\.env|deploy|prod|secret|credential", re.I)
PLACEHOLDER = "[secret]"


@dataclasses.dataclass
class WordStatistics:
    """Common words of the corpus, and how often one letter follows another in them."""
    words: frozenset[str]
    follow: np.ndarray  # 27 x 27 log probabilities; index 0 is everything but a-z

    @classmethod
    def of(cls, counts: dict[str, int]) -> WordStatistics:
        pairs = np.ones((27, 27))
        for word, n in counts.items():
            codes = letters(word)
            np.add.at(pairs, (codes[:-1], codes[1:]), n)
        return cls(frozenset(counts), np.log(pairs / pairs.sum(axis=1, keepdims=True)))

    @functools.cached_property
    def follow_rows(self) -> list[list[float]]:
        return self.follow.tolist()

    def coverage(self, value: str) -> float:
        """Share of the characters that lie in a common word of four letters or more."""
        low, at, covered = value.lower(), 0, 0
        if low in self.words:
            return 1.0
        while at < len(low):
            size = next((k for k in range(12, 3, -1) if low[at:at + k] in self.words and at + k <= len(low)), 0)
            covered += size
            at += size or 1
        return covered / len(low)


#: From the byte of a lower-case letter to its number from 1 to 26, else 0.
CODES = bytes(b - 96 if 96 < b < 123 else 0 for b in range(256))


def letters(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("ascii", "replace").translate(CODES), np.uint8)


def candidates(text: str, words: frozenset[str]) -> Iterator[tuple[int, int, int | None]]:
    """Start and end of each candidate, and a label where the context settles it:
    1 for values assigned to a credential's name or with an issuer's prefix, 0
    for plain numbers, UUIDs, runs written as words, and assigned values that are
    one of the common ``words`` or refer to a value elsewhere.

    A key-like run may lie inside an assigned value; both are candidates then."""
    assigned = set()
    last = 0
    for sign in re.finditer("[=:]", text):
        at = sign.start()
        match = at >= last and NAME.search(text, max(0, at - BEFORE), at) and VALUE.match(text, at + 1)
        if not match:
            continue
        start, last = match.span(match.lastindex)
        end = last
        if match.lastindex == 4:
            end = start + len(text[start:end].rstrip(CLOSING))
        if end > start:
            value = text[start:end]
            assigned.add((start, end))
            yield start, end, int(value.lower() not in words and not REFERENCE.fullmatch(value)
                                  and not UUID.fullmatch(value))
    for match in CANDIDATE.finditer(text):
        if match.span() in assigned:
            continue
        value, start = match.group(), match.start()
        label = None
        if value.startswith(ISSUED):
            label = 1
        elif value.isdigit() or UUID.fullmatch(value):
            label = 0
        elif TO_CREDENTIAL.search(text[max(0, start - BEFORE):start]):
            label = None if WORDED.fullmatch(value) else 1
        elif WORDED.fullmatch(value):
            label = 0
        yield start, match.end(), label


def features(text: str, path: str, start: int, end: int, statistics: WordStatistics) -> list[float]:
    """What the forest knows of the candidate from ``start`` to ``end``."""
    value, before, after = text[start:end], text[max(0, start - BEFORE):start], text[end:end + BEFORE]
    near = " ".join(before.split()[-3:]), " ".join(after.split()[:3])
    # Plain Python, as arrays cost more than they save on so few characters.
    kind = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value]
    size, follow = len(value), statistics.follow_rows
    codes = value.lower().encode("ascii", "replace").translate(CODES)
    pairs = max(1, size - 1)
    return [float(size), *(kind.count(k) / size for k in range(4)),
            sum(map(operator.ne, kind, kind[1:])) / pairs,
            sum([follow[a][b] for a, b in zip(codes, codes[1:])]) / pairs, statistics.coverage(value),
            -sum([n / size * math.log2(n / size) for n in map(value.count, set(value))]),
            float(bool(TRIAL_PATH.search(path))), float(bool(SETTINGS_PATH.search(path))),
            float(bool(CREDENTIAL.search(near[0]))), float(bool(CREDENTIAL.search(near[1]))),
            float(bool(HARMLESS.search(near[0]))), float(bool(ASSIGNED.search(before))),
            float(bool(TO_CREDENTIAL.search(before))), float(bool(REFERENCE.fullmatch(value)))]


@dataclasses.dataclass
class Forest:
    """Trees as arrays of nodes: feature (-1 for a leaf), threshold, children and
    the share of secrets among the training rows that reached the node."""
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    @classmethod
    def trained(cls, findings: DataFrame, trees: int = 40, depth: int = 6) -> Forest | None:
        """``findings``: ``features`` and a ``label`` of 0 or 1. Both labels weigh
        the same, however rare one is. Without secrets no candidate is one; with
        secrets only, there is nothing to tell them from, and no forest."""
        # Imported here, as workers that only scan have no use for these modules.
        from pyspark.ml.classification import RandomForestClassifier
        from pyspark.ml.functions import array_to_vector
        kinds = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
        if 1 not in kinds:
            return cls(np.array([0]), np.array([-1]), *np.zeros((3, 1), int), np.array([0.0]))
        if 0 not in kinds:
            return None
        weight = F.when(F.col("label") == 1, max(1.0, kinds[0] / kinds[1])).otherwise(max(1.0, kinds[1] / kinds[0]))
        model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, weightCol="weight").fit(
            findings.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"),
                            weight.alias("weight")))
        path = work_path(findings.sparkSession, "llm", "forest", unique=True)
        model.save(path)
        # The saved model lists each tree's nodes; their number is bounded by trees x 2^depth.
        nodes = findings.sparkSession.read.parquet(f"{path}/data").select("treeID", "nodeData.*").toPandas()
        nodes = nodes.sort_values(["treeID", "id"], ignore_index=True)
        first = nodes.groupby("treeID")["id"].transform("size").groupby(nodes["treeID"]).first().cumsum().shift(fill_value=0)
        offset = nodes["treeID"].map(first).to_numpy()
        split = nodes["split"].map(lambda s: (s["featureIndex"], s["leftCategoriesOrThreshold"]))
        stats = np.stack(nodes["impurityStats"].map(np.asarray))
        leaf = nodes["leftChild"].to_numpy() < 0
        return cls(first.to_numpy(), np.where(leaf, -1, [s[0] for s in split]),
                   np.array([s[1][0] if len(s[1]) else 0.0 for s in split]),
                   nodes["leftChild"].to_numpy() + offset, nodes["rightChild"].to_numpy() + offset,
                   stats[:, 1] / stats.sum(axis=1))

    def probability(self, features: np.ndarray) -> np.ndarray:
        at = np.tile(self.roots, (len(features), 1))
        row = np.arange(len(features))[:, None]
        while (self.feature[at] >= 0).any():
            leaf, value = self.feature[at] < 0, features[row, np.maximum(self.feature[at], 0)]
            at = np.where(leaf, at, np.where(value <= self.threshold[at], self.left[at], self.right[at]))
        return self.share[at].mean(axis=1)


@dataclasses.dataclass
class SecretScanner:
    statistics: WordStatistics
    forest: Forest | None  # None: a candidate is a secret where its context settles that
    threshold: float = 0.5

    def find(self, text: str | None, path: str | None) -> list[dict]:
        found = sorted(candidates(text or "", self.statistics.words), key=lambda f: f[:2])
        if not found:
            return []
        p = ([float(label == 1) for *_, label in found] if self.forest is None else self.forest.probability(
            np.array([features(text, path or "", start, end, self.statistics) for start, end, _ in found])))
        secrets: list[dict] = []
        for (start, end, _), q in zip(found, p):
            if q < self.threshold:
                continue
            if secrets and start < secrets[-1]["end"]:  # one inside or across the other
                secrets[-1]["end"] = max(end, secrets[-1]["end"])
                secrets[-1]["probability"] = max(float(q), secrets[-1]["probability"])
            else:
                secrets.append({"start": start, "end": end, "probability": float(q)})
        return secrets


def word_statistics(texts: DataFrame, text: str = "text", share: float = 0.001) -> WordStatistics:
    """The words found in at least ``share`` of all ``texts``.

    Their number is bounded by the distinct words of an average text over ``share``,
    however large the corpus is. Counts are combined before the shuffle."""
    found = F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{4,12}"), F.lit(0))))
    common = (texts.select(found.alias("word")).groupBy("word").count()
              .where(F.col("count") >= share * texts.count()))
    return WordStatistics.of({r["word"]: r["count"] for r in common.collect()})


def labelled_findings(documents: DataFrame, statistics: WordStatistics, text: str = "text",
                      path: str = "source", most: int = 10_000) -> DataFrame:
    """Candidates whose context settles what they are, from all ``documents``:
    of each label all, or a random draw of about ``most`` if there are more."""
    known = shared(statistics)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task keeps at most ``most`` of each label, each with the same chance.
        rng, seen, held = random.Random(5), [0, 0], ([], [])
        for batch in batches:
            for value, where in zip(*(batch.column(i).to_pylist() for i in range(2))):
                for start, end, label in candidates(value or "", known.value.words):
                    if label is None:
                        continue
                    at = seen[label] if seen[label] < most else rng.randrange(seen[label] + 1)
                    seen[label] += 1
                    if at < most:
                        held[label][at:at + 1] = [features(value, where or "", start, end, known.value)]
        yield pa.RecordBatch.from_pydict({
            "features": pa.array(held[0] + held[1], pa.list_(pa.float64())),
            "label": pa.array([0] * len(held[0]) + [1] * len(held[1]), pa.int32())})

    found = stored(documents.select(F.col(text), F.col(path).cast("string"))
                   .mapInArrow(scan, "features array<double>, label int"), "findings")
    shares = {r["label"]: min(1.0, most / r["count"]) for r in found.groupBy("label").count().collect()}
    return found.where(F.rand(5) < F.when(F.col("label") == 1, shares.get(1, 1.0)).otherwise(shares.get(0, 1.0)))


def train(documents: DataFrame, findings: DataFrame | None = None, text: str = "text",
          path: str = "source") -> SecretScanner:
    """A scanner trained on labelled findings: those given, or those that
    :func:`labelled_findings` draws from ``documents``. The common words are those
    of all documents."""
    statistics = word_statistics(documents, text)
    return SecretScanner(statistics, Forest.trained(findings or labelled_findings(documents, statistics, text, path)))


def scan(scanner: SecretScanner, text: Column, path: Column) -> Column:
    """The secrets of each text as an array of (start, end, probability), in
    order. NULL and empty texts have none; a NULL path counts as empty."""
    held = shared(scanner)

    @F.pandas_udf("array<struct<start: int, end: int, probability: double>>")
    def find(texts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([held.value.find(t, p) for t, p in zip(texts, paths)], dtype=object)

    return find(text, path.cast("string"))


def redact(scanner: SecretScanner, text: Column, path: Column) -> Column:
    """Each text with its secrets replaced by ``[secret]``; NULL stays NULL."""
    held = shared(scanner)

    @F.pandas_udf("string")
    def clean(texts: pd.Series, paths: pd.Series) -> pd.Series:
        def cleaned(value, where):
            for f in reversed(held.value.find(value, where)):
                value = value[:f["start"]] + PLACEHOLDER + value[f["end"]:]
            return value
        return pd.Series([cleaned(t, p) for t, p in zip(texts, paths)], dtype=object)

    return clean(text, path.cast("string"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets found in every document."""
    documents = read(spark, tables, "documents").select("doc_id", "source", "text")
    found = scan(train(documents), F.col("text"), F.col("source"))
    return documents.select("doc_id", found.alias("secrets")).select("doc_id", F.size("secrets").alias("n_secrets"), "secrets")
