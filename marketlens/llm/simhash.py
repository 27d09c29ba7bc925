"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; documents with few differing bits are linked. If
two fingerprints differ in at most r bits, then at least b - r of b equal parts
of them are the same, so each fingerprint joins one shard per choice of b - r
parts and every link lies inside some shard. Each shard's tree is built where
its rows meet: all trees together grow with the corpus and cannot be broadcast.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read, small_batches, stored
from marketlens.llm.components import components, merge

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, A-Z in lower case, repeats counted.

    Words are separated by ASCII white space. A text with fewer words than
    ``shingle`` is one shingle; without words the fingerprint is 0. A bit is
    set if more than half of the shingles' XXH64 values have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    counts = np.zeros(64, np.int64)
    for start in range(0, last, 1 << 16):
        hashes = np.array([digest(join(words[i:i + shingle]), SEED)
                           for i in range(start, min(last, start + (1 << 16)))], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a signed long."""
    small_batches(SparkSession.active())

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t if isinstance(t, str) else None, shingle)
                                   for t in texts], np.uint64).view(np.int64))

    return of(text)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def bk_forest(shard: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees of all shards at once: per row its root, parent and the distance
    to the parent (-1 for roots). The first row of a shard is its root; every
    other row walks down by its distance to the node it stands at, and settles
    where no child has that distance yet."""
    _, first, of = np.unique(shard, return_index=True, return_inverse=True)
    root = first[of]
    parent, edge = np.full(len(prints), -1), np.full(len(prints), -1)
    walking = np.flatnonzero(root != np.arange(len(prints)))
    at = root[walking]
    while len(walking):
        away = distance(prints[walking], prints[at])
        _, first, of = np.unique(at * 65 + away, return_index=True, return_inverse=True)
        child = walking[first]
        parent[child], edge[child] = at[first], away[first]
        on = child[of] != walking
        walking, at = walking[on], child[of][on]
    return root, parent, edge


def near_pairs(shard: np.ndarray, prints: np.ndarray, radius: int, chunk: int = 1000):
    """Yield arrays (row, other row) of fingerprints of one shard that differ in
    at most ``radius`` bits. A search follows only edges whose distance is
    within ``radius`` of the distance to the node."""
    root, parent, edge = bk_forest(shard, prints)
    key = parent * 65 + edge
    by = np.argsort(key, kind="stable")
    key = key[by]
    for start in range(0, len(prints), chunk):
        row = np.arange(start, min(start + chunk, len(prints)))
        node = root[row]
        while len(row):
            away = distance(prints[row], prints[node])
            near = (away <= radius) & (node < row)
            yield row[near], node[near]
            low = np.searchsorted(key, node * 65 + np.maximum(away - radius, 0))
            high = np.searchsorted(key, node * 65 + np.minimum(away + radius, 64), "right")
            n = high - low
            row = np.repeat(row, n)
            node = by[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]


def shard_masks(radius: int, prints: int, shard_rows: int) -> list[int]:
    """The bits by which fingerprints are sharded, one mask per copy of each.

    More parts make shards smaller but copies more numerous. The number of parts
    is the one with the fewest copies for this many fingerprints, counting those
    that cutting too large shards into tiles would add.
    """
    def copies(parts: int) -> float:
        return comb(parts, radius) * max(1.0, prints / 2.0 ** (64 * (parts - radius) // parts) / shard_rows)

    parts = min(range(radius + 1, 2 * radius + 2), key=copies)
    edge = [1 << (64 * i // parts) for i in range(parts + 1)]
    return [sum(edge[i + 1] - edge[i] for i in same) for same in combinations(range(parts), parts - radius)]


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, radius: int = 3, shard_rows: int = 8192,
                    task_rows: int = 100_000) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``: the smallest id
    reachable over links of at most ``radius`` differing bits.

    NULL and empty texts have fingerprint 0 and are linked like others. Rows
    without an id keep a NULL id; their group's smallest id ignores them.
    Shards of more than ``shard_rows`` distinct fingerprints are cut into tiles
    that meet in pairs, so that no tree grows with the corpus.
    """
    return (_groups(documents, doc_id, text, shingle, radius, shard_rows, task_rows)
            .select("doc_id", "fingerprint", "component_id"))


def _groups(documents: DataFrame, doc_id: str, text: str, shingle: int, radius: int,
            shard_rows: int = 8192, task_rows: int = 100_000) -> DataFrame:
    """The columns of :func:`near_duplicates`, and ``first``: whether the row has
    its group's smallest id and, of the fingerprints with this id, the smallest."""
    rows = stored(documents.select(F.col(doc_id).alias("doc_id"),
                                   fingerprints(F.col(text), shingle).alias("print")), "fingerprints")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    total = rows.count()
    masks = np.array(shard_masks(radius, total, shard_rows), np.uint64).view(np.int64).tolist()
    banded = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(mask).cast("long")).alias("value"))
        for i, mask in enumerate(masks)])).alias("shard"))
    large = (banded.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("tiles"))
             .where("tiles > 1"))
    tile = F.pmod(F.xxhash64("print"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    placed = (banded.join(large, "shard", "left").fillna(1, ["tiles"])
              .select("print", "shard", tile.alias("tile"), other)
              .select("print", F.xxhash64("shard", F.least("tile", "other"),
                                          F.greatest("tile", "other")).alias("shard")))
    tasks = max(1, total * len(masks) // task_rows)

    def links(group: pd.DataFrame) -> pd.DataFrame:
        own = group["print"].to_numpy()
        least = np.arange(len(own))
        for a, b in near_pairs(group["shard"].to_numpy(), own.view(np.uint64), radius):
            merge(least, a, b)
        linked = np.flatnonzero(least != np.arange(len(own)))
        return pd.DataFrame({"a": own[linked], "b": own[least[linked]]})

    found = (placed.groupBy(F.pmod("shard", F.lit(tasks)).alias("task"))
             .applyInPandas(links, "a long, b long"))
    stars = components(found)
    grouped = (prints.join(stars, prints["print"] == stars["node"], "left")
               .select("print", "first_id", F.coalesce("component", "print").alias("component")))
    smallest = grouped.groupBy("component").agg(
        F.min(F.when(F.col("first_id").isNotNull(), F.struct("first_id", "print"))).alias("least"))
    return (rows.join(grouped.join(smallest, "component").select("print", "least"), "print")
            .select("doc_id", F.col("print").alias("fingerprint"), F.col("least.first_id").alias("component_id"),
                    ((F.col("doc_id") == F.col("least.first_id")) & (F.col("print") == F.col("least.print"))).alias("first")))


def keep_one(documents: DataFrame, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the smallest id stays.

    Rows with the same id and fingerprint are one document, of which one row
    stays; other texts with the same id are documents of their own. Rows without
    an id cannot be told apart and all stay.
    """
    found = stored(_groups(documents, doc_id, text, shingle, radius)
                   .where("doc_id is not null"), "simhash-groups")
    ids = found.groupBy("doc_id").agg(F.max("first").alias("stays"), F.count(F.lit(1)).alias("rows"))
    # Few documents go and fewer ids repeat, so that mostly no text is shuffled.
    gone = stored(ids.where("not stays").select(F.col("doc_id").alias(doc_id)), "simhash-dropped")
    again = stored(ids.where("stays and rows > 1").select(F.col("doc_id").alias(doc_id)), "simhash-repeated")
    kept = documents.join(gone, doc_id, "left_anti").select(*documents.columns)
    if again.isEmpty():
        return kept
    chosen = found.where("first").select(F.col("doc_id").alias(doc_id), F.col("fingerprint").alias("_print"))
    once = (kept.join(again, doc_id, "left_semi").withColumn("_print", fingerprints(F.col(text), shingle))
            .join(chosen.join(again, doc_id, "left_semi"), [doc_id, "_print"], "left_semi")
            .dropDuplicates([doc_id, "_print"]).select(*documents.columns))
    return kept.join(again, doc_id, "left_anti").unionByName(once).select(*documents.columns)


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
