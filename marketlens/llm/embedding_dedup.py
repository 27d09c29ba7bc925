"""Near-duplicate vectors by tiled comparison in PCA order.

A label's vectors are tiled by the nearest of some centres. A vector meets only
the tiles that it can reach: if its angle to a tile's centre exceeds the tile's
own radius by more than the threshold allows, no member of the tile is near.

Unit vectors are turned so that their leading components vary most. Tiles of
vectors with the same label are compared component block by component block:
the products so far plus the lengths of what remains bound the cosine, and rows
and columns that can no longer reach the threshold drop out. What is left is
compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read, sampled, shared, stored
from marketlens.llm.components import components, merge
from marketlens.llm.vectors import finite, matrix


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, by falling variance."""
    _, axes = np.linalg.eigh(np.cov(vectors.T) if len(vectors) > 1 else np.eye(vectors.shape[1]))
    return axes[:, ::-1]


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay finite.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def links(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float
          ) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (row of a, row of b) whose cosine is at least ``threshold``.
    ``a`` and ``b`` hold unit vectors."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    turned, other = a @ axes, b @ axes
    products = np.zeros((len(a), len(b)))
    size = a.shape[1]
    for start in range(0, size, -(-size // 4)):
        end = min(size, start + -(-size // 4))
        products += turned[:, start:end] @ other[:, start:end].T
        rest = np.outer(np.linalg.norm(turned[:, end:], axis=1), np.linalg.norm(other[:, end:], axis=1))
        open_ = products + rest >= threshold - 1e-9
        keep, also = open_.any(axis=1), open_.any(axis=0)
        if not keep.any():
            return rows[:0], columns[:0]
        rows, columns = rows[keep], columns[also]
        turned, other, products = turned[keep], other[also], products[np.ix_(keep, also)]
    i, j = np.nonzero(a[rows] @ b[columns].T >= threshold)
    return rows[i], columns[j]


def angles(labels: pd.Series, vectors: pd.Series, centres: dict):
    """Yield (label, length), the rows of a batch that have both, and their angles
    to the centres of this kind; kinds without centres are left out."""
    for kind, rows in labels.groupby([labels, vectors.map(len)]).indices.items():
        if kind in centres:
            yield kind, rows, np.arccos(np.clip(unit(matrix(vectors.iloc[rows])) @ centres[kind].T, -1, 1))


def tiles_in_reach(usable: DataFrame, centres: dict, threshold: float, tile_rows: int) -> DataFrame:
    """Each vector once for every pair (``low``, ``high``) of its own ``tile`` and one
    that it can reach, itself included.

    ``centres`` holds unit vectors per (label, length); other kinds are one cell.
    Cells with more than ``tile_rows`` vectors are cut into tiles by hash.
    """
    model = shared(centres)

    @F.pandas_udf("cell long, angle double")
    def nearest(labels: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"cell": np.zeros(len(labels), np.int64), "angle": -1.0})
        for _, rows, away in angles(labels, vectors, model.value):
            found.iloc[rows, 0], found.iloc[rows, 1] = away.argmin(axis=1), away.min(axis=1)
        return found

    kind = ["label", "length"]
    celled = stored(usable.withColumn("_at", nearest("label", "vector")).select(*usable.columns, "_at.*"), "vector-cells")
    cells = stored(celled.groupBy(*kind, "cell").agg(F.ceil(F.count(F.lit(1)) / tile_rows).alias("tiles"),
                                                     F.max("angle").alias("radius")), "vector-cell-sizes")
    # Kinds without centres have no angles, so that no more rows come back than there are centres.
    radius = {k: np.full(len(c), -np.inf) for k, c in centres.items()}
    for row in cells.where("radius >= 0").collect():
        radius[row["label"], row["length"]][row["cell"]] = row["radius"]
    reach = np.arccos(min(1.0, max(-1.0, threshold))) + 1e-6

    @F.pandas_udf("array<long>")
    def reached(labels: pd.Series, vectors: pd.Series) -> pd.Series:
        found = pd.Series([[0]] * len(labels))
        for kind, rows, away in angles(labels, vectors, model.value):
            for row, near in zip(rows, away <= radius[kind] + reach):
                found.iat[row] = np.flatnonzero(near).tolist()
        return found

    def tile(cell: str, part: Column) -> Column:
        return F.shiftleft(F.col(cell), 32) + part

    own = (celled.join(cells.drop("radius"), [*kind, "cell"])
           .withColumn("tile", tile("cell", F.pmod(F.xxhash64("vec_id"), F.col("tiles")))).drop("tiles", "cell", "angle"))
    others = (own.withColumn("cell", F.explode(reached("label", "vector"))).join(cells.drop("radius"), [*kind, "cell"])
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .withColumn("other", tile("cell", F.col("part"))))
    return others.select("vec_id", "vector", *kind, "tile", F.least("tile", "other").alias("low"),
                         F.greatest("tile", "other").alias("high"))


def near_vectors(embeddings: DataFrame, threshold: float = 0.93, vec_id: str = "vec_id",
                 vector: str = "embedding", label: str = "label", tile_rows: int = 2048,
                 sample_rows: int = 20_000, max_centres: int = 2048) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` (the smallest id reachable).

    Only vectors with the same label and length are compared. Vectors without a
    label, zero vectors and those with a NULL or non-finite component link with
    nothing. Ids must be unique and not NULL. The axes and at most about
    ``max_centres`` centres come from about ``sample_rows`` vectors; they decide
    how early pairs drop out, not which are linked. A label's tiles meet in
    pairs, one task's group each, so that no label has to fit into a task.
    """
    rows = stored(embeddings.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
                                    F.col(label).alias("label")), "vectors")
    usable = rows.where(F.col("label").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0)
                        ).withColumn("length", F.size("vector"))
    total = rows.count()
    sample = sampled(usable, "vec_id", sample_rows, total).select("label", "length", "vector").toPandas()
    axes, centres = {}, {}
    for size, some in sample.groupby("length"):
        axes[size] = principal_axes(unit(matrix(some["vector"])))
    cell_rows = max(tile_rows, total / max_centres)
    for kind, some in sample.groupby(["label", "length"]):
        wanted = min(len(some), round(len(some) * total / len(sample) / cell_rows))
        if wanted > 1:
            centres[kind] = unit(matrix(some["vector"].sample(wanted, random_state=7)))
    tiled = tiles_in_reach(usable, centres, threshold, tile_rows)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["tile", "vec_id"], ignore_index=True)
        ids, vectors = group["vec_id"].to_numpy(), unit(matrix(group["vector"]))
        turn = axes.get(vectors.shape[1], np.eye(vectors.shape[1]))
        cut = int((group["tile"] == group["low"]).sum())
        within = cut == len(ids)  # a tile with itself, or an other tile without rows
        if within and group["low"][0] != group["high"][0]:
            return pd.DataFrame({"vec_id": ids[:0], "n_links": 0, "least": ids[:0]})
        a, b = links(vectors[:cut], vectors[0 if within else cut:], turn, threshold)
        b = b if within else b + cut
        n = np.bincount(a[a != b], minlength=len(ids)) + (0 if within else np.bincount(b, minlength=len(ids)))
        least = np.arange(len(ids))
        merge(least, a, b)
        linked = np.flatnonzero(n)
        return pd.DataFrame({"vec_id": ids[linked], "n_links": n[linked], "least": ids[least[linked]]})

    found = stored(tiled.groupBy("label", "length", "low", "high")
                   .applyInPandas(compare, "vec_id long, n_links long, least long"), "vector-links")
    stars = components(found, "vec_id", "least")
    total = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (rows.select("vec_id").join(total, "vec_id", "left")
            .join(stars.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links and near-duplicate group of every vector, and whether it is the one kept."""
    return near_vectors(read(spark, tables, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
