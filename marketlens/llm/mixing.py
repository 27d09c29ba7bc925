"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies. Laid end to
end in order of size, these shares reach a running sum; a document is taken
once for each integer that its share crosses after one random shift per source.
Neighbours in that order are alike in size, so that the words taken stay near
the target although a few documents are very long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import numbered, read, stored

WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | Column) -> Column:
    """Number of words in a text, parted by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` to a table with one row per source: ``source``,
    ``source_size`` and ``weight``.

    The sources share the sum of all sizes by weight. None gets more than
    ``most`` times its size; what that leaves over is shared again by weight.
    All sources below their limit thus get weight x level for one level: with
    sources in order of limit / weight, that level follows from two running
    sums. The window sorts one row per source.
    """
    line = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sizes.withColumn("limit", most * F.col("source_size")).withColumn("level", level)
            # The first source that stays below its limit has the true level; later rows,
            # which count it as limited, come out lower.
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                              F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
            .drop("limit", "level"))


def rotating_weights(sizes: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for sources in code point order, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", (rank - 1) % 3 + 1)


def copies(sized: DataFrame, doc_id: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with the
    columns ``source`` and ``size`` (words).

    A source without words has target 0, and its documents are not taken.
    Repeated rows are drawn one by one. The same rows and ``seed`` give the
    same copies.
    """
    targets = stored(source_targets(rotating_weights(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")))), "mix-targets")
    # NULL is a source of its own; classes of size are an eighth of a doubling wide.
    keyed = (sized.withColumn("_source", F.to_json(F.struct("source")))
             .withColumn("_class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int")))
    lined = numbered(keyed, ["_source"], "_class", ["size", doc_id], "_position")
    targets = targets.select(F.to_json(F.struct("source")).alias("_source"), "source_size", "target")
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    shift = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor((F.col("_position") + 1) * share + shift) - F.floor(F.col("_position") * share + shift)
    return (lined.join(targets, "_source").withColumn("copies", crossed.cast("int"))
            .drop("_source", "_class", "_position"))


def mix(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document as often as it is taken, with its columns
    unchanged, whatever their names."""
    sized = documents.select(F.struct("*").alias("row"), "source", F.col(doc_id).alias("doc_id"),
                             words(text).alias("size"))
    return (copies(sized).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """For every document how many of its words the mix takes."""
    documents = read(spark, tables, "documents")
    sized = stored(documents.select("doc_id", "source", words("text").alias("size")), "mix-sizes")
    return copies(sized).select("doc_id", "size", "source_size", "target",
                                (F.col("copies") * F.col("size")).alias("taken"))
