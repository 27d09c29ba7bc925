"""Cutting a corpus into shards of near equal bytes.

Documents with the same text belong together. They are ordered by the hash of
their text, and texts that share its leading bits form one atomic group: so the
number of groups has a fixed bound, and each stays a small part of a shard. A
binary search finds the smallest capacity at which consecutive groups fit into
the shards, filling shards greedily to check it; the same fill makes the cuts.
Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import numbered, read, stored

GROUP_BITS = 16
ROW_BYTES = 16

#: How many of the largest groups exceed a fair share of what they leave over.
#: In line they would set the capacity, and the others would fill too few shards.
OVERSIZED = """
    aggregate(largest, named_struct('n', 0, 'rest', total, 'more', true),
        (s, size) -> if(s.more and size * ({shards} - s.n) > s.rest,
            named_struct('n', s.n + 1, 'rest', s.rest - size, 'more', true),
            named_struct('n', s.n, 'rest', s.rest, 'more', false)),
        s -> s.n)"""

#: The first group of each shard when shards are filled up to a capacity.
FILL = """
    aggregate(line, named_struct('load', 0L, 'starts', array(0L)),
        (f, g) -> if(f.load + g.bytes <= {capacity},
            named_struct('load', f.load + g.bytes, 'starts', f.starts),
            named_struct('load', g.bytes, 'starts', concat(f.starts, array(g.text_group)))),
        f -> f.starts)"""

#: Halve the range between a capacity that is too small and one that is enough.
SMALLEST_CAPACITY = f"""
    aggregate(sequence(1, 62),
        named_struct('low', total div {{room}} - 1, 'high', total div {{room}} + largest),
        (s, i) -> if(s.high - s.low <= 1, s,
            if(size({FILL.format(capacity="s.low + (s.high - s.low) div 2")}) <= {{room}},
                named_struct('low', s.low, 'high', s.low + (s.high - s.low) div 2),
                named_struct('low', s.low + (s.high - s.low) div 2, 'high', s.high))),
        s -> s.high)"""


def shard_starts(groups: DataFrame, shards: int) -> tuple[list[int], list[int]]:
    """The first ``text_group`` of each shard, and the groups that get a shard of
    their own after these. ``groups`` has (text_group, bytes) and a bounded
    number of rows; only the two short lists reach the driver."""
    total = F.coalesce(F.sum("bytes"), F.lit(0)).alias("total")
    largest = [r["text_group"] for r in
               groups.orderBy(F.desc("bytes"), "text_group").limit(shards - 1).collect()]
    alone = largest[:groups.agg(total, F.slice(F.reverse(F.array_sort(F.collect_list("bytes"))), 1, shards - 1)
                                .alias("largest")).select(F.expr(OVERSIZED.format(shards=shards))).first()[0]]
    line = groups.where(~F.col("text_group").isin(alone)).agg(
        total, F.coalesce(F.max("bytes"), F.lit(0)).alias("largest"),
        F.array_sort(F.collect_list(F.struct("text_group", "bytes"))).alias("line"))
    capacity = line.select(F.expr(SMALLEST_CAPACITY.format(room=shards - len(alone)))).first()[0]
    return line.select(F.expr(FILL.format(capacity=f"{capacity}L"))).first()[0], alone


def shard_documents(documents: DataFrame, shards: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus 16; a NULL text counts none and has
    a NULL checksum. Equal texts share a shard. ``slot`` counts from 0 within a
    shard without gaps. A shard exceeds the smallest possible capacity by less
    than one group, about 1/65,536 of the corpus. With fewer groups than shards
    the last shards stay empty.
    """
    rows = stored(documents.select(
        F.col(doc_id).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(F.col(text).cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).alias("text_group")), "shard-sizes")
    groups = stored(rows.groupBy("text_group").agg(F.sum("size").alias("bytes")), "shard-groups")
    starts, alone = shard_starts(groups, shards)
    shard = F.lit(-1)
    for start in starts:
        shard = shard + (F.col("text_group") >= start).cast("int")
    for i, group in enumerate(alone):
        shard = F.when(F.col("text_group") == group, len(starts) + i).otherwise(shard)
    return (numbered(rows.withColumn("shard", shard), ["shard"], "text_group",
                     ["doc_id", "text_crc32", "size"], "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    found = shard_documents(read(spark, tables, "documents"), 40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"))
