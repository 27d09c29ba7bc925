"""The tree of shared conversation beginnings, with totals of every subtree.

A node is a distinct sequence of first turns; conversations that begin with it
are its members. Subtree totals are computed by time-forward processing: nodes
are sorted from the deepest level up, and each one sends its totals to its
parent through a priority queue, from which the parent takes them when its turn
comes. Below the first node that at most ``shard_conversations`` conversations
share, a conversation lies in one shard. What the tops of the shards send is
added up per parent, and the same pass runs over the few nodes above them.
"""

from __future__ import annotations

import hashlib
import heapq
import struct
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored

BLOCK_TURNS = 1000
#: Columns of a node in the pass from the leaves to the root, in order.
NODE = ["depth", "a", "b", "parent_a", "parent_b", "n_children", "n_leaves", "saved_tokens"]


def in_order(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """``conv_id``, ``depth``, ``role`` and ``text``: the turns of each conversation
    numbered from 1.

    They are ordered by ``turn``, NULL first, then by role and text; repeated rows
    are turns of their own. NULL roles and texts become empty. Rows without a
    conversation are left out. Turns are numbered in blocks of about a thousand,
    so that no conversation has to fit into a task.
    """
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
        F.floor(F.col(turn) / BLOCK_TURNS).alias("block"))
    earlier = (Window.partitionBy("conv_id").orderBy(F.col("block").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
              .select("conv_id", "block", F.sum("n").over(earlier).alias("before")).where("before > 0"))
    own = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    # NULL turns form the first block, which nothing precedes.
    return (rows.withColumn("depth", F.row_number().over(own)).join(before, ["conv_id", "block"], "left")
            .select("conv_id", (F.col("depth") + F.coalesce("before", F.lit(0))).alias("depth"), "role", "text"))


def prefixes(turns: DataFrame) -> DataFrame:
    """Per turn the node that it leads to: ``a`` and ``b`` (128 bits that stand for the
    turns so far), its parent's, and the bytes of the turn's text.

    Every turn is hashed with its depth, and the hashes so far are combined by
    exclusive or, which can be done for blocks of turns apart.
    """
    hashed = turns.select("conv_id", "depth", F.xxhash64("depth", "role", "text").alias("x"),
                          F.xxhash64("text", "role", "depth", F.lit(1)).alias("y"),
                          F.octet_length("text").cast("long").alias("bytes"),
                          F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (hashed.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
              .select("conv_id", "block", F.bit_xor("x").over(earlier).alias("before_x"),
                      F.bit_xor("y").over(earlier).alias("before_y")).where("block > 0"))
    both = lambda h: F.bit_xor(h).over(so_far)
    return (hashed.select("*", both("x").alias("own_x"), both("y").alias("own_y"))
            .join(before, ["conv_id", "block"], "left").fillna(0, ["before_x", "before_y"])
            .withColumn("a", F.col("own_x").bitwiseXOR(F.col("before_x")))
            .withColumn("b", F.col("own_y").bitwiseXOR(F.col("before_y")))
            .select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
                    F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"), "bytes"))


class Messages:
    """A priority queue of tuples of whole numbers, smallest first. Beyond ``room``
    messages in memory, they are written in order to an unnamed file of the task."""

    def __init__(self, room: int = 500_000):
        self.room, self.inside = room, 0
        self.heap = []  # (message, run that it comes from, or -1)
        self.runs = []

    def push(self, message: tuple[int, ...]) -> None:
        heapq.heappush(self.heap, (message, -1))
        self.inside += 1
        if self.inside > self.room:
            self.spill()

    def spill(self) -> None:
        written = sorted(message for message, run in self.heap if run < 0)
        packed = struct.Struct(f"<{len(written[0])}q")
        file = tempfile.TemporaryFile()
        file.writelines(packed.pack(*message) for message in written)
        file.seek(0)
        run = (packed.unpack(record) for record in iter(lambda: file.read(packed.size), b""))
        self.heap = [entry for entry in self.heap if entry[1] >= 0] + [(next(run), len(self.runs))]
        heapq.heapify(self.heap)
        self.runs.append(run)
        self.inside = 0

    def peek(self) -> tuple[int, ...] | None:
        return self.heap[0][0] if self.heap else None

    def pop(self) -> tuple[int, ...]:
        message, run = heapq.heappop(self.heap)
        if run < 0:
            self.inside -= 1
        elif (following := next(self.runs[run], None)) is not None:
            heapq.heappush(self.heap, (following, run))
        return message


def forward(nodes: Iterator[tuple[int, ...]], room: int = 500_000) -> Iterator[tuple]:
    """Pass totals from the leaves up. ``nodes`` are tuples of :data:`NODE`, deepest
    first, then by ``a`` and ``b``, with what is known of their children outside.

    Yields a tuple of NODE per node with whole totals, and one per message to
    a parent that is not among the nodes: this has NULL parents.
    """
    queue = Messages(room)

    def unclaimed(message):
        level, a, b, leaves, saved = message
        return -level, a, b, None, None, 1, leaves, saved

    for depth, a, b, parent_a, parent_b, children, leaves, saved in nodes:
        here = (-depth, a, b)
        while queue.heap and queue.peek()[:3] < here:
            yield unclaimed(queue.pop())
        while queue.heap and queue.peek()[:3] == here:
            *_, more_leaves, more_saved = queue.pop()
            children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
        leaves = leaves or 1
        yield depth, a, b, parent_a, parent_b, children, leaves, saved
        if depth:
            queue.push((1 - depth, parent_a, parent_b, leaves, saved))
    while queue.heap:
        yield unclaimed(queue.pop())


def totals(nodes: DataFrame) -> DataFrame:
    """Run :func:`forward` over each partition of ``nodes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = forward(row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        while rows := [row for _, row in zip(range(10_000), found)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], NODE)

    return (nodes.sortWithinPartitions(F.desc("depth"), "a", "b").select(*NODE)
            .mapInArrow(run, ", ".join(f"{c} long" for c in NODE)))


def end_digests(ends: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``ends_sha256`` for nodes at which conversations end.

    The digest runs over their ids in ascending order, joined by commas. Ids are
    first joined in groups of 4,096 neighbouring numbers; a task then reads a
    node's groups in order and holds only one of them.
    """
    joined = (ends.groupBy("a", "b", F.shiftright("conv_id", 12).alias("part"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if key != node:
                    done += [(*node, sha.hexdigest())] if node else []
                    node, sha = key, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [sha.hexdigest()]})

    return (joined.repartition("a", "b").sortWithinPartitions("a", "b", "part").select("a", "b", "ids")
            .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def trie(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = 4096) -> DataFrame:
    """One row per node of the conversations in ``turns``, which has the columns of
    :func:`in_order`.

    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    nodes in the subtree), ``saved_tokens`` (bytes of last turns that need not be
    stored again for further members, over the subtree) and ``ends_sha256`` (of
    the ids of the members that end here). The root has depth 0 and no text.
    ``conversations`` may name further ``conv_id`` without turns, which are members
    of the root only. Without conversations there are no nodes.
    """
    steps = stored(prefixes(turns), "trie-steps")
    ends = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select(
        "conv_id", "last.a", "last.b")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        ends = ends.union(ids.join(ends, "conv_id", "left_anti")
                          .select("conv_id", F.lit(0).cast("long"), F.lit(0).cast("long")))
    ends = stored(ends, "trie-ends")
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
            .select(*[F.lit(0).cast("long").alias(c) for c in ("a", "b", "depth", "parent_a", "parent_b", "bytes")],
                    "conv_id", "n_convs"))
    one = lambda c: F.min(c).cast("long").alias(c)
    nodes = stored(steps.groupBy("a", "b").agg(*map(one, ["depth", "parent_a", "parent_b", "bytes", "conv_id"]),
                                               F.count(F.lit(1)).alias("n_convs")).unionByName(root), "trie-nodes")

    # Subtrees of a single conversation are plain lines and need no pass.
    lines = (nodes.where("n_convs = 1 and depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
             .agg(F.count(F.lit(1)).alias("n_children")).withColumn("n_leaves", F.col("n_children")))
    met = (nodes.where("n_convs > 1 or depth = 0").join(lines, ["a", "b"], "left").fillna(0, ["n_children", "n_leaves"])
           .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes")))
    crown = (F.col("n_convs") > shard_conversations) | (F.col("depth") == 0)
    above = stored(nodes.where(crown).select("a", "b", "conv_id"), "trie-crown")
    tops = (steps.join(above.select("a", "b"), ["a", "b"], "left_anti").groupBy("conv_id")
            .agg(F.min(F.struct("depth", "a")).getField("a").alias("top")))
    below = stored(totals(met.where(~crown).join(tops, "conv_id", "left").repartition("top")), "trie-shards")
    sent = below.where("parent_a is null").groupBy("a", "b").agg(
        *[F.sum(c).alias(f"sent_{c}") for c in NODE[5:]])
    crowned = (met.where(crown).join(sent, ["a", "b"], "left").fillna(0, [f"sent_{c}" for c in NODE[5:]])
               .select(*NODE[:5], *[(F.col(c) + F.col(f"sent_{c}")).alias(c) for c in NODE[5:]]))
    whole = (below.where("parent_a is not null").union(totals(crowned.repartition(1)))
             .select("a", "b", *NODE[5:]))

    # A parent above the shards can have any number of children, which so stay apart.
    named = above.toDF("parent_a", "parent_b", "crown_id")
    parents = nodes.where(~crown).select(F.col("a").alias("key_a"), F.col("b").alias("key_b"),
                                         F.col("conv_id").alias("shard_id"))
    key = lambda c: F.when(F.col("crown_id").isNull(), F.col(f"parent_{c}")).otherwise(F.col(c)).alias(f"key_{c}")
    return (nodes.join(named, ["parent_a", "parent_b"], "left").select("*", key("a"), key("b"))
            .join(parents, ["key_a", "key_b"], "left")
            .join(whole, ["a", "b"], "left").join(end_digests(ends), ["a", "b"], "left")
            .select("conv_id", "depth",
                    F.when(F.col("depth") > 0, F.coalesce("crown_id", "shard_id")).alias("parent_conv_id"), "n_convs",
                    F.coalesce("n_children", F.col("ends_sha256").isNull().cast("long")).alias("n_children"),
                    F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
