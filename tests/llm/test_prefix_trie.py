"""The tree of conversation beginnings against one built in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from marketlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


@pytest.fixture(scope="module")
def turns():
    """Invented turns: shared openings, repeated rows, NULLs and one long conversation."""
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice(["hi", "çé", "ok then"]), "x")
            for c in range(-3, 60) for t in range(rng.randint(1, 6))]
    rows += [(90, 0, "user", "hi", "x")] * 2 + [(91, None, None, None, None), (91, 0, "user", "", None)]
    rows += [(c, t, "bot", f"line {min(t, 3000 + c)}", "x") for c in (95, 96) for t in range(3100)]
    return rows + [(None, 1, "user", "hi", "x")]


def expected_nodes(turns, turnless):
    by_id = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            by_id[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    lines = {c: [(0, "")] + [t[2:] for t in sorted(rows)] for c, rows in by_id.items()} | {c: [0] for c in turnless}
    names, members = {}, defaultdict(list)  # a node is named by its parent's name and its last turn
    path = {}
    for c in sorted(lines):
        at = None
        path[c] = [at := names.setdefault((at, turn if depth else ""), len(names))
                   for depth, turn in enumerate(lines[c])]
        for node in path[c]:
            members[node].append(c)
    parent, last = ({n: key[i] for key, n in names.items()} for i in (0, 1))
    depth = {n: d for p in path.values() for d, n in enumerate(p)}
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=depth.get, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * (len(last[node][1]) if depth[node] else 0)
        if depth[node]:
            up = parent[node]
            children[up], leaves[up], saved[up] = children[up] + 1, leaves[up] + leaves[node], saved[up] + saved[node]
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if path[c][-1] == node)
        yield (own[0], depth[node], members[parent[node]][0] if depth[node] else None, len(own), children[node],
               leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("shard", [1, 8, 4096])
def test_nodes_match_a_tree_in_memory(spark, turns, shard):
    rows = prefix_trie.in_order(spark.createDataFrame(turns, SCHEMA))
    ids = spark.createDataFrame([(5,), (200,), (None,)], "conv_id long")
    found = prefix_trie.trie(rows, ids, shard_conversations=shard)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected_nodes(turns, [200])))


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.trie(prefix_trie.in_order(spark.createDataFrame([], SCHEMA))).count() == 0


def test_messages_come_out_in_order_after_spilling():
    rng = random.Random(3)
    queue, sent = prefix_trie.Messages(room=50), []
    for _ in range(3000):
        if sent and rng.random() < 0.3:
            assert queue.pop() == min(sent)
            sent.remove(min(sent))
        else:
            sent.append((rng.randint(-9, 0), rng.randint(-2**63, 2**63 - 1), 1))
            queue.push(sent[-1])
    assert len(queue.runs) > 5
    assert [queue.pop() for _ in sent] == sorted(sent) and queue.peek() is None
