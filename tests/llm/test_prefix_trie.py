"""The trie of conversation beginnings against a plain one."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from strata.llm import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_trie(talks):
    """Rows of (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends) for lists of turns by conversation."""
    members = {}
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
                     sum(map(leaf, below)), saved, hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(rows, key=str)


def test_nodes_equal_a_plain_trie(spark):
    # made-up dialogues with many common beginnings, one that most share, and odd rows
    rng = random.Random(4)
    talks = {i: [(rng.choice(["user", ""]), rng.choice(["Hi", "a b c\td", ""])) for _ in range(rng.choice([1, 2, 3, 6]))] for i in range(80)}
    talks |= {i: [("user", "the same")] * rng.choice([2, 3]) for i in range(80, 200)}
    talks[7] = [("user", "on and on")] * 300
    rows = [(i, None if d == 0 else d, r or None, t or None, 1) for i, turns in talks.items() for d, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, DEPTH int")
    talks[500] = []
    paths = prefix_trie.conversation_paths(turns, spark.createDataFrame([(500,), (3,), (500,), (None,)], "conv_id long"))
    for nodes in (prefix_trie.prefix_nodes(paths), prefix_trie.prefix_nodes(paths, shard_rows=50)):
        found = nodes.join(prefix_trie.ending_digests(paths), prefix_trie.NODE, "left").drop(*prefix_trie.NODE).collect()
        assert sorted(map(tuple, found), key=str) == plain_trie(talks)
    assert prefix_trie.prefix_nodes(prefix_trie.conversation_paths(turns.limit(0))).count() == 0


def test_slots_are_a_perfect_hash():
    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 50, 4000, np.uint64), np.arange(4000, dtype=np.uint64)
    table = prefix_trie.NodeSlots(high, low)
    assert sorted(table.find(high, low)) == list(range(4000))
    assert (table.find(high, low + np.uint64(4000)) == -1).all()
    assert (prefix_trie.NodeSlots(high[:0], low[:0]).find(high, low) == -1).all()
