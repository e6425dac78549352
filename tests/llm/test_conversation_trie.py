"""The tree of shared beginnings against one built turn by turn, on made-up chats."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from vintagebook.llm.conversation_trie import SlotTable, prefix_trie


def brute_trie(rows, silent=()):
    told = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in told.items()} | {c: [] for c in silent}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                   leaves[node], saved[node], hashlib.sha256(",".join(
                       str(c) for c in sorted(convs) if len(paths[c]) == len(node)).encode()).hexdigest())
                  for node, convs in members.items())


def test_trie_equals_brute_force(spark):
    random.seed(5)
    rows = [(conv, random.choice([None, turn, turn, turn]), random.choice(["user", "assistant", None]), random.choice(["hi", "é", None, ""]))
            for conv in range(-40, 9000, 37) for turn in range(random.randrange(1, 7))]
    rows += [(20_000 + i, 1, "user", "a very common chat") for i in range(9000)] + [(5, i, "user", "on") for i in range(300)]
    rows += [(None, 1, "user", "nobody's"), rows[0], rows[0]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "role as depth", "text as high")
    silent = spark.createDataFrame([(7_000_000,), (7_000_001,)], "conv_id long")
    expected = brute_trie(rows, (7_000_000, 7_000_001))
    for shard_turns in (1 << 20, 500):
        assert sorted(map(tuple, prefix_trie(turns, silent, shard_turns).collect())) == expected
    assert sorted(map(tuple, prefix_trie(turns).collect())) == brute_trie(rows)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(2)
    high, low = rng.integers(-2 ** 63, 2 ** 63 - 1, (2, 5000))
    high[:2000] = 7  # keys may share a half
    table = SlotTable(high, low)
    assert sorted(table.slots(high, low)) == list(range(5000))
    with pytest.raises(KeyError):
        table.slots(high[:1], low[:1] + 1)
    with pytest.raises(ValueError):
        SlotTable(high[[0, 0]], low[[0, 0]])
