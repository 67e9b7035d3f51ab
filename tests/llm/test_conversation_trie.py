"""The conversation trie against a brute-force one. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from lapsus.llm.conversation_trie import Skeleton, prefix_trie, shared_turns, turn_lists

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string"


def brute_force(rows: list[tuple]) -> dict[tuple, tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(found)) for c, found in turns.items() if c is not None}
    members, children = defaultdict(list), defaultdict(set)
    for c, t in whole.items():
        for depth in range(len(t) + 1):
            members[t[:depth]].append(c)
            if depth:
                children[t[: depth - 1]].add(t[:depth])
    leaves, saved, nodes = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(whole[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        nodes[min(members[node]), len(node)] = (
            parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()
        )
    return nodes


@pytest.fixture(scope="module")
def rows():
    """Conversations that often share their starts, one that a third of all copy, odd and very long ones."""
    r = random.Random(3)
    found = []
    for c in range(240):
        if c % 3 == 0:
            said = ["hello", "good day", "bye"]
        else:
            said = [r.choice(["hello", "good day", "é?"]) for _ in range(r.randint(1, 6))]
        found += [(c, k, "user" if k % 2 else "assistant", text, 0, "clash") for k, text in enumerate(said)]
    found += [(500, None, "user", "hello", 0, ""), (500, 1, None, None, 0, ""), (500, 1, None, "tie", 0, ""), (None, 0, "user", "nobody", 0, "")]
    found += [(501, k, "user", "long " * 20_000 if k == 700 else "again", 0, "") for k in range(800)]
    return found + found[:3]


@pytest.mark.parametrize("shards", [1, 8, 40])
def test_trie_matches_brute_force(spark, rows, shards):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        found = prefix_trie(turn_lists(spark.createDataFrame(rows, SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = {(x.conv_id, x.depth): (x.parent_conv_id, x.n_convs, x.n_children, x.n_leaves, x.saved_bytes, x.ends_sha256) for x in found}
    assert len(got) == len(found)
    assert got == brute_force(rows)


def test_no_conversations(spark):
    assert prefix_trie(turn_lists(spark.createDataFrame([], SCHEMA))).count() == 0


def test_skeleton_holds_what_neighbouring_shards_share():
    turn = [bytes([k]) * 20 for k in range(4)]
    first, second, third = [turn[0] + turn[1], turn[0] + turn[2]], [turn[0] + turn[3], turn[1] + turn[0]], [turn[1] + turn[2], turn[3]]
    trie = Skeleton.of([(0, *first), (2, *second), (3, *third)])
    assert trie.parent == [None, 0, 0]
    assert trie.borders == {0: [(turn[0], [0, 1])], 2: [(turn[0], [0, 1]), (turn[1], [0, 2])], 3: [(turn[1], [0, 2])]}
    assert shared_turns(turn[0] + turn[1], turn[0] + turn[1] + turn[2]) == 2
