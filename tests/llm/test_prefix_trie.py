"""The prefix trie against one built from nested groups, on conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from limnos.llm import prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, node string, words int, part int"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children: dict[tuple, list[tuple]] = {start: [] for start in members}
    for start in members:
        if start:
            children[start[:-1]].append(start)
    leaves, saved, nodes = {}, {}, []
    for start in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", start[-1][1])) if start else 0
        leaves[start] = sum(leaves[c] for c in children[start]) or 1
        saved[start] = sum(saved[c] for c in children[start]) + (len(members[start]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[start]) if len(conversations[c]) == len(start))
        nodes.append(
            (
                min(members[start]),
                len(start),
                min(members[start[:-1]]) if start else None,
                len(members[start]),
                len(children[start]),
                leaves[start],
                saved[start],
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(nodes, key=repr)


def as_rows(conversations):
    return [(c, i, role, text, "x", 9, 9) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("block_size", [1, 7, 40, 400_000])
def test_nodes_do_not_depend_on_blocks(spark, block_size):
    draw = random.Random(3)
    conversations = {
        c: [(draw.choice(["user", ""]), draw.choice(["a", "a b", " "])) for _ in range(draw.choice([0, 1, 2, 2, 3, 6]))]
        for c in draw.sample(range(-50, 900), 150)
    }
    conversations |= {c: [("user", "a"), ("user", "a b")] for c in range(1000, 1060)}  # a hot conversation
    turns = spark.createDataFrame(as_rows(conversations), COLUMNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        trie = prefix_trie.build_prefix_trie(turns, ids, block_size)
        assert sorted(map(tuple, trie.collect()), key=repr) == brute_force(conversations)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_turns(spark):
    long = [("user", "w " * 50_000)] + [("user", str(i)) for i in range(2000)]
    rows = as_rows({5: long, 6: long[:1500]})
    rows += [(1, 2, "b", None, "", 0, 0), (1, None, None, "first", "", 0, 0), (1, 2, "b", None, "", 0, 0), (None, 1, "x", "y", "", 0, 0)]
    turns = spark.createDataFrame(rows, COLUMNS)
    expected = brute_force({5: long, 6: long[:1500], 1: [("", "first"), ("b", ""), ("b", "")]})
    assert sorted(map(tuple, prefix_trie.build_prefix_trie(turns).collect()), key=repr) == expected
    assert prefix_trie.build_prefix_trie(turns.limit(0)).collect() == []


def test_ranges_from_a_sparse_table():
    draw = random.Random(4)
    values = np.array([-1, *(draw.randrange(5) for _ in range(60)), -1])
    table = prefix_trie.SparseTable(values)
    at, depth = np.repeat(np.arange(1, 61), 5), np.tile(np.arange(5), 60)
    left, right = table.reach_left(at, depth), table.reach_right(at, depth)
    for i, d, a, b in zip(at, depth, left, right):
        assert a == max(j for j in range(i + 1) if values[j] < d) and b == min(j for j in range(i, 62) if values[j] < d)
        assert table.minimum(np.array([a]), np.array([b]))[0] == values[a : b + 1].min()
