"""The conversation trie against a plain one. The turns are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from tessera.llm.prefix_trie import PerfectHash, prefix_trie

COLUMNS = "conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256".split(", ")


def _plain(conversations):
    """The expected rows for {conv_id: [(role, text), ...]}."""
    members, children = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            key = tuple(turns[:d])
            members.setdefault(key, []).append(c)
            children.setdefault(key, set())
            if d:
                children[key[:-1]].add(key)

    def totals(key):
        own = (len(members[key]) - 1) * len(key[-1][1].split()) if key else 0
        below = [totals(k) for k in children[key]]
        return (sum(t[0] for t in below) or 1, own + sum(t[1] for t in below))

    rows = []
    for key, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(key))
        rows.append((min(ids), len(key), min(members[key[:-1]]) if key else None, len(ids), len(children[key]), *totals(key), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _found(trie):
    return sorted((tuple(r) for r in trie.select(*COLUMNS).collect()), key=str)


@pytest.mark.parametrize("shard_nodes", [1, 100, 200_000])
def test_equals_a_plain_trie(spark, shard_nodes):
    pick = random.Random(5)
    turns = ["hello there", "", "yes", "no\tor perhaps", "tell me more about it"]
    conversations = {c: [(pick.choice(["user", "assistant"][: 1 + d]), pick.choice(turns)) for d in range(pick.randrange(7))] for c in range(-50, 400)}
    for c in range(100_000, 100_150):  # many copies of one conversation
        conversations[c] = [("user", "hello there"), ("assistant", "yes")]
    conversations[2**60] = [("user", f"step {i}") for i in range(300)]
    rows = [(c, i, role or None, text or None, 0) for c, ts in conversations.items() for i, (role, text) in enumerate(ts)]
    df = spark.createDataFrame(rows + [(None, 0, "user", "lost", 0)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert _found(prefix_trie(df, ids, shard_nodes)) == _plain(conversations)


def test_order_of_turns(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (1, 3, None, None), (2, 1, "user", "a"), (2, 5, "user", "b")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert _found(prefix_trie(df)) == _plain({1: [("user", "a"), ("user", "b"), ("", "")], 2: [("user", "a"), ("user", "b")]})
    assert prefix_trie(df.limit(0)).count() == 0


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 2**64, (5000, 2), np.uint64)
    table = PerfectHash(keys[:4000])
    assert sorted(table.find(keys[:4000])) == list(range(4000))
    assert (table.find(keys[4000:]) == -1).all()
    assert (PerfectHash(keys[:0]).find(keys[:3]) == -1).all()
