from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from sensorfeed.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs int"


def expected_nodes(conversations):
    """Every beginning of every conversation, looked at one by one."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        kids = children.get(node, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves, saved = (0 if kids else 1), (len(members[node]) - 1) * words
        for kid in kids:
            more = below(kid)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, [])),
                    *below(node), sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


# made-up chat turns
def made_conversations(seed, size):
    rng = random.Random(seed)
    turns = [(rng.choice(["user", "assistant", ""]), " ".join("ab\n c"[:rng.randint(0, 5)] for _ in range(3)) + str(i % 4)) for i in range(6)]
    weights = [12, 4, 2, 1, 1, 1]
    made = {rng.randrange(10**6): rng.choices(turns, weights, k=rng.choice([1, 1, 2, 3, 5, 9])) for _ in range(size)}
    hot = rng.choices(turns, k=3)
    return made | {c: hot for c in list(made)[::3]}


def rows_of(conversations):
    return [(c, t, role or None, text, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


@pytest.mark.parametrize(("seed", "size", "bits"), [(1, 1, 12), (2, 40, 12), (3, 300, 3), (4, 300, 1), (5, 200, 0), (6, 9000, 12)])
def test_nodes_equal_a_look_at_every_beginning(spark, monkeypatch, seed, size, bits):
    conversations = made_conversations(seed, size)
    function = trie._block_nodes

    def with_bits(key, rows):
        trie.BLOCK_BITS = bits
        return function(key, rows)

    monkeypatch.setattr(trie, "BLOCK_BITS", bits)
    monkeypatch.setattr(trie, "_block_nodes", with_bits)
    rows = rows_of(conversations)
    random.Random(seed).shuffle(rows)
    everyone = [(c,) for c in conversations] + [(-5,), (2_000_000,), (None,)]
    made = spark.createDataFrame([*rows, (None, 1, "user", "x", 1)], SCHEMA)
    got = trie.prefix_trie(made, spark.createDataFrame(everyone, "conv_id long")).collect()
    assert sorted(map(tuple, got), key=str) == expected_nodes(conversations | {-5: [], 2_000_000: []})


def test_odd_rows(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, None, "b", 0), (1, 0, "user", None, 0), (1, 0, "user", None, 0), (2, 5, "", "b", 0), (2, 7, "user", "", 0)]
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == expected_nodes(
        {1: [("", "b"), ("user", ""), ("user", "")], 2: [("", "b"), ("user", "")]})
    only = trie.prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(7,), (8,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(7, 0, None, 2, 0, 1, 0, sha256(b"7,8").hexdigest())]
