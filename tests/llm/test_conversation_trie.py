"""The trie against a plain one that walks all prefixes, on made-up conversations."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from trafficlens.llm import conversation_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        size = len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * size)
    ends = lambda node: ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), *totals[node],
                   sha256(ends(node).encode()).hexdigest()) for node, m in members.items())


def conversations(rng):
    made = {}
    for conv in range(-3, 160):
        turns = [(rng.choice(["user", "bot"]), rng.choice(["a", "é", ""])) for _ in range(rng.randint(0, 5))]
        if made and rng.random() < 0.5:
            other = rng.choice(list(made.values()))
            turns = other[:rng.randint(0, len(other))] + turns[:2]
        made[conv * 7] = turns
    made |= {5000 + i: [("user", "hello"), ("bot", "yes")] for i in range(60)}
    made[9000] = [("user", "again")] * 50
    return made


@pytest.mark.parametrize("sizes", [{}, {"NODES_IN_BLOCK": 40}, {"TURNS_IN_CHUNK": 3, "NODES_IN_BLOCK": 40, "SIBLINGS_IN_BUCKET": 2, "CHAINS_IN_TASK": 10}])
def test_equals_plain_trie(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(trie, name, value)
    made = conversations(random.Random(8))
    rows = [(c, i * 2 if i else None, r, t or None, "x") for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    random.Random(9).shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    got = trie.conversation_trie(table, spark.createDataFrame([(c,) for c in made], "conv_id long"))
    assert got.columns == COLUMNS
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got.collect()) == plain(made)


def test_repeated_and_missing_turns(spark):
    rows = [(1, 0, "u", "b"), (1, 0, "u", "a"), (2, 0, "u", "a"), (2, 0, "u", "b"), (3, None, None, None)]
    got = trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in got) == [(1, 0, 3, 2), (1, 1, 2, 2), (1, 2, 2, 1), (3, 1, 1, 0)]


def test_empty_table(spark):
    assert trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
