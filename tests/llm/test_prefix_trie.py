"""The prefix trie against one built in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from logwarden.llm import prefix_trie
from logwarden.llm.prefix_trie import count_sketch

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def expected(conversations):
    nodes = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    children = lambda k: sum(len(j) == len(k) + 1 and j[:len(k)] == k for j in nodes)
    rows = set()
    for node, members in nodes.items():
        below = [k for k in nodes if k[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        rows.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), children(node),
                  sum(not children(k) for k in below), sum((len(nodes[k]) - 1) * len(k[-1][1].encode()) for k in below if k),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(spark, conversations):
    rows = [(c, i, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    result = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(4), ids).collect()
    assert len(result) == len(set(result))
    return set(map(tuple, result))


@pytest.mark.parametrize("texts", [["é"], ["é", "bb"], ["é", "bb", "", "a longer text"]])
def test_random_conversations(spark, texts):
    rng = random.Random(len(texts))
    conversations = {c: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.randrange(6))] for c in range(40)}
    assert found(spark, conversations) == expected(conversations)


def test_full_sketch_changes_nothing(spark, monkeypatch):
    rng = random.Random(9)
    conversations = {c: [("u", rng.choice("abcdef")) for _ in range(5)] for c in range(60)}
    monkeypatch.setattr(prefix_trie, "count_sketch", lambda prefixes: count_sketch(prefixes, most_cells=16))
    assert found(spark, conversations) == expected(conversations)


def test_partly_full_sketch_keeps_parents(spark, monkeypatch):
    conversations = {c: [("u", f"{c} {i}") for i in range(5)] for c in range(60)}  # made up for the test
    monkeypatch.setattr(prefix_trie, "count_sketch", lambda prefixes: count_sketch(prefixes, most_cells=256))
    assert found(spark, conversations) == expected(conversations)


def test_copies_of_one_long_conversation(spark):
    turns = [("u" if i % 2 else "a", f"turn {i}") for i in range(200)]  # made up for the test
    assert found(spark, {1: turns, 2: turns, 3: turns[:150]}) == expected({1: turns, 2: turns, 3: turns[:150]})


def test_nulls_and_empty_tables(spark):
    rows = [(5, None, None, "a", "x"), (5, 1, "u", None, "x"), (None, 0, "u", "lost", "x")]
    result = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in result] == [(5, 0, 1, 1), (5, 1, 1, 1), (5, 2, 1, 1)]
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
