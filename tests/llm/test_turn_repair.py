"""Conversation repair against a shortest-path search over all edits, insertions included."""

import hashlib
import heapq
import random

import pytest

from logwarden.llm import turn_repair
from logwarden.llm.turn_repair import WHITE, repaired_conversations

TURNS = "conv_id bigint, turn bigint, role string, text string"


def expected(rows):
    """The result for one conversation whose ``(turn, role, text)`` stand in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        faults.append("blank" if not text.strip(WHITE) else "duplicate" if (role, text) in seen
                      else "" if text.rstrip(WHITE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        options = [("I", role, 5, i, "") for role in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, lines))
            if faults[i] in ("", "truncated"):
                price = 5 * (faults[i] == "truncated")
                options += [("K", role, price, i + 1, text)] + [("R", r, price + 1, i + 1, text) for r in ("user", "assistant")]
        for edit, role, price, k, text in options:
            if (last, role[:1]) in {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}:
                heapq.heappush(queue, (cost + price, audit + edit, k, role[:1], (*lines, f"{role}:{text}")))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def repaired(spark, conversations, partitions=3):
    rows = [(c, *row) for c, turns in conversations.items() for row in turns]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = repaired_conversations(spark.createDataFrame(rows, TURNS).repartition(partitions), ids)
    return {r[0]: tuple(r)[1:] for r in found.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_conversations(spark, seed):
    rng = random.Random(seed)
    texts = ["a.", "b!", "c", "é? \n", " ", "", "d.", "e.", "f."]  # made up for the test
    conversations = {}
    for c in range(120):
        first = rng.choice([None, 0, 4])
        numbers = [first] + [5 + i + i // 3 for i in range(rng.choice([0, 1, 4, 7, 60]))]
        conversations[c] = [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts))
                            for t in numbers]
        conversations[c] = [turn for turn in conversations[c] for _ in range(rng.choice([1, 1, 1, 1, 2]))]
    assert repaired(spark, conversations) == {c: expected(rows) for c, rows in conversations.items()}


def test_conversation_over_many_partitions(spark):
    rng = random.Random(3)
    turns = [(i, rng.choice(["user", "assistant"]), f"{rng.randrange(200)}{rng.choice('..!x')}") for i in range(300)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert repaired(spark, {7: turns}) == {7: expected(turns)}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_repeats_nulls_and_conversations_without_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", None), (1, 2, None, "x."), (None, 0, "user", "y.")]
    found = {r[0]: r for r in repaired_conversations(
        spark.createDataFrame(rows, TURNS), spark.createDataFrame([(1,), (2,)], "conv_id bigint")).collect()}
    assert found[1][1:8] == (0, 1, 1, 0, 2, 5, "KDDR")
    assert found[2][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    empty = spark.createDataFrame([], TURNS)
    assert repaired_conversations(empty, empty.select("conv_id")).collect() == []


def test_long_stretches_take_linear_space():
    codes = "".join(random.Random(4).choices("ABCDEFGHI", k=20_000))
    states, cost = turn_repair.states([turn_repair.table(codes)])
    letters = turn_repair.edits(codes, *states)
    price = {"K": 0, "D": 2, "U": 1, "A": 1}
    cut_off = sum(5 for code, e in zip(codes, letters) if e != "D" and (ord(code) - 65) % 3 == turn_repair.CUT_OFF)
    assert sum(map(price.get, letters)) + cut_off == cost
