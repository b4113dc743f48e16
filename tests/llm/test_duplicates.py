"""Exact and near duplicates against brute force."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from logwarden.llm import exact_dedup, near_dedup

ODD_ROWS = [(901, None), (902, ""), (903, " \t\n"), (904, "one"), (905, "ONE"), (None, "one"), (None, None), (904, "one")]


def made_up_texts(seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows, number = list(ODD_ROWS), 0
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(3, 120))
        for _ in range(rng.randint(1, 8)):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.02, 0.05, 0.1]) else w for w in base]
            rows.append((number, rng.choice([" ", "  ", "\n"]).join(copy)))
            number += 1
    return rows


def test_exact_groups(docs):
    rows = made_up_texts()
    digest = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    groups = defaultdict(list)
    for i, t in rows:
        groups[digest(t)].append(i)
    smallest = {d: min((i for i in ids if i is not None), default=None) for d, ids in groups.items()}
    want = sorted((str(i), str(smallest[digest(t)]), len(groups[digest(t)]), digest(t)) for i, t in rows)
    found = exact_dedup.exact_duplicates(docs(rows)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_one_row_of_each_text_stays(docs):
    table = docs([(1, "a b"), (2, "a  b"), (3, "c"), (3, "c"), (4, None)])
    left = exact_dedup.without_exact_duplicates(table)
    assert left.columns == table.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]


def test_shared_and_missing_ids_lose_no_text(docs):
    rows = [(1, "a b"), (5, "a b"), (5, "f"), (None, "a b"), (None, "d"), (None, "d"), (None, "e"), (7, "e"), (8, "")]
    left = exact_dedup.without_exact_duplicates(docs(rows)).collect()
    assert sorted((str(r.doc_id), r.text) for r in left) == [("1", "a b"), ("5", "f"), ("7", "e"), ("8", ""), ("None", "d")]


def test_merge_of_many_runs(docs):
    table = docs([(i, str(i % 7)) for i in range(200)]).repartition(9)
    merged = exact_dedup.smallest_ids(exact_dedup.text_digests(table), runs=30, fan=3).collect()
    assert sorted((r.keep_id, r.group_size) for r in merged) == [(i, len(range(i, 200, 7))) for i in range(7)]


@pytest.fixture
def small_batches(spark):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "10")
    yield
    spark.conf.set(size, before)


def test_copies_across_batches(docs, small_batches):
    found = exact_dedup.exact_duplicates(docs([(i, str(i % 7)) for i in range(200)]).coalesce(1)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [(i, i % 7, len(range(i % 7, 200, 7))) for i in range(200)]


def test_one_row_stays_across_batches(docs, small_batches):
    left = exact_dedup.without_exact_duplicates(docs([(i, str(i % 7)) for i in range(200)]).coalesce(1)).collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(i, str(i)) for i in range(7)]


def brute_components(rows, size, percent):
    sets = defaultdict(list)
    for i, t in rows:
        words = (t or "").lower().split()
        if i is not None:
            sets[i].append(set(zip(*[words[k:] for k in range(size)])) if len(words) >= size else {tuple(words)} - {()})
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sets, 2):
        for x in sets[a]:
            for y in sets[b]:
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    i, j = root(a), root(b)
                    parent[max(i, j)] = min(i, j)
    return {i: root(i) for i in sets}


def test_near_groups(docs):
    rows = made_up_texts(2)
    for size in (2, 5):
        found = near_dedup.near_duplicates(docs(rows), size).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == brute_components(rows, size, 80)
        assert all(r.component_id is None and r.kept for r in found if r.doc_id is None)


def test_block_comparison_finds_links_beyond_the_anchor(spark):
    """Made-up sets: the anchor 1 resembles no other, while 2, 3 and 4 form a chain."""
    sets = {1: range(100), 2: range(40, 140), 3: range(45, 145), 4: range(50, 150)}
    table = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "doc_id bigint, set array<bigint>")
    members = spark.createDataFrame([(9, i, 100) for i in sets], "key bigint, doc_id bigint, n bigint")
    for block in (1, 200):
        found = {r.node: r.component for r in near_dedup._settle(members, table, 80, block).collect()}
        assert found == {2: 2, 3: 2, 4: 2}


def test_empty_tables(docs):
    assert exact_dedup.exact_duplicates(docs([])).count() == 0
    assert near_dedup.near_duplicates(docs([])).count() == 0
