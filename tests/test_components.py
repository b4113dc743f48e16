"""Connected components against union-find, and long chains in few rounds."""

import random

from logwarden.operators import components
from logwarden.operators.components import connected_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def found(spark, links):
    df = spark.createDataFrame(links, "a bigint, b bigint")
    return {r.node: r.component for r in connected_components(df, "a", "b").collect()}


def test_random_links_repeats_loops_and_nulls(spark):
    rng = random.Random(5)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(7, 7), (8, 9), (8, 9)]
    assert found(spark, links + [(1, None), (None, None)]) == union_find(links)


def test_no_links(spark):
    assert found(spark, []) == {}


def test_chain_in_hard_order_takes_few_rounds(spark, monkeypatch):
    cuts = []
    original = components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df: cuts.append(1) or original(df))
    order = [1, *range(800, 1, -1)]
    assert set(found(spark, list(zip(order, order[1:]))).values()) == {1}
    assert len(cuts) <= 30
