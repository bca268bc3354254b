"""Pointer chains and connected components against brute-force answers."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from dedupkit.operators import graph


def brute_chains(pointers: dict[int, int]) -> dict[int, tuple]:
    out = {}
    for start in pointers:
        seen, cur, hops = {start}, pointers[start], 1
        while cur in pointers:
            if cur in seen:
                cur, hops = None, None
                break
            seen.add(cur)
            cur, hops = pointers[cur], hops + 1
        out[start] = (cur, hops)
    return out


def brute_components(links: list[tuple[int, str]]) -> dict[int, int]:
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_attr: dict[str, list[int]] = {}
    for n, a in links:
        parent.setdefault(n, n)
        by_attr.setdefault(a, []).append(n)
    for nodes in by_attr.values():
        for other in nodes[1:]:
            ra, rb = find(nodes[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_chain_cycle_and_missing_target(spark):
    pointers = {1: 2, 2: 3, 3: 4, 10: 11, 11: 10, 12: 10, 20: 99}
    df = spark.createDataFrame(list(pointers.items()), "node long, target long")
    got = {r["node"]: (r["survivor"], r["hops"]) for r in graph.follow_pointers(df).collect()}
    assert got == {1: (4, 3), 2: (4, 2), 3: (4, 1), 10: (None, None), 11: (None, None), 12: (None, None), 20: (99, 1)}


def test_long_chain_resolves(spark):
    pointers = {i: i + 1 for i in range(300)}
    df = spark.createDataFrame(list(pointers.items()), "node long, target long")
    got = {r["node"]: (r["survivor"], r["hops"]) for r in graph.follow_pointers(df).collect()}
    assert got == brute_chains(pointers)


@settings(max_examples=5, deadline=None)
@given(st.dictionaries(st.integers(0, 30), st.integers(0, 40), min_size=1, max_size=25))
def test_random_pointers(spark, pointers):
    pointers = {k: v for k, v in pointers.items() if k != v}
    if not pointers:
        return
    df = spark.createDataFrame(list(pointers.items()), "node long, target long")
    got = {r["node"]: (r["survivor"], r["hops"]) for r in graph.follow_pointers(df).collect()}
    assert got == brute_chains(pointers)


def test_components_chain_through_values(spark):
    links = [(1, "e:a"), (2, "e:a"), (2, "p:1"), (3, "p:1"), (4, "e:b"), (5, "e:c"), (5, "e:d"), (6, "e:d")]
    df = spark.createDataFrame(links, "node long, attr string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


def test_random_components(spark):
    rng = random.Random(7)
    links = [(rng.randrange(60), f"v{rng.randrange(45)}") for _ in range(90)]
    df = spark.createDataFrame(links, "node long, attr string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert got == brute_components(links)


def test_long_chain_of_links_settles(spark):
    # A chain 0-1-2-...-299 where neighbours share one value.
    links = [(i, f"v{i}") for i in range(300)] + [(i + 1, f"v{i}") for i in range(299)]
    df = spark.createDataFrame(links, "node long, attr string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert set(got.values()) == {0} and len(got) == 300


def test_nodes_without_values_are_their_own_component(spark):
    links = [(1, "v"), (2, "v"), (3, None), (3, None), (4, None)]
    df = spark.createDataFrame(links, "node long, attr string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}
