"""Distances and the parts around the core against plain walks."""

import random

import pytest
from tessera.plans import graph


def _edges(spark, pairs):
    return spark.createDataFrame(pairs + [(None, "x"), ("y", None)], "src string, dst string")


def _levels(pairs):
    """Per node the number of nodes within 0, 1, 2, ... steps before it, by bits."""
    nodes = sorted({n for pair in pairs for n in pair})
    bits = {n: 1 << i for i, n in enumerate(nodes)}
    links = {(a, b) for a, b in pairs if a != b}
    counts = {n: [1] for n in nodes}
    while True:
        now = dict(bits)
        for a, b in links:
            now[b] |= bits[a]
        if now == bits:
            return counts
        bits = now
        for n in nodes:
            counts[n].append(bits[n].bit_count())


def _closeness(pairs):
    found = {}
    for node, counts in _levels(pairs).items():
        near = sum((b - a) / step for step, (a, b) in enumerate(zip(counts, counts[1:]), 1))
        found[node] = (counts[-1] - 1, near)
    return found


def _ahead(pairs, starts):
    seen, stack = set(starts), list(starts)
    while stack:
        node = stack.pop()
        new = {b for a, b in pairs if a == node} - seen
        seen |= new
        stack += new
    return seen


def _parts(pairs):
    nodes, back = {n for pair in pairs for n in pair}, [(b, a) for a, b in pairs]
    sets = {frozenset(_ahead(pairs, [n]) & _ahead(back, [n])) for n in nodes}
    core = min(sets, key=lambda s: (-len(s), min(s)))
    after, before = _ahead(pairs, core) - core, _ahead(back, core) - core
    from_in, to_out = _ahead(pairs, before), _ahead(back, after)
    names = {}
    for n in nodes:
        other = {2: "tube", 1: "tendril", 0: "apart"}[(n in from_in) + (n in to_out)]
        names[n] = "core" if n in core else "in" if n in before else "out" if n in after else other
    return names


def _random_pairs(seed, n_nodes, n_edges):
    pick = random.Random(seed)
    return [(f"n{pick.randrange(n_nodes)}", f"n{pick.randrange(n_nodes)}") for _ in range(n_edges)]


def test_closeness_of_stored_edges_is_near(spark, data_root):
    tables = f"{data_root}/sf0.01"
    expected = _closeness([tuple(r) for r in graph.edges(spark, tables).collect()])
    rows = graph.closeness(spark, tables).collect()
    assert {r.node for r in rows} == set(expected)
    near = 0
    for r in rows:
        n, value = expected[r.node]
        assert (n == 0) == (r.n_reaching == 0) == (r.closeness == 0)
        near += abs(r.n_reaching - n) <= 0.1 * n and abs(r.closeness - value) <= 0.1 * value
    assert near >= 0.95 * len(rows)
