"""Communities against planted groups and a plain search on the same links."""

import random

import pytest
from tessera.plans import graph


def _links(pairs):
    return {(min(a, b), max(a, b)) for a, b in pairs if a is not None and b is not None and a != b}


def _modularity(links, group):
    inside, degree = 0, {}
    for a, b in links:
        inside += group[a] == group[b]
        for node in (a, b):
            degree[group[node]] = degree.get(group[node], 0) + 1
    return inside / len(links) - sum((d / (2 * len(links))) ** 2 for d in degree.values())


def _plain_search(links):
    """Nodes move one at a time, then groups do, as long as modularity rises."""
    order, twice = random.Random(5), 2 * len(links)
    near = {}
    for a, b in links:
        near.setdefault(a, {})[b] = near.setdefault(b, {})[a] = 1
    place, rising = {n: n for n in near}, True
    while rising:
        degree = {n: sum(w.values()) for n, w in near.items()}
        group, total, rising, moving = {n: n for n in near}, dict(degree), False, True
        while moving:
            moving = False
            for node in order.sample(sorted(near), len(near)):
                old = group[node]
                total[old] -= degree[node]
                into = {old: 0}
                for other, w in near[node].items():
                    if other != node:
                        into[group[other]] = into.get(group[other], 0) + w
                gain = {g: w - degree[node] * total[g] / twice for g, w in into.items()}
                new = max(gain, key=lambda g: (gain[g], g))
                if gain[new] <= gain[old] + 1e-9:
                    new = old
                group[node] = new
                total[new] += degree[node]
                moving |= new != old
            rising |= moving or len(set(group.values())) < len(near)
        merged = {}
        for a, others in near.items():
            for b, w in others.items():
                row = merged.setdefault(group[a], {})
                row[group[b]] = row.get(group[b], 0) + w
        near, place = merged, {n: group[g] for n, g in place.items()}
    return place


def _check_names(rows):
    members = {}
    for node, community, _ in rows:
        members.setdefault(community, []).append(node)
    assert all(min(found) == name for name, found in members.items())
    assert all(n == len(members[community]) for _, community, n in rows)


def test_stored_graph_is_grouped_as_well_as_by_a_plain_search(spark, data_root):
    tables = f"{data_root}/sf0.001"
    links = _links(map(tuple, graph.edges(spark, tables).collect()))
    rows = [tuple(r) for r in graph.communities(spark, tables).collect()]
    _check_names(rows)
    assert _modularity(links, {node: c for node, c, _ in rows}) >= 0.9 * _modularity(links, _plain_search(links))
