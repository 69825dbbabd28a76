"""Connected components against a plain union of sets."""

import random

from tessera.operators.components import connected_components
from tessera.plans import graph


def expected(edges):
    group = {}
    for a, b in edges:
        joined = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(joined, joined))
    return {n: min(g) for n, g in group.items()}


def test_components(spark):
    pick = random.Random(4)
    path = [(i, i + 1) for i in range(300)]
    star = [(1000, 1001 + i) for i in range(300)]
    edges = path + star + [(pick.randrange(2000, 3000), pick.randrange(2000, 3000)) for _ in range(550)] + [(5000, 5000), (300, 299)]
    df = spark.createDataFrame([*edges, (None, 7), (8, None)], "src long, dst long")
    for last_edges in (1_000_000, 200, 0):
        assert {r.node: r.component for r in connected_components(df, last_edges).collect()} == expected(edges)


def test_text_nodes_and_no_edges(spark):
    df = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d")], "src string, dst string")
    assert {r.node: r.component for r in connected_components(df).collect()} == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d"}
    assert connected_components(df.limit(0)).count() == 0


def test_stored_edges(spark, data_root):
    tables = f"{data_root}/sf0.001"
    want = expected([tuple(r) for r in graph.edges(spark, tables).distinct().collect()])
    sizes = {}
    for component in want.values():
        sizes[component] = sizes.get(component, 0) + 1
    got = graph.connected_components(spark, tables).collect()
    assert {r.node: (r.component, r.n_nodes) for r in got} == {n: (c, sizes[c]) for n, c in want.items()}
