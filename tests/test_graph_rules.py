"""PageRank rules on small hand-made graphs."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph

# Ranks per round of the graph below; a missing node has no rank.
EXPECTED = {
    0: {"s": 1.0, "m": 1.0, "a": 1.0, "b": 1.0, "z": 1.0},
    1: {"m": 1.0, "a": 1.85, "b": 0.716667, "d": 0.433333, "z": 1.0},
    2: {"a": 1.609167, "b": 1.198333, "d": 0.674167, "z": 1.0},
    3: {"a": 1.168583, "b": 1.061861, "d": 0.605931, "z": 1.0},
    30: {"a": 0.535409, "b": 0.453403, "d": 0.301702, "z": 1.0},
}


@pytest.fixture
def edges(spark):
    # A node with no in-edge (s), a cascading drop (m), a repeated edge,
    # a node with no out-edge (d) and a self-loop (z).
    pairs = [("s", "m"), ("m", "a"), ("a", "b"), ("a", "b"), ("a", "d"), ("b", "a"), ("z", "z")]
    return spark.createDataFrame(pairs, "src string, dst string")


def _as_dict(df):
    return {r.node: r.rank for r in df.collect()}


def _check(got, want):
    assert set(got) == set(want)
    for node, rank in want.items():
        assert got[node] == pytest.approx(rank, abs=1e-6)


def test_history_matches_hand_computed_rounds(edges):
    hist = graph.pagerank_history(edges, iterations=30)
    for k, want in EXPECTED.items():
        _check(_as_dict(hist.filter(F.col("iteration") == k)), want)


def test_final_ranks(edges):
    _check(_as_dict(graph.pagerank(edges, 30)), EXPECTED[30])


def test_chain_runs_dry(spark):
    chain = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    hist = graph.pagerank_history(chain, iterations=4)
    per_round = {k: sorted(r.node for r in hist.filter(F.col("iteration") == k).collect()) for k in range(5)}
    assert per_round == {0: ["a", "b"], 1: ["b", "c"], 2: ["c"], 3: [], 4: []}


def test_one_round_equals_adjacency_join_route(edges):
    r0 = graph.initial_ranks(edges)
    via_flat = _as_dict(graph.update_ranks(graph.contributions(edges, r0)))
    joined = graph.attach_ranks(graph.adjacency(edges), r0).filter("targets IS NOT NULL AND rank IS NOT NULL")
    shares = joined.select(F.explode("targets").alias("dst"), (F.col("rank") / F.size("targets")).alias("share"))
    _check(_as_dict(graph.update_ranks(shares)), via_flat)
    _check(via_flat, EXPECTED[1])


def test_salted_senders_give_same_ranks(spark):
    pairs = [("hub", f"n{i}") for i in range(50)] + [(f"n{i}", "hub") for i in range(0, 50, 3)] + [("n1", "n2")]
    e = spark.createDataFrame(pairs, "src string, dst string")
    plain = graph.prepare_links(e)
    salted = graph.prepare_links(e, chunk=7)
    assert salted.senders.filter("n_salt > 1").count() == 1 and plain.senders.filter("n_salt > 1").count() == 0
    r0 = graph.initial_ranks(e)
    _, a, _ = graph.run_pagerank(plain, r0, 10)
    _, b, _ = graph.run_pagerank(salted, r0, 10)
    _check(_as_dict(b), _as_dict(a))


def test_adjacency_keeps_repeats_sorted(edges):
    adj = {r.node: (r.out_degree, r.targets) for r in graph.adjacency(edges).collect()}
    assert adj["a"] == (3, ["b", "b", "d"])
    assert "d" not in adj


def test_degrees_count_self_loops_once_each_way(edges):
    deg = {r.node: (r.out_degree, r.in_degree) for r in graph.node_degrees(edges).collect()}
    assert deg["z"] == (1, 1) and deg["s"] == (1, 0) and deg["d"] == (0, 1) and deg["b"] == (1, 2)


def test_converged_stops_on_fixed_point(spark):
    cycle = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string")
    got = graph.pagerank_converged(cycle).collect()
    assert {r.node: r.rank for r in got} == {"a": 1.0, "b": 1.0, "c": 1.0}
    assert {r.rounds for r in got} == {1}


def test_bounded_ranks_within_one_percent(edges):
    exact = _as_dict(graph.pagerank(edges, 30))
    approx = _as_dict(graph.pagerank_bounded(edges, 30))
    assert set(exact) == set(approx)
    for node, rank in exact.items():
        assert approx[node] == pytest.approx(rank, rel=0.01)
