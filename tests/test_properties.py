"""Random small inputs against plain-Python versions of the same rules."""

import math
import re
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import graph, text

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

nodes = st.sampled_from(["a", "b", "c", "01", "1", "z"])
edge_lists = st.lists(st.tuples(nodes, nodes), min_size=1, max_size=12)
# "K\u212aelvin" is an ASCII K, then the Kelvin sign (a separator), then "elvin".
words = st.sampled_from(["Fox", "fox", "hen's", "café", "RED", "a-b", "42", "", "K\u212aelvin"])
doc_texts = st.lists(st.lists(words, max_size=6).map(" ".join), min_size=1, max_size=4)


def _brute_pagerank(pairs, rounds, d=0.85):
    out_deg = Counter(u for u, _ in pairs)
    ranks = {u: 1.0 for u in out_deg}
    for _ in range(rounds):
        shares = defaultdict(float)
        got = set()
        for u, v in pairs:
            if u in ranks:
                shares[v] += ranks[u] / out_deg[u]
                got.add(v)
        ranks = {v: (1 - d) + d * shares[v] for v in got}
    return ranks


@SETTINGS
@given(pairs=edge_lists)
def test_pagerank_matches_brute_force(spark, pairs):
    e = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: r.rank for r in graph.pagerank(e, iterations=5).collect()}
    want = _brute_pagerank(pairs, 5)
    assert got.keys() == want.keys()
    for node, rank in want.items():
        assert math.isclose(got[node], rank, rel_tol=1e-9)


@SETTINGS
@given(texts=doc_texts)
def test_tfidf_matches_brute_force(spark, texts):
    rows = [(f"d{i}", t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    n = len(rows)
    got = {(r.doc_id, r.term): r.tfidf for r in text.tfidf(docs, n).collect()}
    counts = {d: Counter(w.lower() for w in re.findall("[A-Za-z]+", t)) for d, t in rows}
    df = Counter(term for c in counts.values() for term in c)
    want = {
        (d, term): (k / sum(c.values())) * math.log10(n / df[term])
        for d, c in counts.items() for term, k in c.items()
    }
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-15)


def test_results_do_not_depend_on_partitioning(spark):
    pairs = [(str(i % 7), str((i * 3) % 11)) for i in range(60)]
    one = spark.createDataFrame(pairs, "src string, dst string").coalesce(1)
    many = one.repartition(7)
    a = {r.node: r.rank for r in graph.pagerank(one, 6).collect()}
    b = {r.node: r.rank for r in graph.pagerank(many, 6).collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=1e-12) for k in a)
    docs = spark.createDataFrame([(f"d{i % 5}", f"w{i % 13} w{i % 3}") for i in range(40)], "doc_id string, text string")
    x = sorted(text.tfidf(docs.coalesce(1), 5).collect())
    y = sorted(text.tfidf(docs.repartition(6), 5).collect())
    assert [r[:3] for r in x] == [r[:3] for r in y]
    assert all(math.isclose(p.tfidf, q.tfidf, rel_tol=1e-12, abs_tol=1e-15) for p, q in zip(x, y))
