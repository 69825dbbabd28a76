"""Approximate queries stay within their stated error bounds on the stored tables."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.plans import corpus, graph


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_nodes_within_two_percent(spark, tables):
    est = graph.approx_distinct_nodes(spark, tables).first()
    deg = graph.node_degrees(spark, tables)
    exact = (deg.count(), deg.filter("out_degree > 0").count(), deg.filter("in_degree > 0").count())
    for e, x in zip((est.est_nodes, est.est_senders, est.est_receivers), exact):
        assert abs(e - x) <= 0.02 * x


def test_distinct_terms_per_document(spark, tables):
    est = {r.doc_id: r.est_terms for r in corpus.approx_distinct_terms(spark, tables).collect()}
    stats = {r.doc_id: r.n_terms for r in corpus.document_stats(spark, tables).collect() if r.n_terms > 0}
    exact = dict(stats)
    exact[None] = corpus.corpus_vocabulary(spark, tables).count()
    assert set(est) == set(exact)
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_doc_frequency_overestimate_is_bounded(spark, tables):
    exact = {r.term: r.df for r in corpus.doc_frequency(spark, tables).collect()}
    pairs = corpus.term_counts(spark, tables).count()
    n = corpus.corpus_size(spark, tables).first().n_docs
    est = {r.term: (r.est_df, r.est_idf) for r in corpus.approx_doc_frequency(spark, tables).collect()}
    assert set(est) == set(exact)
    within = 0
    for term, df in exact.items():
        e, idf = est[term]
        assert df <= e <= n
        assert idf == pytest.approx(math.log10(n / e))
        within += e <= df + 0.001 * pairs
    assert within >= 0.99 * len(exact)


def test_top_terms_cover_the_frequent_ones(spark, tables):
    totals = corpus.term_counts(spark, tables).groupBy("term").agg(F.sum("n").alias("t"))
    exact = {r.term: r.t for r in totals.collect()}
    all_tokens = sum(exact.values())
    got = corpus.approx_top_terms(spark, tables).collect()
    assert len(got) <= 100
    names = {r.term for r in got}
    for term, t in exact.items():
        if t > 0.01 * all_tokens:
            assert term in names
    for r in got:
        assert abs(r.est_total - exact[r.term]) <= 0.001 * all_tokens
        assert exact[r.term] >= 0.001 * all_tokens
    keys = [(-r.est_total, r.term) for r in got]
    assert keys == sorted(keys)


def test_bounded_pagerank_within_one_percent(spark, data_root):
    tables = f"{data_root}/sf0.001"
    exact = {r.node: r.rank for r in graph.pagerank(spark, tables).collect()}
    approx = {r.node: r.rank for r in graph.approx_pagerank(spark, tables).collect()}
    assert set(exact) == set(approx)
    for node, rank in exact.items():
        assert approx[node] == pytest.approx(rank, rel=0.01)
