"""Plan shape: built-in expressions only, pushed-down filters, bounded windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import graph as graph_ops
from tessera.operators.order import with_position
from tessera.plans import corpus, graph, stations


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [corpus.tfidf_ranking, corpus.tfidf_top_terms_per_doc, corpus.document_stats, graph.adjacency_list,
     graph.node_degrees, stations.station_listing],
)
def test_no_python_in_plan(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_listing_filter_reaches_the_scan(spark, data_root):
    plan = _plan(corpus.corpus_size(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,file)]" in plan


def test_preamble_filter_reaches_the_scan(spark, data_root):
    plan = _plan(stations.skip_preamble(spark, f"{data_root}/sf0.001"))
    assert "GreaterThan(line_no,22)" in plan


def test_only_needed_columns_are_read(spark, data_root):
    plan = _plan(corpus.corpus_size(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<path:string,kind:string>" in plan


def test_top_terms_limit_runs_before_the_shuffle(spark, data_root):
    plan = _plan(corpus.tfidf_top_terms_per_doc(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_number_every_row_in_order(spark, reuse):
    rows = spark.range(2_000_000, numPartitions=6).select((F.xxhash64("id") % 5000).alias("key"), "id", F.lit("x").alias("more"), F.rand(1).alias("noise"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = with_position(rows, [F.desc("key"), F.asc("id")])
        last = Window.partitionBy((F.col("position") / 20_000).cast("int")).orderBy("position")
        before = F.lag(F.struct(-F.col("key"), "id")).over(last)
        wrong = F.coalesce((before >= F.struct(-F.col("key"), F.col("id"))).cast("int"), F.lit(0))
        found = got.withColumn("wrong", wrong).agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position"), F.sum("wrong")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (2_000_000, 2_000_000, 1, 2_000_000, 0)


def test_pagerank_rounds_reuse_partitioning(spark, data_root):
    edges = graph.edges(spark, f"{data_root}/sf0.001")
    prepared = graph_ops.prepare_links(edges)
    r0 = graph_ops.checkpoint_store(0, prepared.initial_ranks())
    two = graph_ops.pagerank_step(prepared, graph_ops.pagerank_step(prepared, r0))
    plan = two._jdf.queryExecution().executedPlan().toString()
    # Planner-added exchanges: round-0 ranks to their senders, then ranks to the links and shares to their targets in each round.
    assert plan.count("ENSURE_REQUIREMENTS") == 5
    assert "InMemoryTableScan" in plan
    prepared.release()
