"""Graph jobs over the stored edge files (``edge_lines``).

Edges are parsed as exact text ids; comments and lines without two non-empty
tab-separated fields are dropped; repeats and self-loops are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import components, graph, reach, sketches, structure
from tessera.operators import communities as groups
from tessera.operators.order import top_k
from tessera.operators.skew import spread_join
from tessera.plans.quarantine import run_edge_validation_job
from tessera.plans.storage import scratch_path
from tessera.plans.tables import table
from tessera.sources.edges import EDGE_VALIDATION_SQL, EDGES_SQL, parse_edges

ITERATIONS = 30
DAMPING = 0.85


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst`` of every edge line."""
    return parse_edges(table(spark, tables_dir, "edge_lines"))


def edge_list_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst``."""
    return edges(spark, tables_dir)


def edge_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, line, reason`` for every non-comment line; writes usable edges and a quarantine."""
    return run_edge_validation_job(spark, table(spark, tables_dir, "edge_lines"), scratch_path(spark, "edge-check"))


def adjacency_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, out_degree, targets``."""
    return graph.adjacency(edges(spark, tables_dir))


def initial_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, rank`` of round 0."""
    return graph.initial_ranks(edges(spark, tables_dir))


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, component, n_nodes``: the smallest node that edges lead to in either direction, and how many do."""
    parts = components.connected_components(edges(spark, tables_dir), structure.LAST_EDGES).checkpoint()
    sizes = parts.groupBy("component").agg(F.count("*").alias("n_nodes"))
    return spread_join(parts, sizes, "component", "node").select("node", "component", "n_nodes")


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, component, n_nodes, cyclic``: the nodes that can all reach each other, named by the smallest."""
    return structure.strongly_connected_components(edges(spark, tables_dir))


def bow_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, part``: the core of the graph, what leads into it, what it leads to, and what bypasses it."""
    return reach.bow_tie(edges(spark, tables_dir))


def communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, community, n_nodes``: groups of nodes that are linked more among themselves than with the rest."""
    return groups.communities(edges(spark, tables_dir))


def closeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, n_reaching, closeness``: how many nodes lead to a node, and how near they are; both estimated."""
    return reach.closeness(edges(spark, tables_dir))


def clustering_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, n_neighbours, triangles, coefficient``: how many pairs of a node's neighbours are neighbours."""
    return structure.clustering_coefficients(edges(spark, tables_dir))


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, core``: how densely connected the innermost part of the graph is that holds the node."""
    return structure.core_numbers(edges(spark, tables_dir))


def link_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, position, suggested, common``: up to ten nodes to link, by the nodes in between."""
    return structure.link_suggestions(edges(spark, tables_dir), 10)


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, out_degree, in_degree``."""
    return graph.node_degrees(edges(spark, tables_dir))


def out_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``out_degree, n_nodes`` over all nodes, receivers-only nodes at 0."""
    return node_degrees(spark, tables_dir).groupBy("out_degree").agg(F.count("*").alias("n_nodes"))


def top_in_degree(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``position, node, in_degree`` of the ``k`` most-followed nodes."""
    deg = edges(spark, tables_dir).groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("in_degree"))
    best = top_k(deg, [F.desc("in_degree"), F.asc("node")], k, type_name="int")
    return best.select("position", "node", "in_degree")


def approx_distinct_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``est_nodes, est_senders, est_receivers``."""
    return sketches.distinct_nodes(edges(spark, tables_dir))


def _round_one(e: DataFrame) -> DataFrame:
    return graph.update_ranks(graph.contributions(e, graph.initial_ranks(e)), DAMPING)


def pagerank_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, rank`` after one round from the initial ranks."""
    return _round_one(edges(spark, tables_dir))


def link_rank_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lists fully joined with the ranks of round 1: ``node, targets, rank``."""
    e = edges(spark, tables_dir)
    return graph.attach_ranks(graph.adjacency(e), _round_one(e))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, share`` sent from the ranks of round 1."""
    e = edges(spark, tables_dir)
    return graph.contributions(e, _round_one(e))


def rank_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, rank`` of round 2, from the shares of round-1 ranks."""
    e = edges(spark, tables_dir)
    return graph.update_ranks(graph.contributions(e, _round_one(e)), DAMPING)


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, rank`` after 30 rounds."""
    return graph.pagerank(edges(spark, tables_dir), ITERATIONS, DAMPING)


def pagerank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``iteration, node, rank`` for rounds 0 to 30."""
    return graph.pagerank_history(edges(spark, tables_dir), ITERATIONS, DAMPING)


def pagerank_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, rank, position`` after 30 rounds, highest first."""
    return graph.rank_nodes(pagerank(spark, tables_dir))


def pagerank_top(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``position, node, rank``: the ``k`` highest-ranked nodes after 30 rounds."""
    return graph.rank_nodes(pagerank(spark, tables_dir), limit=k).select("position", "node", "rank")


def ranked_nodes_per_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``iteration, n_ranked, rank_sum, max_rank`` for rounds 0 to 30, empty rounds included."""
    hist = pagerank_history(spark, tables_dir)
    per_round = hist.groupBy("iteration").agg(
        F.count("*").alias("n_ranked"), F.sum("rank").alias("rank_sum"), F.max("rank").alias("max_rank")
    )
    rounds = spark.range(ITERATIONS + 1).select(F.col("id").cast("int").alias("iteration"))
    return rounds.join(per_round, "iteration", "left").select(
        "iteration", F.coalesce("n_ranked", F.lit(0)).cast("bigint").alias("n_ranked"), "rank_sum", "max_rank"
    )


def pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, rank, rounds``: rounds until ranks stop changing (epsilon 1e-6, at most 100)."""
    return graph.pagerank_converged(edges(spark, tables_dir), 1e-6, 100, DAMPING)


def approx_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, rank`` within 1 % of the 30-round ranks, stopping early when that is proven."""
    return graph.pagerank_bounded(edges(spark, tables_dir), ITERATIONS, DAMPING, 0.01)


# DuckDB statements stating the same results.
EDGE_LIST_SCAN_SQL = EDGES_SQL
EDGE_VALIDATION_CHECK_SQL = EDGE_VALIDATION_SQL
ADJACENCY_SQL = f"""
SELECT src AS node, count(*) AS out_degree, list(dst ORDER BY dst) AS targets
FROM ({EDGES_SQL}) GROUP BY src
"""
INITIAL_RANKS_SQL = f"SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM ({EDGES_SQL})"
NODE_DEGREES_SQL = f"""
SELECT node, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree FROM (
  SELECT src AS node, 1 AS o, 0 AS i FROM ({EDGES_SQL})
  UNION ALL SELECT dst, 0, 1 FROM ({EDGES_SQL})) GROUP BY node
"""
OUT_DEGREE_DISTRIBUTION_SQL = f"SELECT out_degree, count(*) AS n_nodes FROM ({NODE_DEGREES_SQL}) GROUP BY out_degree"
TOP_IN_DEGREE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, node) AS INTEGER) AS position, node, in_degree
FROM (SELECT dst AS node, count(*) AS in_degree FROM ({EDGES_SQL}) GROUP BY dst)
ORDER BY in_degree DESC, node LIMIT 100
"""
RANK_HISTORY_SQL = f"""
WITH RECURSIVE e AS ({EDGES_SQL}),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src),
r(iteration, node, rank) AS (
  SELECT 0, src, 1.0::DOUBLE FROM deg
  UNION ALL
  SELECT r.iteration + 1, e.dst, 0.15 + 0.85 * sum(r.rank / deg.d)
  FROM r JOIN e ON r.node = e.src JOIN deg ON deg.src = e.src
  WHERE r.iteration < {ITERATIONS}
  GROUP BY r.iteration, e.dst)
SELECT CAST(iteration AS INTEGER) AS iteration, node, rank FROM r
"""
PAGERANK_SQL = f"SELECT node, rank FROM ({RANK_HISTORY_SQL}) WHERE iteration = {ITERATIONS}"
ONE_ROUND_SQL = f"SELECT node, rank FROM ({RANK_HISTORY_SQL}) WHERE iteration = 1"
RANK_UPDATE_SQL = f"SELECT node, rank FROM ({RANK_HISTORY_SQL}) WHERE iteration = 2"
PAGERANK_RANKING_SQL = f"""
SELECT node, rank, row_number() OVER (ORDER BY rank DESC, node) AS position FROM ({PAGERANK_SQL})
"""
PAGERANK_TOP_SQL = f"""
SELECT row_number() OVER (ORDER BY rank DESC, node) AS position, node, rank
FROM ({PAGERANK_SQL}) ORDER BY rank DESC, node LIMIT 100
"""
RANKED_NODES_PER_ROUND_SQL = f"""
SELECT CAST(i.iteration AS INTEGER) AS iteration, count(h.node) AS n_ranked,
       sum(h.rank) AS rank_sum, max(h.rank) AS max_rank
FROM range(0, {ITERATIONS + 1}) i(iteration) LEFT JOIN ({RANK_HISTORY_SQL}) h USING (iteration)
GROUP BY i.iteration
"""
LINK_RANK_JOIN_SQL = f"""
SELECT coalesce(a.node, r.node) AS node, a.targets, r.rank
FROM ({ADJACENCY_SQL}) a FULL JOIN ({ONE_ROUND_SQL}) r ON a.node = r.node
"""
RANK_CONTRIBUTIONS_SQL = f"""
WITH e AS ({EDGES_SQL}), deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)
SELECT e.src, e.dst, r.rank / deg.d AS share
FROM e JOIN deg USING (src) JOIN ({ONE_ROUND_SQL}) r ON r.node = e.src
"""
_HISTORY_100_SQL = RANK_HISTORY_SQL.replace(f"WHERE r.iteration < {ITERATIONS}", "WHERE r.iteration < 100")
PAGERANK_CONVERGED_SQL = f"""
WITH h AS ({_HISTORY_100_SQL}),
k AS (SELECT range AS iteration FROM range(1, 101)),
cmp AS (
  SELECT k.iteration,
    (SELECT count(*) FROM h WHERE h.iteration = k.iteration) AS n_now,
    (SELECT count(*) FROM (SELECT node FROM h WHERE iteration = k.iteration) a
       FULL JOIN (SELECT node FROM h WHERE iteration = k.iteration - 1) b USING (node)
       WHERE a.node IS NULL OR b.node IS NULL) AS unmatched,
    (SELECT max(abs(a.rank - b.rank)) FROM h a JOIN h b ON a.node = b.node
       WHERE a.iteration = k.iteration AND b.iteration = k.iteration - 1) AS max_diff
  FROM k),
stop AS (SELECT coalesce(min(iteration), 100) AS rounds FROM cmp
         WHERE n_now = 0 OR (unmatched = 0 AND max_diff <= 1e-6))
SELECT node, rank, CAST(rounds AS INTEGER) AS rounds FROM h, stop WHERE h.iteration = stop.rounds
"""
_LINKS_SQL = f"SELECT DISTINCT src, dst FROM ({EDGES_SQL}) WHERE src <> dst"
CLUSTERING_SQL = f"""
WITH l AS ({_LINKS_SQL}), b AS (SELECT src, dst FROM l UNION SELECT dst, src FROM l),
n AS (SELECT src AS node, count(*) AS n FROM b GROUP BY src),
t AS (SELECT x.src AS node, count(*) AS triangles FROM b x JOIN b y ON x.src = y.src AND x.dst < y.dst
      JOIN b z ON z.src = x.dst AND z.dst = y.dst GROUP BY x.src)
SELECT e.node, coalesce(n, 0) AS n_neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN n > 1 THEN coalesce(triangles, 0) / (n * (n - 1) / 2) ELSE 0.0 END::DOUBLE AS coefficient
FROM (SELECT src AS node FROM ({EDGES_SQL}) UNION SELECT dst FROM ({EDGES_SQL})) e LEFT JOIN n USING (node) LEFT JOIN t USING (node)
"""
LINK_SUGGESTIONS_SQL = f"""
WITH l AS ({_LINKS_SQL}),
c AS (SELECT a.src AS node, b.dst AS suggested, count(*) AS common FROM l a JOIN l b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY node ORDER BY common DESC, suggested) AS position
      FROM c ANTI JOIN l ON l.src = c.node AND l.dst = c.suggested)
SELECT node, CAST(position AS INTEGER) AS position, suggested, common FROM r WHERE position <= 10
"""
