"""Every per-table job equals its DuckDB statement on the stored tables."""

import pytest

from compare import duck, same_rows
from tessera.plans import graph, jobs

# Thirty rounds each: checked on the smallest tables.
ITERATIVE = [
    (graph.pagerank, graph.PAGERANK_SQL),
    (graph.pagerank_history, graph.RANK_HISTORY_SQL),
    (graph.pagerank_ranking, graph.PAGERANK_RANKING_SQL),
    (graph.pagerank_top, graph.PAGERANK_TOP_SQL),
    (graph.ranked_nodes_per_round, graph.RANKED_NODES_PER_ROUND_SQL),
    (jobs.pagerank_job, graph.PAGERANK_RANKING_SQL),
    (jobs.tfidf_job, jobs.TFIDF_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", ITERATIVE, ids=[f.__name__ for f, _ in ITERATIVE])
def test_iterative_matches_sql(spark, data_root, query, sql):
    tables = f"{data_root}/sf0.001"
    ok, msg = same_rows(query(spark, tables).collect(), duck(tables, sql), rel=1e-7)
    assert ok, msg


def _odd(data_root):
    import os

    candidate = os.path.join(data_root, "odd")
    return candidate if os.path.isdir(candidate) else pytest.skip("no odd tables")
