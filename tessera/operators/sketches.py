"""Approximate counting with bounded error.

Sketches are built per task and merged, so their memory does not grow with
the data: HyperLogLog for distinct counts and a count-min table for document
frequencies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog size: 2^14 buckets, about 0.8 % standard error.
HLL_LG_K = 14


def distinct_nodes(edges: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: ``est_nodes, est_senders, est_receivers``.

    Two sketches are built in one pass; the node estimate is their union.
    """
    sketches = edges.agg(
        F.hll_sketch_agg("src", lg_k).alias("s"), F.hll_sketch_agg("dst", lg_k).alias("d")
    )
    return sketches.select(
        F.hll_sketch_estimate(F.hll_union("s", "d")).alias("est_nodes"),
        F.hll_sketch_estimate("s").alias("est_senders"),
        F.hll_sketch_estimate("d").alias("est_receivers"),
    )


def distinct_terms(tokens: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``doc_id, est_terms`` per document, plus a row with NULL ``doc_id`` for the corpus.

    The corpus estimate is the union of the per-document sketches, so tokens
    are read once.
    """
    per_doc = tokens.groupBy("doc_id").agg(F.hll_sketch_agg("term", lg_k).alias("s"))
    docs = per_doc.select("doc_id", F.hll_sketch_estimate("s").alias("est_terms"))
    whole = per_doc.agg(F.hll_union_agg("s").alias("s")).select(
        F.lit(None).cast("string").alias("doc_id"), F.hll_sketch_estimate("s").alias("est_terms")
    )
    return docs.unionByName(whole)


def count_min_doc_frequency(counts: DataFrame, n_docs: Column, epsilon: float = 0.001, delta: float = 0.01) -> DataFrame:
    """``term, est_df, est_idf`` from a count-min table of (document, term) pairs.

    With width ``ceil(e / epsilon)`` and depth ``ceil(ln(1 / delta))``, every
    estimate is at least the true df and, with probability ``1 - delta``, at
    most ``df + epsilon * P`` (P = number of pairs). The table has
    width x depth cells, a fixed size, so it is broadcast to the terms.
    Estimates are capped at N.
    """
    width = math.ceil(math.e / epsilon)
    depth = math.ceil(math.log(1 / delta))
    rows = F.sequence(F.lit(0), F.lit(depth - 1))

    def cell(term: Column, row: Column) -> Column:
        return F.pmod(F.xxhash64(term, row), F.lit(width))

    hashed = counts.select("term", F.explode(rows).alias("row")).select("row", cell(F.col("term"), F.col("row")).alias("cell"))
    table = hashed.groupBy("row", "cell").agg(F.count("*").alias("c"))
    terms = counts.select("term").distinct()
    probes = terms.select("term", F.explode(rows).alias("row")).select("term", "row", cell(F.col("term"), F.col("row")).alias("cell"))
    est = probes.join(F.broadcast(table), ["row", "cell"]).groupBy("term").agg(F.min("c").alias("c"))
    est_df = F.least(F.col("c"), n_docs.cast("bigint"))
    return est.select("term", est_df.alias("est_df")).select(
        "term", "est_df", F.log10(n_docs.cast("double") / F.col("est_df")).alias("est_idf")
    )
