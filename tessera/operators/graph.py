"""PageRank and degree operators over directed edge lists (``src, dst``).

The PageRank variant here follows the edge-list jobs it replaces:

* round 0 gives rank 1.0 to every node with an out-edge (not 1/N);
* in round k every edge (u, v) whose sender u was ranked in round k-1 carries
  ``rank(u) / out_degree(u)``, out-degree counting repeated edges and
  self-loops;
* v is ranked in round k only if it receives a share, with
  ``(1 - d) + d * sum(shares)``. Nodes that receive nothing drop out and send
  nothing afterwards, so a node is ranked in round k exactly when a walk of k
  edges ends at it. Ranks are not normalised.

The loop runs over a flat link table built once: one row per distinct
(src, dst) with its weight ``multiplicity / out_degree``, checkpointed, then
cached hash-partitioned on the sender and a salt. A sender has one salt for every
``SENDER_CHUNK`` targets, so the links of a node with very many targets are spread
over many tasks. In a round only ranks and shares move: each rank goes to the
salts of its node, and the shares are summed by target.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.cache import cache_partitioned
from tessera.operators.order import top_k, with_position
from tessera.operators.skew import spread_join
from tessera.plans.storage import checkpoint_dir, scratch_path

# Distinct targets of one sender in a task's share of its links.
SENDER_CHUNK = 100_000
# Rounds between checks of the early-stopping bound.
CHECK_EVERY = 3
# Rounds between lineage cuts when only the final ranks are kept.
STORE_EVERY = 3


def _base(damping: float) -> float:
    return round(1.0 - damping, 15)


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """``src, dst, m``: each distinct edge with its number of repeats."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("m"))


def adjacency(edges: DataFrame) -> DataFrame:
    """Out-neighbours of each sender: ``node, out_degree, targets``.

    ``targets`` is sorted by code points with one entry per edge. Repeats are
    counted before grouping, so the collected list holds distinct targets.
    """
    return adjacency_from_counts(edge_multiplicity(edges))


def adjacency_from_counts(mult: DataFrame) -> DataFrame:
    """``adjacency`` from distinct edges with multiplicity (``src, dst, m``)."""
    pairs = mult.groupBy("src").agg(
        F.sort_array(F.collect_list(F.struct("dst", F.col("m").cast("int").alias("m")))).alias("p")
    )
    targets = F.flatten(F.transform("p", lambda x: F.array_repeat(x["dst"], x["m"])))
    degree = F.aggregate("p", F.lit(0).cast("bigint"), lambda acc, x: acc + x["m"])
    return pairs.select(F.col("src").alias("node"), degree.alias("out_degree"), targets.alias("targets"))


def initial_ranks(edges: DataFrame) -> DataFrame:
    """Round 0: ``node, rank`` = 1.0 for every distinct sender."""
    return edges.select(F.col("src").alias("node")).distinct().select("node", F.lit(1.0).alias("rank"))


def attach_ranks(adj: DataFrame, ranks: DataFrame) -> DataFrame:
    """Full outer join of adjacency lists and ranks: ``node, targets, rank``."""
    return adj.select("node", "targets").join(ranks.select("node", "rank"), "node", "full")


def out_degrees(edges: DataFrame) -> DataFrame:
    """``src, out_degree`` for every sender."""
    return edges.groupBy("src").agg(F.count("*").alias("out_degree"))


def contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Shares sent along every edge by ranked senders: ``src, dst, share``.

    A repeated edge gives repeated rows; unranked senders send nothing.
    """
    ranked = ranks.select(F.col("node").alias("src"), "rank")
    per_edge = out_degrees(edges).join(ranked, "src").select("src", (F.col("rank") / F.col("out_degree")).alias("share"))
    return spread_join(edges.select("src", "dst"), per_edge, "src", "dst")


def update_ranks(contribs: DataFrame, damping: float = 0.85) -> DataFrame:
    """New rank of every receiver: ``(1 - d) + d * sum(share)``."""
    return contribs.groupBy("dst").agg(
        (F.lit(_base(damping)) + F.lit(damping) * F.sum("share")).alias("rank")
    ).withColumnRenamed("dst", "node")


def node_degrees(edges: DataFrame) -> DataFrame:
    """``node, out_degree, in_degree`` for every node seen as sender or receiver."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("node").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree")
    )


@dataclass
class Links:
    """The static part of a PageRank run.

    ``links``: ``src, salt, dst, weight``, cached hash-partitioned on (src, salt).
    ``senders``: ``src, n_salt``, cached hash-partitioned on src, as the ranks are.
    """

    links: DataFrame
    senders: DataFrame

    def initial_ranks(self) -> DataFrame:
        """Round 0: 1.0 for every sender."""
        return self.senders.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))

    def release(self) -> None:
        """Drop the cached tables once the rounds are stored."""
        self.links.unpersist()
        self.senders.unpersist()


def prepare_links(edges: DataFrame, chunk: int = SENDER_CHUNK) -> Links:
    """Build the link tables once, partitioned for the per-round join."""
    return prepare_counted_links(edge_multiplicity(edges), chunk)


def prepare_counted_links(mult: DataFrame, chunk: int = SENDER_CHUNK) -> Links:
    """``prepare_links`` from distinct edges with multiplicity (``src, dst, m``)."""
    checkpoint_dir(mult.sparkSession)
    senders = mult.groupBy("src").agg(F.sum("m").alias("out_degree"), F.count("*").alias("n_targets"))
    senders = senders.select("src", "out_degree", F.ceil(F.col("n_targets") / chunk).cast("int").alias("n_salt"))
    salt = F.pmod(F.xxhash64("dst"), F.col("n_salt")).cast("int").alias("salt")
    weight = (F.col("m") / F.col("out_degree")).alias("weight")
    links = spread_join(mult.select("src", "dst", "m"), senders, "src", "dst").select("src", salt, "dst", weight)
    # Stored reliably; a lost cached partition is rebuilt from these files, not from the edge scan.
    return Links(
        cache_partitioned(links.checkpoint(), ["src", "salt"]),
        cache_partitioned(senders.select("src", "n_salt").checkpoint(), ["src"]),
    )


def pagerank_step(prepared: Links, ranks: DataFrame, damping: float = 0.85) -> DataFrame:
    """One round: the ranks of round k from those of round k-1 (``node, rank``).

    Ranks that come straight from the previous round's aggregation are already
    partitioned on the node, so they meet the senders without moving.
    """
    ranked = ranks.select(F.col("node").alias("src"), "rank").join(prepared.senders.hint("shuffle_hash"), "src")
    salted = ranked.select("src", "rank", F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt"))
    # The hash tables hold the few ranks, and the many links are only read past them.
    shares = prepared.links.join(salted.hint("shuffle_hash"), ["src", "salt"])
    return update_ranks(shares.select("dst", (F.col("rank") * F.col("weight")).alias("share")), damping)


def cache_ranks(ranks: DataFrame) -> DataFrame:
    """Cache one round's ranks with their node partitioning, for the next round's join.

    The cache fills when the round is first computed (for instance by writing it).
    """
    return cache_partitioned(ranks, None, materialize=False)


def checkpoint_store(k: int, ranks: DataFrame) -> DataFrame:
    """Default round store: a reliable checkpoint in the session's checkpoint folder."""
    return ranks.checkpoint(eager=True)


def run_pagerank(
    prepared: Links,
    ranks: DataFrame,
    iterations: int = 30,
    damping: float = 0.85,
    start: int = 0,
    store: Callable[[int, DataFrame], DataFrame] = checkpoint_store,
    stop: Callable[[int, DataFrame, DataFrame], bool] | None = None,
    store_every: int = 1,
) -> tuple[int, DataFrame, DataFrame]:
    """Run rounds ``start + 1`` to ``iterations`` from the ranks of round ``start``.

    ``store(k, ranks)`` materializes round k and returns the stored table; it
    runs every ``store_every`` rounds and for the last round, and the rounds in
    between stay part of the lazy plan. ``stop(k, previous, current)`` may end
    the run early (it needs ``store_every=1``). Returns the last round number,
    its ranks and those of the round before. Earlier rounds are let go, so that Spark can remove their files.
    The Python driver only counts rounds; ranks stay on the executors.
    """
    previous = current = ranks
    k = start
    while k < iterations:
        k += 1
        nxt = pagerank_step(prepared, current, damping)
        if k % store_every == 0 or k == iterations:
            nxt = store(k, nxt)
        done = stop is not None and stop(k, current, nxt)
        previous, current = current, nxt
        if done:
            break
    return k, current, previous


def compare_rounds(previous: DataFrame, current: DataFrame) -> tuple[int, float, float, int]:
    """(nodes ranked in only one round, largest change, largest relative change, ranked now)."""
    both = previous.select("node", F.col("rank").alias("a")).join(
        current.select("node", F.col("rank").alias("b")), "node", "full"
    )
    diff = F.abs(F.col("a") - F.col("b"))
    row = both.agg(
        F.sum(F.when(F.col("a").isNull() | F.col("b").isNull(), 1).otherwise(0)).alias("unmatched"),
        F.max(diff).alias("max_diff"),
        F.max(diff / F.least("a", "b")).alias("max_share"),
        F.count("b").alias("n_now"),
    ).first()
    return int(row["unmatched"] or 0), float(row["max_diff"] or 0.0), float(row["max_share"] or 0.0), int(row["n_now"])


def pagerank(edges: DataFrame, iterations: int = 30, damping: float = 0.85) -> DataFrame:
    """Ranks after ``iterations`` rounds: ``node, rank`` (ranked nodes only)."""
    prepared = prepare_links(edges)
    r0 = checkpoint_store(0, prepared.initial_ranks())
    _, ranks, _ = run_pagerank(prepared, r0, iterations, damping, store_every=STORE_EVERY)
    prepared.release()
    return ranks


class CachedRounds:
    """Round store that continues from cached rounds, which keep their node partitioning.

    The next round's join, and a comparison of two consecutive rounds, then
    move no ranks. Every ``reread`` rounds the loop continues from a reliable
    checkpoint instead, which bounds the lineage a lost cache block is rebuilt
    from. With ``save`` every round is written and read back by it, as ``save(k, ranks)``.
    """

    def __init__(self, reread: int = 3, save: Callable[[int, DataFrame], DataFrame] | None = None):
        self.reread = reread
        self.save = save
        self._cached: list[DataFrame] = []

    def __call__(self, k: int, ranks: DataFrame) -> DataFrame:
        kept = cache_ranks(ranks)
        if self.save:
            saved = self.save(k, kept)
        else:
            saved = kept.checkpoint(eager=True) if k % self.reread == 0 else None
        # Rounds before the previous one are no longer read by the loop.
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        self._cached.append(kept)
        return saved if k % self.reread == 0 else kept

    def release(self) -> None:
        for c in self._cached:
            c.unpersist()
        self._cached.clear()


def pagerank_history(edges: DataFrame, iterations: int = 30, damping: float = 0.85, out_dir: str | None = None) -> DataFrame:
    """Ranks of every round 0 to ``iterations``: ``iteration, node, rank``.

    ``out_dir``, a folder that doesn't exist yet, becomes a Parquet table of the same rows, partitioned by
    ``iteration``; each round can be read there as soon as it is done. Default: a new scratch folder.
    """
    spark = edges.sparkSession
    out_dir = out_dir or scratch_path(spark, "rank-history")
    prepared = prepare_links(edges)

    def save(k: int, ranks: DataFrame) -> DataFrame:
        path = f"{out_dir}/iteration={k}"
        ranks.write.parquet(path)
        return spark.read.schema(ranks.schema).parquet(path)

    store = CachedRounds(save=save)
    run_pagerank(prepared, save(0, prepared.initial_ranks()), iterations, damping, store=store)
    store.release()
    prepared.release()
    kind = edges.schema["src"].dataType.simpleString()
    return spark.read.schema(f"node {kind}, rank double, iteration int").parquet(out_dir).select("iteration", "node", "rank")


def pagerank_converged(edges: DataFrame, epsilon: float = 1e-6, max_rounds: int = 100, damping: float = 0.85) -> DataFrame:
    """Rounds until the ranked set repeats and no rank moves more than ``epsilon``.

    ``node, rank, rounds``; an empty round also stops the run.
    """
    prepared = prepare_links(edges)

    def stop(k, prev, cur):
        unmatched, max_diff, _, n_now = compare_rounds(prev, cur)
        return n_now == 0 or (unmatched == 0 and max_diff <= epsilon)

    store = CachedRounds()
    r0 = checkpoint_store(0, prepared.initial_ranks())
    k, ranks, _ = run_pagerank(prepared, r0, max_rounds, damping, store=store, stop=stop)
    final = ranks.checkpoint(eager=True)
    store.release()
    prepared.release()
    return final.select("node", "rank", F.lit(k).cast("int").alias("rounds"))


def pagerank_bounded(edges: DataFrame, iterations: int = 30, damping: float = 0.85, rel_error: float = 0.01) -> DataFrame:
    """Ranks of round ``iterations`` within ``rel_error`` relative, often in fewer rounds.

    Once two rounds rank the same nodes and no rank changes by more than a share e, each later round
    changes no rank by more than e either, since every rank is a sum of earlier ranks. The run stops
    when (1 + e) to the power of the rounds left is within the error.
    """
    prepared = prepare_links(edges)

    def stop(k, prev, cur):
        if k % CHECK_EVERY:  # checking costs a job
            return False
        unmatched, _, share, n_now = compare_rounds(prev, cur)
        return n_now == 0 or (unmatched == 0 and (1 + share) ** (iterations - k) - 1 <= rel_error)

    store = CachedRounds()
    r0 = checkpoint_store(0, prepared.initial_ranks())
    _, ranks, _ = run_pagerank(prepared, r0, iterations, damping, store=store, stop=stop)
    final = ranks.checkpoint(eager=True)
    store.release()
    prepared.release()
    return final


def rank_nodes(ranks: DataFrame, limit: int | None = None) -> DataFrame:
    """Nodes by rank descending, then node, with ``position``."""
    order = [F.desc("rank"), F.asc("node")]
    return top_k(ranks, order, limit) if limit is not None else with_position(ranks, order)
