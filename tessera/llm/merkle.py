"""A Merkle tree over the rows of a dataset, with a proof for every row.

Each group of rows (a source, say) has its own tree, and the groups' roots are the leaves of
one more tree, so that a group can be exchanged or checked alone. Within a tree the nodes of a
level are numbered without gaps. A level is one equijoin of the nodes with themselves: each node
computes from its slot in its run the index of the run's first node, and that slot-zero node emits
the parent. The proofs are then handed down from the root, from each parent to its children, so
that what moves for a row is its own digest and a share of its run's proof.

Digests are lower-case hexadecimal SHA-256. Columns of the rows are kept as the struct ``row``,
so their names never clash with those added here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.order import with_position
from tessera.operators.skew import spread_join
from tessera.plans.storage import stored

FANOUT = 16
DIGEST = 64  # characters


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each ``-`` if null, else its length in UTF-8 bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; another leaf gives another root."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests in a proof, from the leaf's siblings up to those below the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level of every tree with several nodes: ``tree, i, n, node, run``, ``run`` being the children's digests."""
    slot = F.pmod("i", F.lit(fanout))
    open_trees = nodes.filter("n > 1")
    firsts = open_trees.filter(slot == 0).select("tree", "i", "n")
    siblings = open_trees.select("tree", (F.col("i") - slot).alias("i"), F.struct(slot.alias("slot"), "node").alias("child"))
    runs = firsts.join(siblings, ["tree", "i"]).groupBy("tree", "i", "n").agg(F.array_sort(F.collect_list("child")).alias("children"))
    run = F.array_join("children.node", "")
    return runs.select(
        "tree", (F.col("i") / fanout).cast("bigint").alias("i"), F.ceil(F.col("n") / fanout).alias("n"), F.sha2(run, 256).alias("node"), run.alias("run")
    )


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels above ``leaves`` (``tree, i, n, node``), lowest first, each stored."""
    levels, below = [], leaves
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        below = stored(_parents(below, fanout), "merkle-level")
        levels.append(below)
        most = -(-most // fanout)
    return levels


def _handed_down(levels: list[DataFrame], leaves: DataFrame, tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with the columns of ``tops`` (one row per ``tree``) and their ``proof`` made longer at each level."""
    carried = [c for c in tops.columns if c not in ("tree", "proof")]
    above = None
    for level in [*reversed(levels), leaves]:
        found = level.filter("n = 1").join(tops, "tree")
        if above is not None:
            at = (F.pmod("i", F.lit(fanout)) * DIGEST).cast("int")
            left, right = F.col("parent.run").substr(F.lit(1), at), F.col("parent.run").substr(at + DIGEST + 1, F.length("parent.run"))
            step = F.struct(left.alias("left"), right.alias("right"))
            parents = above.select("tree", F.col("i").alias("up"), F.struct("run", "proof", *carried).alias("parent"))
            below = level.filter("n > 1").withColumn("up", (F.col("i") / fanout).cast("bigint")).join(parents, ["tree", "up"])
            proof = F.concat(F.array(step), "parent.proof").alias("proof")
            found = found.unionByName(below.select(*level.columns, proof, *(F.col(f"parent.{c}").alias(c) for c in carried)))
        above = found
    return above


def manifest(rows: DataFrame, group: str, order: str, leaf: str, fanout: int = FANOUT) -> DataFrame:
    """``row, subroot, root, proof`` for every row, ``row`` holding all columns of ``rows``.

    The column ``leaf`` is the row's digest, and a group's leaves are in the order of ``order`` (nulls first,
    equal ones by digest). Every ``fanout`` nodes in a row give a parent, as long as a tree has several;
    ``subroot`` is what remains of a group. ``root`` joins the subroots in the same way, in the order of their
    groups (null first, then by bytes). ``proof`` lists for each level the digests ``left`` and ``right`` of
    the node on the way to the root. Rows that are repeated have leaves of their own; no rows give no rows.
    """
    keyed = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    value = keyed["row"]
    keyed = keyed.select("row", value[group].alias("in_group"), value[order].alias("at"), value[leaf].alias("node"))
    numbered = with_position(keyed, [F.asc_nulls_first("in_group"), F.asc_nulls_first("at"), F.asc("node")])
    named = numbered.withColumn("name", F.when(F.col("in_group").isNull(), "-").otherwise(F.concat(F.lit(":"), F.col("in_group").cast("string"))))
    # A group is known by the position of its first row, which also tells the order of the groups.
    groups = named.groupBy("name").agg(F.min("position").alias("tree"), F.count("*").alias("n"))
    placed = spread_join(named.select("name", "row", "node", "position"), groups, "name", "position")
    leaves = stored(placed.select("tree", (F.col("position") - F.col("tree")).alias("i"), "n", "node", "row"), "merkle-leaves")

    levels = _levels(leaves.drop("row"), fanout)
    subroots = leaves.filter("n = 1").select("tree", "node")
    for level in levels:
        subroots = subroots.unionByName(level.filter("n = 1").select("tree", "node"))
    ordered = with_position(subroots, [F.asc("tree")])
    total = ordered.agg(F.count("*")).scalar()
    tops = stored(
        ordered.select(F.lit(0).cast("bigint").alias("tree"), (F.col("position") - 1).alias("i"), total.alias("n"), "node", F.col("tree").alias("group")),
        "merkle-subroots",
    )
    top_levels = _levels(tops.drop("group"), fanout)
    highest = top_levels[-1] if top_levels else tops
    root = highest.select("tree", F.col("node").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    proven = _handed_down(top_levels, tops, root, fanout).select(F.col("group").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    return _handed_down(levels, leaves, stored(proven, "merkle-groups"), fanout).select("row", "subroot", "root", "proof")
