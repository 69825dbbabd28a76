"""Where conversations share their beginnings: a prefix trie with totals for every node.

A node is a distinct sequence of first turns, known by a digest that continues its parent's. Serving
or training on conversations can process a shared beginning once; the trie says what that saves.

1. Turns are digested where they are read. Each conversation is then walked in order, one row per
   prefix, and the prefixes are grouped to nodes.
2. Subtrees with few members are dealt out whole, as shards. In a shard, a minimal perfect hash gives every
   digest a slot of flat arrays, and totals move from slots to parent slots, deepest first.
3. The nodes above all shards are few: at most the root of the number of prefixes. They take over the
   totals of the shards below them and are summed in the same way.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# The digest of the root, and what stands for the root's parent.
ROOT, NONE = bytes(16), b"\xff" * 16
# Nodes that one task sums at a time, about 100 bytes each.
SHARD_NODES = 200_000
# Up to 2 ** ID_BITS neighbouring conversation ids are joined to one text.
ID_BITS = 14


class PerfectHash:
    """Slots 0 to n - 1 for n distinct 16-byte keys.

    Keys that are alone at their place of a table take a slot there; the others try again in the next, smaller
    table. The keys are kept by slot, so a lookup also tells whether a key is one of them.
    """

    def __init__(self, keys: np.ndarray):
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        self.keys = np.empty_like(keys)
        left, first = keys, 0
        while len(left):
            place = self._places(left, len(self.tables), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slot = first + np.cumsum(alone) - 1
            self.tables.append((alone, slot))
            self.keys[slot[place[alone[place]]]] = left[alone[place]]
            first += int(alone.sum())
            left = left[~alone[place]]

    @staticmethod
    def _places(keys: np.ndarray, table: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64(table * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93) + keys[:, 1]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for those that aren't in the table."""
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for t, (alone, slot) in enumerate(self.tables):
            place = self._places(keys[left], t, len(alone))
            hit = alone[place]
            slots[left[hit]] = slot[place[hit]]
            left = left[~hit]
        hits = np.flatnonzero(slots >= 0)
        slots[hits[(self.keys[slots[hits]] != keys[hits]).any(1)]] = -1
        return slots


def _prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation and number of turns: ``conv_id, depth, node, parent, words, ended``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    said = turns.select("conv_id", "turn", digest.alias("said"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    starts = ids.select("conv_id", F.lit(None).alias("turn"), F.lit(None).alias("said"), F.lit(0).alias("words"))
    rows = said.unionByName(starts.distinct()).filter(F.col("conv_id").isNotNull())
    order = ["conv_id", F.col("said").isNotNull(), F.asc_nulls_first("turn"), "said"]

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # a row waits until the next one tells whether its conversation goes on
        for frame in frames:
            out = []
            for conv, said, words in zip(frame["conv_id"], frame["said"], frame["words"]):
                if said is None:
                    new = (conv, 0, ROOT, NONE, 0)
                else:
                    new = (conv, held[1] + 1, hashlib.blake2b(held[2] + said, digest_size=16).digest(), held[2], words)
                if held is not None:
                    out.append((*held, held[0] != conv))
                held = new
            yield pd.DataFrame(out, columns=["conv_id", "depth", "node", "parent", "words", "ended"])
        if held is not None:
            yield pd.DataFrame([(*held, True)], columns=["conv_id", "depth", "node", "parent", "words", "ended"])

    ordered = rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "said", "words")
    return ordered.mapInPandas(walk, "conv_id bigint, depth bigint, node binary, parent binary, words bigint, ended boolean")


def _summed(nodes: DataFrame, by: str) -> DataFrame:
    """``nodes`` with the totals of their subtrees, each group of ``by`` on its own.

    ``n_children, n_leaves, saved_tokens`` hold what comes from outside the group, and the saving of the node
    itself. ``up`` is the conversation of a parent outside the group, if there is one.
    """

    def accumulate(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(group["node"]), np.uint64).reshape(-1, 2)
        table = PerfectHash(keys)
        slots = table.find(keys)

        def scattered(values: np.ndarray) -> np.ndarray:
            out = np.empty_like(values)
            out[slots] = values
            return out

        parent = scattered(table.find(np.frombuffer(b"".join(group["parent"]), np.uint64).reshape(-1, 2)))
        depth, conv, up, children, leaves, saved = (scattered(group[c].to_numpy()) for c in ("depth", "conv_id", "up", "n_children", "n_leaves", "saved_tokens"))
        inner = np.flatnonzero(parent >= 0)
        np.add.at(children, parent[inner], 1)
        leaves[children == 0] = 1
        inner = inner[np.argsort(-depth[inner], kind="stable")]
        for level in np.split(inner, np.flatnonzero(np.diff(depth[inner])) + 1):
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])
        above = np.where(parent >= 0, conv[parent], up)
        found = {"parent_conv_id": above, "n_children": children, "n_leaves": leaves, "saved_tokens": saved}
        return group[["node", "parent", "conv_id", "depth", "n_convs"]].assign(**{c: v[slots] for c, v in found.items()})

    columns = "node binary, parent binary, conv_id bigint, depth bigint, n_convs bigint, parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
    return nodes.groupBy(by).applyInPandas(accumulate, columns)


def _ends(prefixes: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the sorted ids of the conversations that end at each node."""
    block = F.shiftright("conv_id", ID_BITS).alias("block")
    texts = prefixes.filter("ended").groupBy("node", block).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for frame in frames:
            out = []
            for own, ids in zip(frame["node"], frame["ids"]):
                if own == node:
                    state.update(b"," + ids.encode())
                else:
                    if node is not None:
                        out.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256(ids.encode())
            yield pd.DataFrame(out, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    ordered = texts.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInPandas(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``), the empty one included.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, ``parent_conv_id`` the
    ``conv_id`` of the beginning without its last turn (null for the empty one), ``n_convs`` how many begin so,
    ``n_children`` the beginnings that are one turn longer, and ``n_leaves`` those below (itself included) that
    no conversation continues. ``saved_tokens`` sums over the subtree the words of each last turn times the
    conversations that needn't process it again. ``ends_sha256`` is the digest of the sorted, comma-joined ids
    of the conversations that end here.

    Turns are ordered by ``turn``, null first, equal ones by content; a null role or text is an empty one. Rows
    without ``conv_id`` are left out. ``ids`` can name conversations without turns. No conversations give no rows.
    """
    named = turns.select("conv_id") if ids is None else turns.select("conv_id").unionByName(ids.select("conv_id"))
    prefixes = stored(_prefixes(turns, named), "prefixes")
    own = F.first(F.struct("depth", "parent", "words")).alias("own")
    nodes = prefixes.groupBy("node").agg(own, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    saved = (F.col("n_convs") - 1) * F.col("own.words")
    none = F.lit(0).cast("bigint")
    nodes = stored(nodes.select("node", "own.depth", "own.parent", "conv_id", "n_convs", none.alias("n_children"), none.alias("n_leaves"), saved.alias("saved_tokens")), "trie-nodes")
    n_prefixes = prefixes.count()
    # Members of a shard's top; the nodes with more are at most n_prefixes / most, the root of n_prefixes.
    most = max(shard_nodes // 20, math.isqrt(n_prefixes))
    above = nodes.filter(F.col("n_convs") > most)
    tops = F.broadcast(above.select(F.col("node").alias("parent"), F.col("conv_id").alias("up")))
    below = nodes.filter(F.col("n_convs") <= most).join(tops, "parent", "left")
    # A conversation passes one top of a shard at most; a node lies in the shard of its smallest conversation.
    shard_tops = below.filter(F.col("up").isNotNull() | (F.col("parent") == NONE)).select("node", F.xxhash64("node").alias("shard"))
    members = prefixes.select("conv_id", "node").join(shard_tops, "node").select("conv_id", "shard")
    groups = max(1, -(-nodes.count() // shard_nodes))
    placed = below.join(members, "conv_id").withColumn("group", F.pmod("shard", F.lit(groups)))
    summed = stored(_summed(placed.withColumn("up", F.coalesce("up", none)), "group"), "trie-shards")

    handed_up = summed.join(tops, "parent").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved")
    )
    totals = above.drop("n_children", "n_leaves").join(handed_up, "node", "left").withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("saved", none))
    totals = totals.withColumns({"n_children": F.coalesce("n_children", none), "n_leaves": F.coalesce("n_leaves", none), "up": none, "group": none})
    found = summed.unionByName(_summed(totals, "group")).join(_ends(prefixes), "node", "left")
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
