"""Pairs of texts that share most of their word n-grams: a join by a MinHash LSH forest.

1. Equal texts form a class; one text of each class goes on.
2. Each text gets a signature in every tree of the forest: a path of ``depth`` min-hashes.
   Texts under the same prefix of a path are candidates. Whole paths match only the
   closest texts, so the matched prefix is shortened until a pair at the similarity
   threshold meets in at least one tree with the target recall.
3. Each tree's paths are walked in sorted order. Texts under one prefix are linked to the
   leaders there that resemble them by their signature, instead of to each other. By the
   triangle inequality, two similar texts then hang together through a leader.
4. Texts that hang together are compared exactly, in blocks, on all their n-grams. Each
   block returns the number of links of each text and what connects them, not the pairs.

Large groups are dealt out by a salt in step 3 and by blocks in step 4.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.links import linked
from tessera.operators.components import connected_components
from tessera.plans.storage import stored
from tessera.plans.tables import table

SALTS = 16
# Bytes of the table in which texts are compared.
FLAGS = 50_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Forest:
    """The n-gram length, the similarity that makes a link, and the trees searched for it."""

    words: int = 5
    similarity: float = 0.8
    trees: int = 16
    depth: int = 8
    recall: float = 0.99

    @property
    def prefix(self) -> int:
        """The longest prefix under which a pair at the threshold meets with the target recall."""
        for length in range(self.depth, 1, -1):
            if 1 - (1 - self.similarity**length) ** self.trees >= self.recall:
                return length
        return 1


def ngrams(text: str, words: int) -> np.ndarray:
    """Hashes of the distinct runs of ``words`` lower-case words; a shorter text is one run; none without words."""
    found = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(found):
        return found
    size = min(words, len(found))
    runs = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ found[i : len(found) - size + 1 + i]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(grams: np.ndarray, size: int) -> np.ndarray:
    """The least value of the n-grams under each of ``size`` hash functions."""
    draw = np.random.default_rng(11)
    factor, shift = draw.integers(0, 2**32, (2, size), np.uint32) | np.uint32(1)
    low = np.full(size, 2**32 - 1, np.uint32)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 2048):
        hashed = values[i : i + 2048, None] * factor + shift
        hashed ^= hashed >> np.uint32(15)
        np.minimum(low, (hashed * np.uint32(0x85EBCA6B)).min(0), out=low)
    return low


def _signed(texts: DataFrame, forest: Forest) -> DataFrame:
    """``text_id``, the hash of its prefix in each tree, and a sketch of one byte per min-hash; texts without words are left out."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, seen = [], set()
            for text_id, text in zip(batch.column("text_id").to_pylist(), batch.column("text").to_pylist()):
                if text_id in seen:  # copies have the same signature
                    continue
                seen.add(text_id)
                grams = ngrams(text, forest.words)
                if len(grams):
                    low = signature(grams, forest.trees * forest.depth)
                    paths = low.reshape(forest.trees, forest.depth)[:, : forest.prefix]
                    prefixes = [xxhash.xxh3_64_intdigest(p.tobytes(), seed=t) >> 1 for t, p in enumerate(paths)]
                    rows.append((text_id, prefixes, (low >> np.uint32(8)).astype(np.uint8).tobytes()))
            columns = list(zip(*rows)) or [[]] * 3
            types = [pa.binary(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["text_id", "prefixes", "sketch"])

    return texts.mapInArrow(sign, "text_id binary, prefixes array<bigint>, sketch binary")


def _to_leaders(members: DataFrame, keys: list[str], forest: Forest) -> DataFrame:
    """Walk texts in order of ``keys``; link each to the leaders of its run that may share a close text with it.

    Of leaders that hang together already, one link is enough, so a run has fewer links than texts. A text
    that no leader resembles closely becomes a leader itself, a row with itself as ``leader``.
    """
    # Three standard deviations of the estimate on either side.
    spread = 3 * (0.25 / (forest.trees * forest.depth)) ** 0.5
    close = min(0.95, forest.similarity + 0.05)
    related = max(0.0, forest.similarity + close - spread - 1 - spread)

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, ids, sketches, n = None, [], np.zeros((64, forest.trees * forest.depth), np.uint8), 0
        part = np.zeros(64, np.int64)  # the leaders that hang together have the same number
        for frame in frames:
            rows = []
            for prefix, salt, text_id, sketch in frame[["prefix", "salt", "text_id", "sketch"]].itertuples(index=False):
                key = (prefix, salt) if "salt" in keys else prefix
                if key != run:
                    run, ids, n = key, [], 0
                own = np.frombuffer(sketch, np.uint8)
                alike = (sketches[:n] == own).mean(1) if n else np.zeros(0)
                parts, at = np.unique(part[:n][alike >= related], return_index=True)
                rows += [(prefix, text_id, ids[i], b"") for i in np.flatnonzero(alike >= related)[at]]
                if len(parts) > 1:
                    part[:n][np.isin(part[:n], parts)] = parts[0]
                if not (alike >= close).any():
                    if n == len(sketches):
                        sketches, part = np.concatenate([sketches, np.zeros_like(sketches)]), np.concatenate([part, part])
                    sketches[n], part[n] = own, parts[0] if len(parts) else n
                    ids.append(text_id)
                    n += 1
                    rows.append((prefix, text_id, text_id, sketch))
            yield pd.DataFrame(rows, columns=["prefix", "text_id", "leader", "sketch"])

    ordered = members.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(walk, "prefix bigint, text_id binary, leader binary, sketch binary")


def candidate_groups(texts: DataFrame, forest: Forest) -> DataFrame:
    """``text_id, component`` for texts (``text_id, text``) that hang together with another one."""
    signed = stored(_signed(texts, forest).dropDuplicates(["text_id"]), "signatures")
    prefixes = signed.select("text_id", F.explode("prefixes").alias("prefix"))
    shared = prefixes.groupBy("prefix").count().filter("count > 1").select("prefix").checkpoint()
    met = prefixes.join(shared, "prefix").join(signed.select("text_id", "sketch"), "text_id")
    members = met.withColumn("salt", F.pmod(F.xxhash64("text_id"), F.lit(SALTS)))
    first = stored(_to_leaders(members, ["prefix", "salt"], forest), "leaders")
    leaders = first.filter("text_id = leader").withColumn("salt", F.lit(0))
    second = _to_leaders(leaders, ["prefix"], forest)
    links = first.select("text_id", "leader").unionByName(second.select("text_id", "leader")).filter("text_id != leader").distinct()
    return connected_components(links.select(F.col("text_id").alias("src"), F.col("leader").alias("dst"))).withColumnRenamed("node", "text_id")


def _links_between(rows: list[np.ndarray], columns: list[np.ndarray], similarity: float, flags: int = FLAGS) -> Iterator[np.ndarray]:
    """For each set of ``rows``, which sets of ``columns`` reach the Jaccard similarity with it.

    As many columns are taken at a time as have ``flags`` flags together, one per n-gram and column; a single
    column needs no more than its n-grams.
    """
    found, start = np.zeros((len(rows), len(columns)), bool), 0
    while start < len(columns):
        end, total = start + 1, len(columns[start])
        while end < len(columns) and (total + len(columns[end])) * (end + 1 - start) <= flags:
            total, end = total + len(columns[end]), end + 1
        for i, reached in enumerate(_reached(rows, columns[start:end], similarity)):
            found[i, start:end] = reached
        start = end
    yield from found


def _reached(rows: list[np.ndarray], columns: list[np.ndarray], similarity: float) -> Iterator[np.ndarray]:
    """``_links_between`` with one table of flags for all ``columns``."""
    values = np.concatenate(columns)
    known, where = np.unique(values, return_inverse=True)
    has = np.zeros((len(known), len(columns)), np.uint8)
    has[where, np.repeat(np.arange(len(columns)), [len(c) for c in columns])] = 1
    sizes = np.array([len(c) for c in columns])
    for own in rows:
        at = np.searchsorted(known, own)
        at = at[(at < len(known)) & (known[np.minimum(at, len(known) - 1)] == own)]
        common = np.zeros(len(columns), np.int64)
        for i in range(0, len(at), 255):  # sums of 255 flags fit a byte
            common += has[at[i : i + 255]].sum(0, dtype=np.uint8)
        yield common >= similarity * (sizes + len(own) - common) - 1e-9


def compare_groups(texts: DataFrame, forest: Forest, block: int = 1000) -> DataFrame:
    """Exact links inside each ``component`` of ``texts`` (``text_id, text, component, copies``).

    Rows are ``text_id, links, leader``: links to other texts, counting the copies of each, and a text that
    it is connected to. A text can have several rows, whose links add up.
    """
    sizes = texts.groupBy("component").count().select("component", F.ceil(F.col("count") / block).cast("int").alias("blocks")).checkpoint()
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    placed = texts.join(sizes, "component").withColumn("own", own)
    # Every pair of blocks meets in one task: a block goes to the pairs that it is part of.
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keyed = pairs.withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other")).drop("other", "blocks")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = group["a"].iloc[0], group["b"].iloc[0]
        group = group.rename(columns={"text_id": "name"})
        first, second = group[group["own"] == a], None if a == b else group[group["own"] == b]
        grams = [ngrams(t, forest.words) for t in first["text"]]
        others = grams if second is None else [ngrams(t, forest.words) for t in second["text"]]
        met = _links_between(grams, others, forest.similarity) if grams and others else []
        return linked(first, second, met).rename(columns={"name": "text_id"})

    # Dealt by pair of blocks: the join above has put each component in one place.
    return keyed.repartition("component", "a", "b").groupBy("component", "a", "b").applyInPandas(compare, "text_id binary, links bigint, leader binary")


def near_copies(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """``docs`` (``doc_id, text``) with ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents that share at least ``similarity`` of their word n-grams with this
    one, equal texts included. ``class_id`` is the smallest doc_id that can be reached through such links.
    Documents without words (null, empty, blank) link with nothing and are their own class. Repeated rows
    count as documents; columns of these names are replaced.
    """
    docs = docs.drop("class_id", "n_links")
    text = F.col("text").cast("string")
    named = docs.withColumn("_text_id", F.when(text.rlike(r"\S"), F.unhex(F.md5(text))))
    worded = named.filter(F.col("_text_id").isNotNull()).select(F.col("_text_id").alias("text_id"), "doc_id", text.alias("text"))
    classes = stored(worded.groupBy("text_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")), "text-classes")
    groups = candidate_groups(worded.select("text_id", "text"), forest).join(classes, "text_id").checkpoint()
    first = (worded["text_id"] == groups["text_id"]) & worded["doc_id"].eqNullSafe(groups["first_id"])
    texts = worded.join(groups, first).select(groups["text_id"], "text", "component", "copies").dropDuplicates(["text_id"])
    found = stored(compare_groups(texts, forest), "links")
    links = found.groupBy("text_id").agg(F.sum("links").alias("links"))
    connected = connected_components(found.select(F.col("text_id").alias("src"), F.col("leader").alias("dst"))).withColumnRenamed("node", "text_id")
    joined = classes.join(links, "text_id", "left").join(connected, "text_id", "left").withColumn("group", F.coalesce("component", "text_id")).checkpoint()
    smallest = joined.groupBy("group").agg(F.min("first_id").alias("class_id")).checkpoint()
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    result = joined.join(smallest, "group").select(F.col("text_id").alias("_text_id"), "class_id", n_links).checkpoint()
    own = named.join(result, "_text_id", "left")
    return own.select(*docs.columns, F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links, at 0.8 of five-word runs."""
    return near_copies(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
