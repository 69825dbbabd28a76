"""Scoring texts for toxicity on their restored words.

A lexicon of words and word beginnings is learned from labelled texts: those that
occur in toxic texts more often than chance explains, also given how many were
tried. A text's score is the probability that at least one of its words is toxic.
Disguised words are read first (see ``deobfuscate``).
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.deobfuscate import Restorer, trigram_counts
from tessera.operators.skew import lookup_join
from tessera.plans.storage import checkpoint_dir, stored
from tessera.plans.tables import table

_WORD = re.compile(r"[^\W\d_]+")
# Beginnings catch inflected forms that the labelled texts don't hold.
BEGINNINGS = (4, 5, 6, 7)
# Odd factors that put hashes into different orders.
ORDERS = (1, 0x9E3779B1, 0x85EBCA77)
# Labelled texts that hold a word before it helps to tell words apart that are written letter by letter.
USUAL = 5
# And at least one text in this many, so that the words every task holds don't grow with the number of texts.
USUAL_TEXTS = 4_000
# Different groups of toxic parts that the driver may compare.
FEW = 100_000


def parts(word: str) -> list[str]:
    """A word and its beginnings, as they stand in the lexicon."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def parts_of(words: str) -> Column:
    """The distinct ``parts`` of an array of words, made where they are counted as they take several times its space."""

    def own(word: Column) -> Column:
        return F.array(F.concat(word, F.lit("$")), *(F.when(F.char_length(word) >= n, F.substring(word, 1, n)) for n in BEGINNINGS))

    return F.array_compact(F.array_distinct(F.flatten(F.transform(words, own))))


def readings(token: str, restorer: Restorer) -> list[str]:
    """The words in a token, as written and as restored."""
    found = _WORD.findall(token)
    restored = restorer.restored(token)
    return [*found, restored] if restored else found


def words_of(text: str | None, restorer: Restorer, read: Callable[[str], list[str]]) -> set[str]:
    """The distinct words of a text, as written and as restored; ``read`` gives the ``readings`` of a token."""
    tokens = (text or "").lower().split()
    return {w for t in set(tokens) for w in read(t)}.union(restorer.spaced_out(tokens))


def copy_key(text: str | None) -> bytes:
    """What near copies mostly share, and other texts don't for one common passage: the least runs of three words in several orders."""
    line = (text or "").lower().split()
    runs = np.array([zlib.crc32(" ".join(line[i : i + 3]).encode()) for i in range(max(len(line) - 2, 1))], np.uint32)
    return b"".join((runs * np.uint32(m)).min().tobytes() for m in ORDERS)


@dataclass
class ToxicityModel:
    """``lexicon``: the share of toxic texts among those with a word or beginning; ``base``: the score without any.

    ``words``: in how many labelled texts each usual word stands.
    """

    lexicon: dict[str, float]
    base: float
    trigrams: np.ndarray
    words: dict[str, int] = field(default_factory=dict)


def train(docs: DataFrame, labelled: DataFrame, mistakes: float = 0.1) -> ToxicityModel:
    """Learn from all ``labelled`` rows (``text, toxic``) with the language model of all ``docs``.

    Near copies count as one text. The lexicon keeps what is expected to hold ``mistakes`` words that are
    there by chance. Rows without a label are ignored; without toxic rows every score is low.
    """
    checkpoint_dir(docs.sparkSession)
    counts = trigram_counts(docs)
    known = labelled.filter(F.col("toxic").isNotNull()).select(F.col("text").cast("string"), F.col("toxic").cast("int"))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(counts)
        read = lru_cache(maxsize=200_000)(partial(readings, restorer=restorer))
        for frame in frames:
            rows = []
            for text, toxic in zip(frame["text"], frame["toxic"]):
                rows.append((copy_key(text), toxic, sorted(words_of(text, restorer, read))))
            yield pd.DataFrame(rows, columns=["copy", "toxic", "words"])

    texts = known.repartition(max(1, known.count() // 500)).mapInPandas(features, "copy binary, toxic int, words array<string>")
    one_each = stored(texts.groupBy("copy").agg(F.max_by(F.struct("toxic", "words"), F.size("words")).alias("t")).select("t.toxic", "t.words"), "labelled-words")
    totals = one_each.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n_texts, n_toxic = totals[0], totals[1]
    if not 0 < n_toxic < n_texts:
        return ToxicityModel({}, n_toxic / max(n_texts, 1) * 0.5, counts)
    rate = n_toxic / n_texts
    by_part = one_each.select("toxic", F.explode(parts_of("words")).alias("part")).groupBy("part").agg(F.sum("toxic").alias("a"), F.count("*").alias("n"))
    usual = F.col("part").endswith("$") & (F.col("n") >= max(USUAL, n_texts // USUAL_TEXTS))
    by_part = stored(by_part.filter((F.col("a") >= 2) | usual), "counted-parts")
    # No more than a text has words, times USUAL_TEXTS.
    words = {r.part[:-1]: r.n for r in by_part.filter(usual).select("part", "n").collect()}
    by_part = by_part.filter(F.col("a") >= 2)
    share_toxic = F.col("a") / F.col("n")
    # Chance of so many toxic texts among n at the usual rate, by the Chernoff bound.
    clean = F.col("n") - F.col("a")
    surprise = F.col("a") * F.log(share_toxic / rate) + F.when(clean > 0, clean * F.log((1 - share_toxic) / (1 - rate))).otherwise(0.0)
    least = math.log(max(by_part.count(), 1) / mistakes)
    # Ordered by how surely a part is toxic, then the shortest first.
    place = F.struct((-F.col("a") / (F.col("n") + 2)).alias("unsure"), F.char_length("part").alias("length"), F.col("part").alias("part")).alias("place")
    often = by_part.filter((share_toxic >= 0.5) & (surprise >= least)).select("part", place)
    each = one_each.withColumn("t", F.monotonically_increasing_id()).select("t", "toxic", F.explode(parts_of("words")).alias("part"))
    inside = lookup_join(each, often, "part", "t").groupBy("t", "toxic").agg(F.sort_array(F.collect_list("place")).alias("parts"))
    return ToxicityModel(lexicon(inside.select("parts", "toxic", F.lit(1).alias("n"))), rate * 0.1, counts, words)


def lexicon(texts: DataFrame, few: int = FEW) -> dict[str, float]:
    """The parts that explain the toxic texts, best first; each must also hold for texts without better ones.

    Otherwise ``lose`` would stand in the lexicon because of ``loser``, and clean words begin with it.

    ``texts`` has the columns ``parts`` (``unsure, length, part``, in order), ``toxic`` and ``n``; rows with the same
    parts are added up. While more than ``few`` are left, a round decides on the parts that come first wherever they
    stand, as no better part can take texts from them any more.
    """
    found: dict[str, float] = {}

    def summed(rows: DataFrame) -> DataFrame:
        return stored(rows.filter(F.size("parts") > 0).groupBy("parts").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")), "toxic-parts")

    left = summed(texts)
    while left.count() > few:
        each = left.select("toxic", "n", F.posexplode("parts").alias("at", "place"))
        first = each.groupBy("place").agg(F.max("at").alias("at"), (2 * F.sum("toxic") > F.sum("n")).alias("holds")).filter("at = 0")
        first = stored(first.select("place", "holds"), "first-parts")
        found |= {r.place.part: -r.place.unsure for r in first.filter("holds").collect()}  # entries of the model
        headed = left.withColumn("place", F.col("parts")[0]).join(first, "place", "left").filter("holds IS NULL OR NOT holds")
        left = summed(headed.select(F.when(F.col("holds").isNull(), F.col("parts")).otherwise(F.slice("parts", 2, F.size("parts"))).alias("parts"), "toxic", "n"))
    rows = left.collect()
    holders: dict[tuple, list[int]] = {}
    for i, r in enumerate(rows):
        for place in r.parts:
            holders.setdefault(tuple(place), []).append(i)
    toxic, n = np.array([r.toxic for r in rows]), np.array([r.n for r in rows])
    still_open = np.ones(len(rows), bool)
    for place in sorted(holders):
        at = np.array(holders[place])
        at = at[still_open[at]]
        if 2 * toxic[at].sum() > n[at].sum():
            found[place[2]] = -place[0]
            still_open[at] = False
    return found


def score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``: 0 to 1, higher if likelier toxic; null and empty texts get the base score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ready = {}

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        own = shared.value
        if not ready:
            ready.update(restorer=Restorer(own.trigrams, own.words), known={})
        restorer, known, out = ready["restorer"], ready["known"], []

        def chance(words: list[str]) -> float:
            return max((own.lexicon.get(p, 0.0) for w in words for p in parts(w)), default=0.0)

        for text in texts:
            tokens = (text or "").lower().split()
            distinct = set(tokens)
            if len(known) > 1_000_000:
                known.clear()
            for t in distinct:
                if t not in known:
                    known[t] = chance(readings(t, restorer))
            clean = 1.0 - own.base
            for p in filter(None, map(known.__getitem__, distinct)):
                clean *= 1.0 - p
            for word in restorer.spaced_out(tokens):
                clean *= 1.0 - chance([word])
            out.append(1.0 - clean)
        return pd.Series(out, dtype=float)

    return docs.withColumn(name, scores(F.col("text").cast("string")))


def held_out(docs: DataFrame) -> Column:
    """Documents whose labels are never learned from."""
    return F.pmod(F.crc32(docs["doc_id"].cast("string")), F.lit(3)) == 1


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labels of documents that aren't held out."""
    known = labels.filter(~held_out(labels)).select("doc_id", "toxic")
    return train(docs, docs.select("doc_id", "text").join(known, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity, learned from the labels of two thirds of the documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_on_labels(docs, table(spark, tables_dir, "labels"))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score(docs, model).select("doc_id", held_out(docs).alias("held_out"), "score", predicted)
