"""More common words that a word may be a misspelling of, without comparing all words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans.storage import stored


def _variants(change) -> Column:
    """Digests of the texts that ``change(before, letter, after)`` makes at each letter of ``term``.

    Digests keep the variants of very long terms small.
    """

    def at(i: Column) -> Column:
        return F.md5(change(F.substring("term", F.lit(1), i - 1), F.substring("term", i, F.lit(1)), F.substring("term", i + 1, F.length("term"))))

    return F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("term")), at))).alias("key")


def spelling_suggestions(counts: DataFrame) -> DataFrame:
    """``term, n, suggestion, suggestion_n`` for terms of ``counts`` (``term, n``) with a more frequent close one.

    Terms are close if one letter is inserted, removed or replaced, or two adjacent letters are swapped. The most
    frequent close term counts, then the first in order. ``term`` is unique and holds letters only.

    Words that differ in one letter are equal once it is blanked, so the most frequent word of each such group
    serves all of its members. The other changes turn one word into another, which is looked up.
    """
    words = stored(counts.select("term", "n"), "words")
    offer = F.struct((-F.col("n")).alias("order"), F.col("term").alias("suggestion"))
    blanked = words.select("term", "n", _variants(lambda before, letter, after: F.concat(before, F.lit("?"), after)))
    blanked = stored(blanked, "blanked")
    replaced = blanked.join(blanked.groupBy("key").agg(F.min(offer).alias("offer")), "key").select("term", "n", "offer")

    known = words.select(F.md5("term").alias("key"), F.col("term").alias("other"), F.col("n").alias("other_n"))
    shorter = words.select("term", "n", _variants(lambda before, letter, after: F.concat(before, after)))
    swapped = words.select("term", "n", _variants(lambda before, letter, after: F.concat(before, F.substring(after, 1, 1), letter, F.substring(after, 2, 1_000_000_000))))
    met = stored(shorter.unionByName(swapped).join(known, "key"), "close-words")
    to_other = met.select("term", "n", F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("suggestion")).alias("offer"))
    to_term = met.select(F.col("other").alias("term"), F.col("other_n").alias("n"), offer.alias("offer"))

    found = replaced.unionByName(to_other).unionByName(to_term).filter(-F.col("offer.order") > F.col("n"))
    chosen = found.groupBy("term", "n").agg(F.min("offer").alias("offer"))
    return chosen.select("term", "n", "offer.suggestion", (-F.col("offer.order")).alias("suggestion_n"))
