"""Joins that split frequent keys over several tasks.

Rows copied for such a join are never sent whole to every executor: Spark would judge them by the size of the
compressed files they come from, without the copies, and build a table in the driver that doesn't fit there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.storage import stored

SALTS = 16
# Rows of a lookup table that every executor may hold: some tens of megabytes.
SMALL = 200_000


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, salts: int = SALTS) -> DataFrame:
    """``rows`` joined with ``lookup`` (one row per ``key``) on ``key``.

    The rows of a key are dealt over ``salts`` tasks by ``spread_by``, and each
    row of ``lookup`` goes to all of them, so a key that a large share of the
    rows has never fills one task. Columns: those of ``rows``, then the others of ``lookup``.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    copies = lookup.withColumn("_salt", F.explode(F.array(*[F.lit(i) for i in range(salts)])))
    others = [c for c in lookup.columns if c != key]
    return dealt.join(copies.hint("merge"), [key, "_salt"]).select(*rows.columns, *others)


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str | None = None, small: int = SMALL, rows_of_lookup: int | None = None) -> DataFrame:
    """``spread_join`` unless ``lookup`` has at most ``small`` rows; those go to every executor, and ``rows`` stay in place.

    Without ``spread_by`` a larger ``lookup`` is merged with ``rows`` without copies, which suits keys that few rows
    share; only what Spark finds too large for one task is split then.

    ``lookup`` is stored and counted first, unless it is a stored table and ``rows_of_lookup`` its number of rows.
    """
    known = stored(lookup, "lookup") if rows_of_lookup is None else lookup
    large = (known.count() if rows_of_lookup is None else rows_of_lookup) > small
    if large and spread_by:
        return spread_join(rows, known, key, spread_by)
    others = [c for c in lookup.columns if c != key]
    return rows.join(known.hint("merge" if large else "broadcast"), key).select(*rows.columns, *others)


def pair_join(rows: DataFrame, others: DataFrame, key: str, spread_by: str, chunk: int = 20_000) -> DataFrame:
    """All pairs of ``rows`` and ``others`` with an equal ``key``, when both can have many rows of one key.

    The rows of a key are dealt over one task for every ``chunk`` of them, and its other rows go to each of
    these tasks. Keys with fewer rows aren't copied. ``rows`` are read twice, so they should be a stored table.
    """
    counts = rows.groupBy(key).agg(F.ceil(F.count("*") / chunk).cast("int").alias("_parts")).filter("_parts > 1")
    frequent = stored(counts, "frequent-keys")
    n = frequent.count()
    if n == 0:
        return rows.join(others.hint("merge"), key)
    frequent = F.broadcast(frequent) if n <= SMALL else frequent
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(frequent, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), parts).cast("int"))
    copies = others.join(frequent, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(copies.drop("_parts").hint("merge"), [key, "_part"]).drop("_part")
