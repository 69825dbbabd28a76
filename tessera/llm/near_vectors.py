"""Near-duplicate vectors by collision counting on one-dimensional projections.

Two close vectors lie close together on every line that they are projected on. Each
vector is the centre of a window on each of many lines; the other vectors of its label
are sorted along the line, and those in the window collide with it. A pair at the
similarity threshold collides on most lines, so only pairs with at least the count that
such pairs reach with the target recall are verified by their exact cosine.

Work is dealt out by the first line: vectors in distant stretches of it can't be close.
Long stretches are cut into blocks of bounded size, and pairs of blocks meet in a task.
Tasks return sums of links, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.links import linked
from tessera.operators.components import connected_components
from tessera.plans.storage import stored
from tessera.plans.tables import table


@dataclass(frozen=True)
class Lines:
    """The cosine that makes a link, the number of lines, and the recall that a pair at that cosine must reach."""

    cosine: float = 0.93
    lines: int = 32
    recall: float = 0.9999
    block: int = 1000

    def spread(self, size: int) -> float:
        """The standard deviation of the distance on a line between vectors at the threshold."""
        return sqrt((2 - 2 * self.cosine) / size)

    def directions(self, size: int) -> np.ndarray:
        drawn = np.random.default_rng(17).normal(size=(size, self.lines))
        return drawn / np.linalg.norm(drawn, axis=0)

    @property
    def least_collisions(self) -> int:
        """The highest count that a pair at the threshold reaches with the target recall; windows span two deviations."""
        p = erf(2 / sqrt(2))
        reached, count = 0.0, self.lines + 1
        while reached < self.recall and count > 0:
            count -= 1
            reached += comb(self.lines, count) * p**count * (1 - p) ** (self.lines - count)
        return count


def _projected(vectors: DataFrame, lines: Lines) -> DataFrame:
    """Unit vectors with their places on the lines, and the stretch of the first line that they lie in."""

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row, label, vector in frame.itertuples(index=False):
                unit = np.array([np.nan if x is None else x for x in vector], float)
                with np.errstate(all="ignore"):
                    unit = unit / np.abs(unit).max(initial=0.0)
                    unit = unit / np.linalg.norm(unit)
                if len(unit) and np.isfinite(unit).all():
                    # Four deviations: a pair at the threshold is in the same stretch or the next.
                    stretch = int(unit @ lines.directions(len(unit))[:, 0] // (4 * lines.spread(len(unit)) + 1e-12))
                    rows.append((row, label, len(unit), stretch, unit))
            yield pd.DataFrame(rows, columns=["row", "label", "size", "stretch", "unit"])

    return vectors.mapInPandas(project, "row bigint, label string, size int, stretch int, unit array<double>")


def _collisions(queries: np.ndarray, others: np.ndarray, lines: Lines) -> Iterator[np.ndarray]:
    """For each query, which of the other unit vectors link with it."""
    directions, reach = lines.directions(queries.shape[1]), 2 * lines.spread(queries.shape[1])
    centres, places = queries @ directions, others @ directions
    order = np.argsort(places, 0)
    ranked = np.take_along_axis(places, order, 0)
    low = np.stack([np.searchsorted(ranked[:, m], centres[:, m] - reach) for m in range(lines.lines)], 1)
    high = np.stack([np.searchsorted(ranked[:, m], centres[:, m] + reach, "right") for m in range(lines.lines)], 1)
    columns, least = np.ascontiguousarray(order.T), lines.least_collisions
    for i, query in enumerate(queries):
        count = np.zeros(len(others), np.uint16)
        for m in range(lines.lines):
            count[columns[m, low[i, m] : high[i, m]]] += 1
        met = np.zeros(len(others), bool)
        passed = np.flatnonzero(count >= least)
        met[passed[others[passed] @ query >= lines.cosine]] = True
        yield met


def near_vectors(vectors: DataFrame, lines: Lines = Lines()) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``).

    Vectors link if their labels are equal and their cosine reaches the threshold. Those that are null, zero
    or hold null or non-finite components, and those without a label, link with nothing; vectors of
    different lengths never link. ``component_id`` is the smallest vec_id that links lead to; ``kept`` marks it.
    Repeated rows count as vectors of their own. Other columns are ignored.
    """
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.col("label").cast("string"), "embedding"), "vectors")
    usable = rows.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    units = stored(_projected(usable.select("row", "label", "embedding"), lines), "projections")
    group = ["label", "size"]
    largest = units.groupBy(*group, "stretch").count().groupBy(*group).agg(F.ceil(F.max("count") / lines.block).cast("int").alias("blocks"))
    # A row meets all blocks of its stretch and of the two beside it.
    steps = F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("step")
    own = units.join(largest.checkpoint(), group).withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    placed = own.select("*", steps).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    mine, theirs = F.struct("stretch", "block"), F.struct((F.col("stretch") + F.col("step")).alias("stretch"), F.col("other").alias("block"))
    keyed = placed.select(
        "row", "unit", *group, (mine <= theirs).alias("is_first"), (mine == theirs).alias("same"),
        F.least(mine, theirs).alias("a"), F.greatest(mine, theirs).alias("b"),
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        own = pd.DataFrame({"name": block["row"], "copies": 1})
        first = block["is_first"].to_numpy()
        if block["same"].iloc[0]:
            units = np.stack(block["unit"])
            return linked(own, None, _collisions(units, units, lines))
        if first.all() or not first.any():
            return linked(own, own[:0], [])
        return linked(own[first], own[~first], _collisions(np.stack(block["unit"][first]), np.stack(block["unit"][~first]), lines))

    # Dealt by pair of blocks: the join above has put each label in one place.
    dealt = keyed.repartition(*group, "a", "b").groupBy(*group, "a", "b")
    found = stored(dealt.applyInPandas(compare, "name bigint, links bigint, leader bigint"), "vector-links")
    links = found.groupBy(F.col("name").alias("row")).agg(F.sum("links").alias("links"))
    connected = connected_components(found.select(F.col("name").alias("src"), F.col("leader").alias("dst"))).withColumnRenamed("node", "row")
    joined = rows.select("row", "vec_id").join(links, "row", "left").join(connected, "row", "left").checkpoint()
    smallest = joined.groupBy("component").agg(F.min("vec_id").alias("smallest")).filter("component IS NOT NULL").checkpoint()
    component = F.coalesce("smallest", "vec_id")
    n_links = F.coalesce("links", F.lit(0)).cast("bigint")
    return joined.join(smallest, "component", "left").select("vec_id", n_links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their links at a cosine of 0.93 within their label."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
