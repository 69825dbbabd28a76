"""Grouped reports over typed tree records (see ``tessera.sources.trees``).

Every report groups with partial aggregation, so a very common genus or the
NULL-year group never travels as raw rows. Lists of districts are built from
(year, district) counts, which are bounded by the number of districts, and
only expanded into the output array at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(records: DataFrame, key: str) -> DataFrame:
    """``key, n``: records per key value, NULL being one group."""
    return records.groupBy(key).agg(F.count("*").alias("n"))


def highest_by(records: DataFrame, key: str, value: str, floor: float = 0.0) -> DataFrame:
    """``key, highest``: the greatest of ``floor`` and the group's non-null values."""
    return records.groupBy(key).agg(F.greatest(F.max(value), F.lit(floor)).alias("highest"))


def list_by(records: DataFrame, key: str, value: str, name: str = "items") -> DataFrame:
    """``key, <name>, n``: sorted non-null values of each group, repeats kept.

    ``n`` counts the group's records, NULL values included.
    """
    pairs = records.groupBy(key, value).agg(F.count("*").alias("m"))
    grouped = pairs.groupBy(key).agg(
        F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(), F.struct(value, F.col("m").cast("int").alias("m"))))).alias("p"),
        F.sum("m").alias("n"),
    )
    items = F.flatten(F.transform("p", lambda x: F.array_repeat(x[value], x["m"])))
    return grouped.select(key, items.alias(name), "n")


def values_at_min(records: DataFrame, order_col: str, value: str) -> DataFrame:
    """Distinct non-null ``value`` of the records holding the smallest ``order_col``.

    The minimum is a scalar subquery, computed once and used as a literal.
    """
    smallest = records.agg(F.min(order_col)).scalar()
    return (
        records.filter((F.col(order_col) == smallest) & F.col(value).isNotNull())
        .select(order_col, value)
        .distinct()
    )


def height_stats(records: DataFrame, key: str = "genus") -> DataFrame:
    """``key, n, n_measured, min_height, mean_height, max_height`` (no floor)."""
    return records.groupBy(key).agg(
        F.count("*").alias("n"),
        F.count("height").alias("n_measured"),
        F.min("height").alias("min_height"),
        F.avg("height").alias("mean_height"),
        F.max("height").alias("max_height"),
    )


def height_quantiles(records: DataFrame, key: str = "genus", accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of height per key: ``key, q25, q50, q75``.

    Each task keeps a bounded quantile summary per group; the rank error is at
    most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("height", [0.25, 0.5, 0.75], accuracy)
    return records.filter(F.col("height").isNotNull()).groupBy(key).agg(q.alias("q")).select(
        key, F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def duplicate_ids(records_with_line: DataFrame, key: str = "object_id") -> DataFrame:
    """``key, n, n_distinct``: non-null ids found in two or more records."""
    return (
        records_with_line.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n"), F.count_distinct("line").alias("n_distinct"))
        .filter(F.col("n") >= 2)
    )


def estimate_heights(trees: DataFrame) -> DataFrame:
    """Heights of unmeasured trees from the least-squares line of their genus over trunk circumference.

    ``trees`` has ``genus, height, circumference`` and any others; values count as measured above 0. Returns
    the rows without a height, with ``circumference`` null if it isn't measured, ``n_fitted`` trees behind the line
    and the ``estimate``, null without a circumference or with fewer than two different ones behind the line.
    """
    measured = trees.select(
        *[c for c in trees.columns if c not in ("height", "circumference")],
        *[F.when(F.col(c) > 0, F.col(c)).alias(c) for c in ("height", "circumference")],
        F.coalesce(F.concat(F.lit("="), "genus"), F.lit("")).alias("_genus"),
    )
    pairs = measured.filter("height IS NOT NULL AND circumference IS NOT NULL").groupBy("_genus")
    lines = pairs.agg(
        F.count("*").alias("n"), (F.min("circumference") < F.max("circumference")).alias("sloped"),
        F.regr_slope("height", "circumference").alias("slope"), F.regr_intercept("height", "circumference").alias("intercept"),
    )
    fitted = measured.filter("height IS NULL").join(lines, "_genus", "left")
    estimate = F.when(F.col("sloped"), F.col("intercept") + F.col("slope") * F.col("circumference"))
    n_fitted = F.coalesce("n", F.lit(0).cast("bigint")).alias("n_fitted")
    return fitted.select(*[c for c in trees.columns if c != "height"], n_fitted, estimate.alias("estimate"))


def current_records(trees: DataFrame) -> DataFrame:
    """One row per ``object_id`` of ``trees``, the one with the smallest ``line``; trees without an id are left out."""
    fields = [c for c in trees.columns if c not in ("object_id", "line")]
    first = trees.filter("object_id IS NOT NULL").groupBy("object_id").agg(F.min(F.struct("line", *fields)).alias("first"))
    return first.select("object_id", *(F.col("first")[c].alias(c) for c in fields))


def register_changes(register: DataFrame, inventory: DataFrame) -> DataFrame:
    """``object_id, change, fields`` for each tree of either table, which have the same columns and one row per tree.

    ``change`` is ``added`` (only in ``inventory``), ``removed`` (only in ``register``), ``changed`` or ``same``.
    ``fields`` holds the sorted names of the columns that differ if the tree is in both. Nulls equal each other.
    """
    names = sorted(c for c in register.columns if c != "object_id")
    old = register.select("object_id", F.struct(*names).alias("old"))
    new = inventory.select("object_id", F.struct(*names).alias("new"))
    differing = F.array_compact(F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in names)))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    fields = F.when(both, differing).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("fields") > 0, "changed").otherwise("same")
    met = old.join(new, "object_id", "full").withColumn("fields", fields)
    return met.select("object_id", change.alias("change"), "fields")
