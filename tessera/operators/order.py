"""Global orderings with visible positions, without a single-task window.

``with_position`` range-partitions the rows on the order, numbers them inside
each partition, and adds the row counts of the earlier partitions, which come
from a table with one row per partition. The partitioned rows are stored first:
a second computation could cut the ranges elsewhere, and its counts would not fit.
No step holds more than one partition's rows, so it scales with the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.storage import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position", type_name: str = "bigint") -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering its rows in ``order``.

    The rows come back in that order.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_row_id"), _ROW_BITS).alias("_part")
    counts = tagged.groupBy(part).agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a proven bound, so broadcasting it is safe.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    index = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    numbered = tagged.withColumn("_part", F.shiftright(F.col("_row_id"), _ROW_BITS)).join(
        F.broadcast(offsets), "_part"
    )
    pos = (F.col("_before") + index + 1).cast(type_name).alias(name)
    return numbered.select(*df.columns, pos)


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position", type_name: str = "bigint") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1.

    Each task keeps its own best ``k`` before the merge, so at most ``k`` rows
    per task travel; the numbering window sees only the final ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(*df.columns, F.row_number().over(Window.orderBy(*order)).cast(type_name).alias(name))


def order_by_key(df: DataFrame, key: str, name: str = "position") -> DataFrame:
    """Rows in ascending ``key`` order (code points, NULL first), numbered."""
    return with_position(df, [F.col(key).asc_nulls_first()], name)
