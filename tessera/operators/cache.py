"""Caching tables with a partitioning that later joins can rely on."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

_KEEP_CACHED_PARTITIONING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def cache_partitioned(df: DataFrame, keys: list[str] | None, materialize: bool = True) -> DataFrame:
    """Cache ``df`` (hash-partitioned on ``keys`` if given), keeping its partitioning visible.

    Joins on ``keys`` against the cached table then move only the other side.
    Adaptive execution may otherwise re-plan the cached table's partitions, and
    such joins would shuffle it again each time; the setting that prevents this
    is changed only while the cache is defined.
    """
    spark = df.sparkSession
    previous = spark.conf.get(_KEEP_CACHED_PARTITIONING, None)
    spark.conf.set(_KEEP_CACHED_PARTITIONING, "false")
    try:
        cached = (df.repartition(*keys) if keys else df).persist(StorageLevel.MEMORY_AND_DISK)
        if materialize:
            cached.count()
    finally:
        if previous is None:
            spark.conf.unset(_KEEP_CACHED_PARTITIONING)
        else:
            spark.conf.set(_KEEP_CACHED_PARTITIONING, previous)
    return cached
