"""Stored steps leave nothing behind but their results."""

from pyspark.sql import functions as F

from tessera.plans.storage import checkpoint_dir, stored


def _files(spark) -> int:
    return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()


def test_shuffle_files_go_with_their_step(spark):
    checkpoint_dir(spark)
    before = _files(spark)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    assert rows.count() == 10 and _files(spark) <= before
