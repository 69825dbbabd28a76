"""Where jobs keep durable intermediate data.

Lineage is cut with reliable checkpoints or written tables in the shared
folder the session names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh private folder; a cluster session without it
is an error, because machine-local folders do not survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Results are stored step by step, so what a step has shuffled can go as soon as it ends. By default Spark keeps it
# until the driver happens to collect garbage, and a long job fills the disks.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if needed (local sessions only).

    From then on the session removes the shuffle files of each step once it has ended.
    """
    spark.conf.set(REMOVE_SHUFFLES, "true")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the checkpoint folder and read back.

    Later steps then start from files that every executor can read, with column
    pruning and filters reaching the scan.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
