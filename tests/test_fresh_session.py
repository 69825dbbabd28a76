"""Jobs that store intermediate data run in a local session that names no folder for it."""

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from tessera.operators import graph

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c")], "src string, dst string")
print("NODES", *[r.node for r in graph.rank_nodes(graph.pagerank(edges, 2)).orderBy("position").collect()])
"""


def test_pagerank_without_a_checkpoint_folder():
    env = os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, timeout=300, env=env)
    assert set(done.stdout.partition("NODES")[2].split()) == {"a", "b", "c"}, done.stderr[-2000:]
