"""Shards fit their limit, keep every row and follow the hash."""

from pyspark.sql import functions as F

from tessera.llm.sharding import shard_documents, write_shards


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "old") for i, t in texts], "doc_id long, text string, shard string")


def test_only_large_buckets_split(spark):
    texts = [(i, "x" * (i * 37 % 900)) for i in range(3000)] + [(None, None), (5000, ""), (5001, "y" * 20000), (5001, "y" * 20000)]
    got = shard_documents(documents(spark, texts), 10_000)
    rows = got.collect()
    assert sorted((r.doc_id is not None, r.doc_id, r.n_bytes) for r in rows if r.doc_id is not None) == sorted((True, i, len(t)) for i, t in texts if i is not None)
    assert len(rows) == len(texts) and got.columns == ["doc_id", "text", "n_bytes", "shard"]
    sizes = {r.shard: (r.n, r.size) for r in got.groupBy("shard").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("size")).collect()}
    assert all(size <= 10_000 or n == 1 for n, size in sizes.values())
    names = sorted(s[1:] for s in sizes if "-" not in s)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert len({len(n) for n in names}) > 1
    assert len(sizes) < 3.2 * sum(len(t or "") for _, t in texts) / 10_000


def test_equal_rows_are_spread(spark):
    got = shard_documents(documents(spark, [(1, "z" * 100)] * 5000 + [(2, "a")]), 50_000)
    sizes = [r.size for r in got.groupBy("shard").agg(F.sum("n_bytes").alias("size")).collect()]
    assert sum(sizes) == 500_001 and max(sizes) <= 50_000 and len(sizes) <= 14


def test_few_equal_rows_stay_within_the_limit(spark):
    rows = [(1, "v" * 45)] * 10 + [(2, "w" * 60)] * 3 + [(3, "x" * 250)] * 2 + [(4, "")] * 30 + [(None, None)] * 5
    got = shard_documents(documents(spark, rows), 100).groupBy("shard").agg(F.sum("n_bytes").alias("size"), F.count_if(F.col("n_bytes") > 0).alias("n")).collect()
    assert sum(r.size for r in got) == 450 + 180 + 500
    assert all(r.size <= 100 or (r.size, r.n) == (250, 1) for r in got)


def test_files_and_empty_table(spark, out_dir):
    docs = documents(spark, [(i, "x" * 50) for i in range(100)])
    write_shards(docs, f"{out_dir}/some", 1000)
    back = spark.read.parquet(f"{out_dir}/some")
    assert back.count() == 100 and back.select("shard").distinct().count() >= 5
    assert shard_documents(docs.limit(0), 1000).count() == 0
