"""Shards of bounded size by extendible hashing.

A document belongs to the bucket named by the first bits of its hash. Only buckets
over the byte limit split, each on its next bit, until every bucket fits; the others
keep their short names. Shard sizes then follow the data, and a later, larger
collection splits some shards without moving the documents of the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.storage import checkpoint_dir, scratch_path, stored
from tessera.plans.tables import table

HASH_BITS = 63
# Bits looked at in one pass over the sizes.
STEP = 10
# Shards of equal rows that one task fills.
SHARDS_PER_TASK = 4


def _hash(docs: DataFrame) -> Column:
    return F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def _prefix(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, (F.lit(HASH_BITS) - bits).cast("int"))


def split_buckets(sizes: DataFrame, limit: int) -> DataFrame:
    """The buckets for ``sizes`` (``hash, bytes`` of each row): ``first, last`` hash, ``depth``, ``bytes, parts, most``.

    A bucket of one hash can't split. If its rows exceed the limit together, ``parts`` tasks fill shards with
    ``most`` of them each; ``parts`` is 0 for all other buckets. A single larger document is a bucket of its own.
    """
    checkpoint_dir(sizes.sparkSession)
    depth, open_rows, done = 0, sizes, None
    while True:
        deepest = min(depth + STEP, HASH_BITS)
        cells = open_rows.groupBy(_prefix(F.col("hash"), F.lit(deepest)).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"), F.max("bytes").alias("largest"))
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
        prefix = F.call_function("shiftright", F.col("cell"), F.lit(deepest) - F.col("depth"))
        nodes = levels.groupBy("depth", prefix.alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"), F.max("largest").alias("largest"))
        fits = (F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == HASH_BITS)
        nodes = nodes.withColumn("fits", fits).checkpoint()
        split = nodes.filter(~F.col("fits")).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        # A bucket is a node that fits below one that doesn't; the first level has no parent to ask.
        below = nodes.filter("fits").withColumn("parent", F.call_function("shiftright", F.col("prefix"), F.lit(1)))
        own = below.filter(F.col("depth") == depth).unionByName(below.join(split, ["depth", "parent"], "left_semi"))
        width = (F.lit(HASH_BITS) - F.col("depth")).cast("int")
        first = F.call_function("shiftleft", F.col("prefix"), width)
        last = first + F.call_function("shiftright", F.lit((1 << HASH_BITS) - 1), F.col("depth"))
        parts = F.when((F.col("rows") > 1) & (F.col("bytes") > limit), F.ceil(F.col("bytes") / (SHARDS_PER_TASK * limit))).otherwise(0)
        most = F.greatest(F.floor(limit / F.greatest("largest", F.lit(1))), F.lit(1))
        name = F.concat(F.lit("b"), F.when(F.col("depth") > 0, F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))).otherwise(""))
        buckets = own.select(first.alias("first"), last.alias("last"), "depth", "bytes", parts.cast("int").alias("parts"), most.alias("most"), name.alias("bucket"))
        done = buckets if done is None else done.unionByName(buckets)
        over = nodes.filter(~F.col("fits") & (F.col("depth") == deepest)).select(F.col("prefix").alias("cell"))
        if over.isEmpty():
            return done
        at_cell = sizes.withColumn("cell", _prefix(F.col("hash"), F.lit(deepest)))
        open_rows = at_cell.join(over, "cell", "left_semi").drop("cell").checkpoint()
        # The next pass starts below the cells that are known to be too large.
        depth = deepest + 1


def shard_documents(docs: DataFrame, limit: int) -> DataFrame:
    """``docs`` (``doc_id, text``, any others) with ``shard`` and ``n_bytes`` of its text (0 for null).

    Shards hold at most ``limit`` bytes of text unless one document alone exceeds it. Rows equal in both
    columns share a hash; where they exceed the limit together they are numbered and fill shards in that order. Columns of these names are replaced.
    """
    rows = docs.drop("shard", "n_bytes").withColumn("n_bytes", F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("bigint"))
    rows = rows.withColumn("_hash", _hash(rows))
    sizes = rows.select(F.col("_hash").alias("hash"), F.col("n_bytes").alias("bytes"))
    # Files have a known size, so that Spark can broadcast a small directory instead of moving all texts.
    buckets = stored(split_buckets(sizes, limit), "buckets")
    shallowest = buckets.agg(F.coalesce(F.min("depth"), F.lit(0))).first()[0]
    directory = buckets.select(
        _prefix(F.col("first"), F.lit(shallowest)).alias("_entry"), F.col("first").alias("_first"), F.col("last").alias("_last"),
        F.col("parts").alias("_parts"), F.col("most").alias("_most"), F.col("bucket").alias("_bucket"),
    )
    # Numbered where rows are read: a task that runs again then gives them the same places.
    entry = rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_entry", _prefix(F.col("_hash"), F.lit(shallowest)))
    placed = entry.join(directory, "_entry").filter(F.col("_hash").between(F.col("_first"), F.col("_last")))
    columns = rows.drop("_hash").columns
    sharded = placed.filter("_parts = 0").select(*columns, F.col("_bucket").alias("shard"))
    if buckets.filter("parts > 0").isEmpty():
        return sharded
    equal = placed.filter("_parts > 0").withColumn("_part", F.pmod(F.xxhash64("_row"), F.col("_parts")))
    number = F.row_number().over(Window.partitionBy("_bucket", "_part").orderBy("_row")) - 1
    filled = F.concat_ws("-", "_bucket", "_part", F.floor(number / F.col("_most")))
    return sharded.unionByName(equal.withColumn("shard", filled).select(*columns, "shard"))


def write_shards(docs: DataFrame, path: str, limit: int) -> None:
    """Write each shard of ``docs`` as its own file in the new folder ``path``, under ``shard=<name>``."""
    shard_documents(docs, limit).repartition("shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written in shards of at most 64 MB of text: where each one lies, read from the files."""
    path = scratch_path(spark, "shards")
    write_shards(table(spark, tables_dir, "documents"), path, 64 << 20)
    return spark.read.option("basePath", path).parquet(path).select("doc_id", "shard", "n_bytes")
