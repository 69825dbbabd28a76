"""From crawled documents to training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps,
with the same columns; the last returns the packed sequences. Every stage's result is
written as Parquet and read again, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import remove_leaks
from tessera.llm.near_copies import near_copies
from tessera.llm.packing import pack_documents
from tessera.llm.personal_data import mask_personal_data
from tessera.llm.toxicity import score, train_on_labels
from tessera.plans.storage import stored
from tessera.plans.tables import table

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below ``TOXIC``."""
    model = train_on_labels(docs, table(spark, tables_dir, "labels"))
    return score(docs, model, "_score").filter(F.col("_score") < TOXIC).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies; one row if it is repeated."""
    row = F.struct(F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row"))
    found = near_copies(docs.withColumn("doc_id", row))
    return found.filter("doc_id = class_id").withColumn("doc_id", F.col("doc_id.id")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return remove_leaks(docs, table(spark, tables_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("personal_data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the stored ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
