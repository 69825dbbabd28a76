"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths, what attention masked by document costs). Pieces are
placed longest first. Each goes to the open sequence that can take it under every
capacity and fits it best: the one whose residual vector is then smallest
(``"norm"``), or is most aligned with the piece's demand (``"dot"``). Residuals and
demands are shares of the capacity, weighted per dimension.

Documents longer than a sequence are cut into full pieces plus a shorter last
piece; full pieces need no search. The others are dealt in equal groups of
bounded size to the tasks, so the order of rows, the sizes of sources and
repeated documents never decide how much one task holds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.encode import encoded_texts, vocabulary_path
from tessera.plans.storage import stored
from tessera.plans.tables import table

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = f"{PIECES}, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence and the weight of each in the choice of a sequence."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], float)


def best_fit(lengths: np.ndarray, capacity: Capacity, choose: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence (numbered from 0) and the offset in it of each piece; pieces must fit an empty sequence."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    demands = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1)
    if (demands > limits).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    free = np.zeros((len(lengths), 3))  # what each sequence can still take
    n_open, low = 0, 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        need = demands[i]
        own = free[low:n_open]
        fits = np.flatnonzero((own >= need).all(1))
        if len(fits):
            share = own[fits] / limits * weights
            if choose == "norm":
                rest = share - need / limits * weights
                best = low + fits[np.argmin(np.einsum("ij,ij->i", rest, rest))]
            else:
                best = low + fits[np.argmax(share @ (need / limits * weights))]
        else:
            best = n_open
            free[best] = limits
            n_open += 1
        sequence[i], offset[i] = best, limits[0] - free[best, 0]
        free[best] -= need
        while low < n_open and free[low].min() < 1:  # full ones at the front need no more looks
            low += 1
    return sequence, offset


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int, tokens: int) -> DataFrame:
    """Encode every text (null as empty), append ``end_id`` and cut it into pieces of at most ``tokens`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            doc_ids = batch.column("doc_id").to_pylist()
            for doc_id, ids in zip(doc_ids, encoded_texts(vocabulary, batch.column("text").to_pylist(), end_id)):
                for k, start in enumerate(range(0, len(ids), tokens)):
                    own = ids[start : start + tokens]
                    rows.append((doc_id, k, start, len(own), zlib.crc32(own.tobytes())))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), choose: str = "norm", group_rows: int = 10_000) -> DataFrame:
    """``pieces`` (a stored table with a ``length`` column) with their ``sequence_id`` and ``offset``.

    Groups of about ``group_rows`` pieces are packed independently, which costs at most about one
    part-filled sequence a group. Pieces of length 0 take a document slot; an empty table gives no rows.
    """
    groups = max(1, round(pieces.count() / group_rows))
    row = F.monotonically_increasing_id()
    # The low 33 bits number the rows of a file split, so rows are dealt in turn.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(row), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), capacity, choose)
        group["sequence_id"] = group["_group"] + sequence * groups
        group["offset"] = offset
        return group.drop(columns="_group")

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema] + ["sequence_id bigint", "offset bigint"])
    return dealt.groupBy("_group").applyInPandas(place, schema)


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, end_id: int = 1, capacity: Capacity = Capacity(), choose: str = "norm"
) -> DataFrame:
    """Place every document of ``docs`` (``doc_id, text``; other columns are ignored) in training sequences.

    One row per piece: where it starts in its document, its length and the checksum of its ids, its
    sequence and its offset there. Null and empty texts are the end id alone; repeated rows are packed each.
    """
    vocabulary = vocabulary or vocabulary_path("word_bpe_49k.json")
    pieces = stored(cut_pieces(docs, vocabulary, end_id, capacity.tokens), "pieces")
    return pack(pieces, capacity, choose).select(*[c.split()[0] for c in PACKED.split(", ")])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"))
