"""Token ids in binary files compressed by a grammar (Re-Pair), readable at random.

Documents are stored in ascending order of their id, in blocks of bounded size.
In each block, frequent pairs of neighbouring symbols are replaced by a new
symbol again and again; ids of the vocabulary are the symbols below ``base``.
The rules (left and right symbol) and the number of ids that each rule expands
to are stored with the block, so a range of a document is decoded by walking only
the symbols that cover it. Pairs never cross the end of a document.

A block is a row of a Parquet file with binary columns (little-endian unsigned
32-bit integers): Spark's writer commits files whole, also when a task is run again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.encode import encoded_texts, vocabulary_path
from tessera.plans.storage import scratch_path
from tessera.plans.tables import table

# part: range of doc_ids, in order; start: ids before the block in its part. doc_ids may hold nulls.
BLOCK = (
    "part int, start bigint, n_tokens bigint, base bigint, doc_ids array<bigint>, token_counts binary, "
    "symbol_counts binary, symbols binary, left binary, right binary, expanded binary"
)
_NAMES = [c.split()[0] for c in BLOCK.split(", ")]
_BUCKET_BITS = 20


def _packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, "<u4").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4").astype(np.int64)


def compress(ids: np.ndarray, ends: np.ndarray, base: int, least: int = 32) -> tuple[np.ndarray, ...]:
    """Replace pairs until none occurs ``least`` times: symbols, symbols per document, rules and their lengths.

    Each pass takes all pairs at least a 32nd as frequent as the most frequent one. Occurrences that
    overlap are replaced from the left.
    """
    if len(ids) and int(ids.max()) >= base:
        raise ValueError(f"token ids must be below {base}, where the symbols for pairs begin; choose a larger base")
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), bool)  # the last symbol of its document
    last[ends[ends > 0] - 1] = True
    left, right, expanded = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    draw, pair_of = np.random.default_rng(3), np.zeros(1 << _BUCKET_BITS, np.int64)
    while len(symbols) > 1:
        # Pairs are counted by a hash, drawn anew in each pass; a pair stands for its bucket, others wait.
        mix = np.uint32(2 * draw.integers(2**31) + 1)
        bucket = (symbols[:-1] * mix + symbols[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(32 - _BUCKET_BITS)
        bucket[last[:-1]] = 1 << _BUCKET_BITS
        sizes = np.bincount(bucket, minlength=(1 << _BUCKET_BITS) + 1)
        sizes[-1] = 0
        at = np.flatnonzero((sizes >= max(least, int(sizes.max()) // 32))[bucket])
        own, pairs = bucket[at], symbols[at].astype(np.int64) << 32 | symbols[at + 1]
        pair_of[own] = pairs
        same = pair_of[own] == pairs
        at, own = at[same], own[same]
        often = np.flatnonzero(np.bincount(own, minlength=1) >= least)
        if not len(often):  # a frequent pair can have waited behind another one of its bucket
            at = np.flatnonzero((sizes >= least)[bucket])
            waiting = np.unique(symbols[at].astype(np.int64) << 32 | symbols[at + 1], return_counts=True)[1]
            if waiting.max(initial=0) < least:
                break
            continue
        number = np.full(1 << _BUCKET_BITS, -1)
        number[often] = np.arange(len(often))
        rule, found = number[own], pair_of[often]
        at, rule = at[rule >= 0], rule[rule >= 0]
        run = np.concatenate([[0], np.cumsum(np.diff(at) > 1)])  # overlapping places follow each other
        first = np.flatnonzero(np.concatenate([[True], np.diff(run) > 0]))
        keep = (np.arange(len(at)) - first[run]) % 2 == 0
        at, rule = at[keep], rule[keep]
        new = base + len(left)
        a, b = found >> 32, found & 0xFFFFFFFF
        size = _sizes(a, base, expanded) + _sizes(b, base, expanded)
        left, right, expanded = np.append(left, a), np.append(right, b), np.append(expanded, size)
        symbols[at] = new + rule
        last[at] = last[at + 1]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, last = symbols[stay], last[stay]
    symbol_ends = np.flatnonzero(last) + 1
    return symbols, np.diff(symbol_ends, prepend=0), left, right, expanded


def _sizes(symbols: np.ndarray, base: int, expanded: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    return np.append(expanded, 1)[np.where(symbols < base, len(expanded), symbols.astype(np.int64) - base)]


def expand(symbols: np.ndarray, base: int, left: np.ndarray, right: np.ndarray, expanded: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    rules = base + np.arange(len(left))  # all rules are written out once, the deeper ones in several passes
    while (inner := rules >= base).any():
        at = np.arange(len(rules)) + np.cumsum(inner) - inner
        longer = np.empty(len(rules) + int(inner.sum()), np.int64)
        longer[at[~inner]] = rules[~inner]
        longer[at[inner]], longer[at[inner] + 1] = left[rules[inner] - base], right[rules[inner] - base]
        rules = longer
    sizes = _sizes(symbols, base, expanded)
    out = np.repeat(symbols, sizes)
    starts = np.cumsum(sizes) - sizes
    written = np.cumsum(expanded) - expanded
    for size in np.unique(expanded):
        own = np.flatnonzero((sizes == size) & (symbols >= base))
        places = np.arange(size)
        out[starts[own, None] + places] = rules[written[symbols[own].astype(np.int64) - base][:, None] + places]
    return out


def expand_range(symbols: np.ndarray, base: int, left: np.ndarray, right: np.ndarray, expanded: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (excluded) of a document, expanding only the symbols that cover them."""
    after = np.cumsum(_sizes(symbols, base, expanded))
    a, b = np.searchsorted(after, start, "right"), np.searchsorted(after, stop, "left") + 1
    skipped = int(after[a - 1]) if a else 0
    return expand(symbols[a:b], base, left, right, expanded)[start - skipped : stop - skipped]


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0, base: int = 1 << 17, block_tokens: int = 1_000_000) -> None:
    """Encode ``docs`` (``doc_id, text``; null text as empty) and write the blocks to the new folder ``path``.

    Rows that share a doc_id follow each other; a null doc_id comes first. A block closes once it holds
    ``block_tokens`` ids, so only a single longer document makes a larger one.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def block() -> pa.RecordBatch:
            counts = np.array([len(x) for x in held])
            symbols, per_doc, left, right, expanded = compress(np.concatenate(held), np.cumsum(counts), base)
            row = [part, before, size, base, list(doc_ids), *map(_packed, (counts, per_doc, symbols, left, right, expanded))]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 6]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], _NAMES)

        for batch in batches:
            ids_of = encoded_texts(vocabulary, batch.column("text").to_pylist(), end_id)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), ids_of):
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids)
                if size >= block_tokens:
                    yield block()
                    before, doc_ids, held, size = before + size, [], [], 0
        if held:
            yield block()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Each stored document: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, its ``ids``.

    ``start`` counts the ids of all documents before it.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    # One row per part, of which there are as many as the writing job had tasks.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    schema = "part int, doc_id bigint, start_in_part bigint, n_tokens bigint, ids_crc32 bigint"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                counts, base = _unpacked(b["token_counts"]), b["base"]
                ids = expand(np.frombuffer(b["symbols"], "<u4"), base, *(_unpacked(b[c]) for c in ("left", "right", "expanded")))
                ends = np.cumsum(counts)
                own = [ids[e - n : e] for e, n in zip(ends.tolist(), counts.tolist())]
                columns = [
                    pa.array(np.full(len(counts), b["part"], np.int32)), pa.array(b["doc_ids"], pa.int64()),
                    pa.array(b["start"] + ends - counts), pa.array(counts),
                    pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64()),
                ]
                names = ["part", "doc_id", "start_in_part", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int64) for x in own], pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    documents = blocks.mapInArrow(decode, schema + (", ids array<bigint>" if with_ids else ""))
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    return documents.join(offsets, "part").select("doc_id", start, "n_tokens", "ids_crc32", *["ids"] * with_ids)


def read_range(spark: SparkSession, path: str, doc_id: int, start: int, stop: int) -> list[int]:
    """Ids ``start`` to ``stop`` (excluded) of one document, decoding nothing else; empty if it isn't stored."""
    blocks = spark.read.schema(BLOCK).parquet(path).filter(F.array_contains("doc_ids", doc_id))
    for b in blocks.limit(1).collect():
        k, ends = b.doc_ids.index(doc_id), np.cumsum(_unpacked(b.symbol_counts))
        own = _unpacked(b.symbols)[int(ends[k - 1]) if k else 0 : int(ends[k])]
        return expand_range(own, b.base, _unpacked(b.left), _unpacked(b.right), _unpacked(b.expanded), start, stop).tolist()
    return []


def stored_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as compressed token files, then read back from them."""
    path = scratch_path(spark, "tokens")
    write_tokens(table(spark, tables_dir, "documents"), path, vocabulary_path("byte_bpe_50k.json"))
    return read_tokens(spark, path, with_ids=False)
