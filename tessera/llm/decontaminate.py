"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names (capitalised words inside a sentence) and units
after a number turn into typed placeholders. Runs of template words and of the words as
they stand are joined by their hash. A document holds a question if most of the question's
runs occur in it, with each value of a placeholder standing for one value of the question.
Questions shorter than a run are looked for as a whole, word for word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.storage import stored
from tessera.plans.tables import table

UNITS = frozenset(
    "mm cm m km g kg mg t l ml s ms min h hours minutes seconds days weeks months years meters metres kilometers "
    "kilometres miles feet inches pounds grams kilograms tons liters litres dollars cents euros usd eur percent degrees".split()
)
# Scripts written without blanks (Thai to Khmer, Japanese, Chinese): each character counts as a word.
_JOINED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_TOKEN = re.compile(rf"[.!?:\n]|[0-9]+(?:[.,][0-9]+)*|[{_JOINED}]|[^\W_0-9{_JOINED}]+")
_ASCII_TOKEN = re.compile(r"[.!?:\n]|[0-9]+(?:[.,][0-9]+)*|[A-Za-z]+")
# Kinds of tokens, kept in the last bits of their hashes.
_PLAIN, _CAPITAL, _NUMBER, _UNIT, _MARK = range(5)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Bits of the filter that tells which runs may occur in the benchmark: 2 MB, whatever its size.
FILTER_BITS = 24


@dataclass(frozen=True)
class Match:
    """Template words in a run, and the share of a question's runs that a document must hold."""

    words: int = 8
    share: float = 0.5


class _Templates:
    """Turns texts into template words."""

    def __init__(self):
        self.known = {}

    def _code(self, token: str) -> int:
        lower = token.lower()
        if token[0].isdigit():
            kind = _NUMBER
        elif lower in UNITS:
            kind = _UNIT
        elif not token[0].isalpha():
            kind = _MARK
        else:
            kind = _CAPITAL if token[0].isupper() and not (len(token) > 1 and token.isupper()) else _PLAIN
        return xxhash.xxh3_64_intdigest(token.casefold()) & ~7 | kind

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """The hashes of the template words and of the words in lower case, which are placeholders, and the words."""
        tokens = (_ASCII_TOKEN if text.isascii() else _TOKEN).findall(text)
        if len(self.known) > 1_000_000:
            self.known.clear()
        for t in set(tokens):
            if t not in self.known:
                self.known[t] = self._code(t)
        codes = np.fromiter(map(self.known.__getitem__, tokens), np.uint64, len(tokens))
        kinds = (codes & np.uint64(7)).astype(np.int8)
        inner = kinds != _MARK
        before = np.concatenate([[_MARK], kinds[:-1]])[inner]
        kinds, codes = kinds[inner], codes[inner] & ~np.uint64(7)
        slots = np.select([kinds == _NUMBER, (kinds == _CAPITAL) & (before != _MARK), (kinds == _UNIT) & (before == _NUMBER)], [1, 2, 3], 0)
        template = np.where(slots > 0, slots.astype(np.uint64), codes)
        return template, codes, slots > 0, tokens if inner.all() else [t for t, keep in zip(tokens, inner) if keep]


def _hashes(codes: np.ndarray, words: int) -> np.ndarray:
    """The hash of the run of so many words from each place."""
    n = max(len(codes) - words + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(words):
        runs = (runs ^ codes[i : i + n]) * _MIX
        runs ^= runs >> np.uint64(31)
    return runs >> np.uint64(1)


def _among(runs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    bits = runs & np.uint64((1 << FILTER_BITS) - 1)
    return (wanted[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0


# size: words in the run; open: not mainly placeholders; n_runs, n_open: such runs in the text.
_RUNS = "text_id binary, place int, size int, run bigint, open boolean, n_runs int, n_open int, slots array<string>"


def _runs(texts: DataFrame, words: int, wanted: dict[int, np.ndarray] | None = None) -> DataFrame:
    """Runs of ``texts`` (``text_id, text``) as templates, with the values of their placeholders, and word for word.

    Runs of placeholders in the main say nothing as templates and are given word for word only; a text shorter
    than a run is one run. ``wanted`` has a filter of run hashes for each size of run to look for.
    """
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, filters = _Templates(), None if shared is None else shared.value
        for batch in batches:
            rows = []
            for text_id, text in zip(batch.column("text_id").to_pylist(), batch.column("text").to_pylist()):
                template, plain, slots, tokens = templates.read(text or "")
                before = np.concatenate([[0], np.cumsum(slots)])
                held = before[words:] - before[:-words]
                is_open = 2 * held <= words
                n_runs, n_open = len(held), int(is_open.sum())
                for codes, which in ((template, is_open), (plain, held > 0)):
                    if filters is not None and words not in filters:
                        break
                    runs = _hashes(codes, words)
                    for i in np.flatnonzero(which if filters is None else which & _among(runs, filters[words])).tolist():
                        own = np.flatnonzero(slots[i : i + words]).tolist() if codes is template else []
                        rows.append((text_id, i, words, int(runs[i]), bool(is_open[i]), n_runs, n_open, [tokens[i + k].lower() for k in own]))
                for size in [len(plain)] if filters is None else filters:
                    if 0 < size < words:
                        runs = _hashes(plain, size)
                        found = runs if filters is None else runs[_among(runs, filters[size])]
                        rows += [(text_id, 0, size, run, False, 1, 0, []) for run in np.unique(found).tolist()]
            columns = list(zip(*rows)) or [[]] * 8
            types = [pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in _RUNS.split(", ")])

    return texts.mapInArrow(find, _RUNS)


def _filter(runs: DataFrame) -> dict[int, np.ndarray]:
    """For each size of run, a bit for each value of the last FILTER_BITS bits of a hash that occurs."""
    bits = F.col("run").bitwiseAND((1 << FILTER_BITS) - 1)
    byte = F.call_function("shiftright", bits, F.lit(3)).alias("byte")
    flag = F.call_function("shiftleft", F.lit(1), bits.bitwiseAND(7).cast("int"))
    out: dict[int, np.ndarray] = {}
    for row in runs.groupBy("size", byte).agg(F.bit_or(flag).alias("flags")).collect():  # at most as many rows as the filters have bytes
        out.setdefault(row["size"], np.zeros(1 << (FILTER_BITS - 3), np.uint8))[row.byte] = row.flags
    return out


_ALIGNED = "text_id binary, question binary, asked_runs int, asked_open int, places array<int>, open_places array<int>, changed int"


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of the runs whose placeholders agree with the most frequent values, one to one."""
    names = [c.split()[0] for c in _ALIGNED.split(", ")]
    types = [pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32()]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            pairs = [set(zip(r["asked"], r["slots"])) for r in row["runs"]]
            counts = Counter(p for own in pairs for p in own)
            given, asked = {}, {}
            for a, b in sorted(counts, key=lambda p: (-counts[p], p[0] != p[1], p)):
                given.setdefault(a, b)
                asked.setdefault(b, a)
            agree = {(a, b) for a, b in counts if given[a] == b and asked[b] == a}
            kept = [(r, own) for r, own in zip(row["runs"], pairs) if own <= agree]
            places = {r["asked_at"] for r, _ in kept}
            open_places = {r["asked_at"] for r, _ in kept if r["open"]}
            changed = len({p for _, own in kept for p in own if p[0] != p[1]})
            rows.append((*(row[c] for c in names[:4]), list(places), list(open_places), changed))
        columns = list(zip(*rows)) or [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _text_id(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_id", F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, match: Match = Match()) -> DataFrame:
    """``text_id, item_id, share, changed`` for each distinct text of ``docs`` that holds a question of ``benchmark``.

    ``text_id`` is the MD5 of the text, ``share`` the part of the question's runs found (of all, or of those that
    aren't mainly placeholders, if that is more), ``changed`` the number of placeholders with another value
    than in the question. Texts without words match nothing.
    """
    items = stored(_runs(_text_id(benchmark).select("text_id", "text"), match.words), "questions")
    texts = _text_id(docs).select("text_id", F.col("text").cast("string").alias("text"))
    hits = _runs(texts, match.words, _filter(items)).select("text_id", "place", "run", "slots").dropDuplicates(["text_id", "place", "run"])
    asked = items.dropDuplicates(["text_id", "place", "run"]).drop("size").withColumnsRenamed(
        {"text_id": "question", "place": "asked_at", "slots": "asked", "n_runs": "asked_runs", "n_open": "asked_open"}
    )
    met = hits.join(asked, "run").withColumn("shift", F.col("place") - F.col("asked_at"))
    runs = F.collect_list(F.struct("asked_at", "open", "asked", "slots")).alias("runs")
    aligned = met.groupBy("text_id", "question", "asked_runs", "asked_open", "shift").agg(runs).drop("shift").mapInArrow(_agreeing, _ALIGNED)

    def part(places: str, of: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(places)))) / F.nullif(F.col(of), F.lit(0))

    share = F.greatest(part("places", "asked_runs"), part("open_places", "asked_open")).alias("share")
    found = aligned.groupBy("text_id", "question", "asked_runs", "asked_open").agg(share, F.max("changed").alias("changed"))
    named = _text_id(benchmark).select(F.col("text_id").alias("question"), "item_id").distinct()
    return found.filter(F.col("share") >= match.share).join(named, "question").select("text_id", "item_id", "share", "changed")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, match: Match = Match()) -> DataFrame:
    """``docs`` without those that hold a question of ``benchmark``."""
    leaks = stored(find_leaks(docs, benchmark, match).select("text_id").distinct(), "leaks")
    named = docs.withColumn("_text_id", F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")))))
    return named.join(leaks.withColumnRenamed("text_id", "_text_id"), "_text_id", "left_anti").select(*docs.columns)


def leaked_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question and how much of it was found."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = stored(find_leaks(docs, table(spark, tables_dir, "benchmark")), "leaks")
    return _text_id(docs).select("doc_id", "text_id").join(leaks, "text_id").select("doc_id", "item_id", "share", "changed")
