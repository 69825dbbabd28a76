"""Language identification in two steps: the language family first, then the language within it.

Languages of one family share most letter sequences, so a single classifier over all of them spends its
weights on telling families apart. Here one set of linear support vector machines, one for each pair of
families, decides the family, and further ones, for each pair of languages of that family, decide the
language. A text is described by the frequencies of its runs of one to four characters, hashed to a fixed
number of features. Each pair is trained in a task of its own on a sample of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.storage import stored
from tessera.plans.tables import table

FEATURES = 2**15
LONGEST = 4
# Characters described at a time; longer texts are described in pieces and added up.
PIECE = 500_000
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_BREAKS = re.compile(r"[\W\d_]+")
# Languages by family, as ISO 639-1 codes. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["am", "ar", "he", "mt"],
}


def family_of(language: str) -> str:
    """The family of a language code such as ``fr`` or ``pt-BR``; the code itself if it is in none."""
    base = re.split("[-_]", language.lower())[0]
    return next((f for f, members in FAMILIES.items() if base in members), language)


def describe(text: str) -> np.ndarray:
    """Frequencies of the character runs in ``text``, as logarithms with unit length; zeros without letters."""
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(text), PIECE):
        words = " " + _BREAKS.sub(" ", text[start : start + PIECE].lower()).strip() + " "
        chars = np.frombuffer(words.encode("utf-32-le", "replace"), np.uint32)
        run = np.zeros(len(chars), np.uint32)
        for length in range(1, LONGEST + 1):
            run = (run[: len(chars) - length + 1] ^ chars[length - 1 :]) * np.uint32(0x9E3779B1)
            if not len(run):
                break
            run ^= run >> np.uint32(15)
            counts += np.bincount((run * np.uint32(0x85EBCA6B)) >> np.uint32(17), minlength=FEATURES)
    found = np.log1p(counts).astype(np.float32)
    return found / max(float(np.sqrt(found @ found)), 1e-9)


def fit(rows: np.ndarray, sides: np.ndarray, cost: float = 10.0, passes: int = 20) -> np.ndarray:
    """Weights of the linear support vector machine that tells ``sides`` (1 and -1) apart, by dual coordinate ascent."""
    weights, alpha = np.zeros(rows.shape[1], np.float32), np.zeros(len(rows))
    size = (rows * rows).sum(1)
    costs = cost * len(rows) / (2 * np.where(sides > 0, (sides > 0).sum(), (sides < 0).sum()))
    order = np.random.default_rng(7)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            if size[i] > 0:
                new = min(max(alpha[i] + (1 - sides[i] * float(rows[i] @ weights)) / size[i], 0.0), costs[i])
                if new != alpha[i]:
                    weights += np.float32((new - alpha[i]) * sides[i]) * rows[i]
                    moved, alpha[i] = max(moved, abs(new - alpha[i])), new
        if moved < 1e-3:
            break
    return weights


@dataclass
class LanguageModel:
    """``languages`` by family and, for each pair ``(a, b)`` of families or languages, weights that are positive for ``a``."""

    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def winner(self, names: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The name that wins most of its pairs, then by the larger sum of margins, and how sure its closest pair is."""
        own = {n: [margins[n, m] if (n, m) in margins else -margins[m, n] for m in names if m != n] for n in names}
        best = max(names, key=lambda n: (sum(v > 0 for v in own[n]), sum(own[n])))
        return best, 1 / (1 + float(np.exp(-4 * np.clip(min(own[best], default=9.0), -9, 9))))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and certainty; ``und`` with 0 for a text without letters, or if nothing was learned."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        margins = dict(zip(self.pairs, (self.weights @ describe(text)).tolist()))
        family, sure = self.winner(sorted(self.languages), {(a[1:], b[1:]): m for (a, b), m in margins.items() if a[0] == "f"})
        language, also = self.winner(self.languages[family], {(a[1:], b[1:]): m for (a, b), m in margins.items() if a[0] == "l"})
        return language, sure * also


def train(labelled: DataFrame, per_language: int = 800) -> LanguageModel:
    """Learn from ``labelled`` (``text, lang``), from at most ``per_language`` distinct texts of each language.

    Texts without letters and rows without ``lang`` are ignored. The texts are chosen by a hash of their
    content, so that copies count once and repeated runs choose the same.
    """
    known = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).filter("lang is not null").filter(F.col("text").rlike(r"\p{L}"))
    place = F.dense_rank().over(Window.partitionBy("lang").orderBy("at"))
    # Only hashes are ordered; the chosen ones then find their texts.
    hashes = known.select("lang", F.xxhash64("text").alias("at")).distinct()
    chosen = stored(hashes.withColumn("place", place).filter(F.col("place") <= per_language).drop("place"), "language-sample")
    texts = stored(known.withColumn("at", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "at"]).dropDuplicates(["lang", "at"]), "language-texts")
    # One row per language, of which there are some hundred at most.
    names = sorted(r.lang for r in texts.select("lang").distinct().collect())
    languages: dict[str, list[str]] = {}
    for name in names:
        languages.setdefault(family_of(name), []).append(name)
    # Families are marked f and languages l, as both can have the same name.
    pairs = [("f" + a, "f" + b) for a, b in combinations(sorted(languages), 2)]
    pairs += [("l" + a, "l" + b) for members in languages.values() for a, b in combinations(members, 2)]
    if not pairs:
        return LanguageModel(languages, [], np.zeros((0, FEATURES), np.float32))
    roles = {n: [(i, 1 if m == a else -1) for i, (a, b) in enumerate(pairs) for m in ("l" + n, "f" + family_of(n)) if m in (a, b)] for n in names}
    task = "pair int, side int"
    sides = F.create_map(*(v for n in names for v in (F.lit(n), F.array(*(F.struct(F.lit(p).alias("pair"), F.lit(s).alias("side")) for p, s in roles[n])).cast(f"array<struct<{task}>>"))))
    dealt = texts.withColumn("t", F.explode(sides[F.col("lang")])).select("t.pair", "t.side", "text")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.stack([describe(t) for t in group["text"]])
        return pd.DataFrame({"pair": [group["pair"].iloc[0]], "weights": [fit(rows, group["side"].to_numpy()).tobytes()]})

    # One row of fixed size per pair.
    fitted = {r.pair: np.frombuffer(r.weights, np.float32) for r in dealt.groupBy("pair").applyInPandas(learn, "pair int, weights binary").collect()}
    return LanguageModel(languages, pairs, np.stack([fitted[i] for i in range(len(pairs))]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), read from the whole ``text``; columns of these names are replaced.

    ``und`` with the score 0 stands for texts without letters, null and empty ones included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(t) for t in batch], columns=["lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    return kept.withColumn("_found", predicted(F.col("text").cast("string"))).select(*(F.col(f"`{c}`") for c in kept.columns), "_found.*")


def held_out(docs: DataFrame) -> Column:
    """Documents whose language is never learned from."""
    return F.crc32(docs["doc_id"].cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document, learned from four fifths of them."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs.filter(~held_out(docs)).select("text", "lang"))
    return identify(docs.select("doc_id", held_out(docs).alias("held_out"), "text"), model).drop("text")
