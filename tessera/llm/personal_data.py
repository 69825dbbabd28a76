"""Personal data in texts: general patterns, and identifiers learned from their context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their
form. They are also seeds for identifiers whose form says nothing (customer numbers,
mistyped card numbers): the words around seeds become lexical patterns. A pattern is
trusted by the share of its instances that are seeds or trusted themselves, an
instance by the patterns it occurs in; both are scored in turns over the graph of
patterns and instances. Identifiers in the context of a pattern that stays above a
threshold are personal data of the kind of its seeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import Kind, count_of, labelled, of_kind, replaced, spans
from tessera.plans.storage import stored
from tessera.plans.tables import table


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# A number is a run of digits with single blanks or hyphens between them; only whole runs count.
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda t: t.contains("@")),
    Kind(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda t: t.rlike(r"[0-9]\.[0-9]"),
        lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    ),
    Kind("card", _CARD, lambda t: t.rlike(r"[0-9][\x20-]?[0-9]"), lambda v: F.call_function("luhn_check", _digits(v))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: t.contains("+"), lambda v: F.char_length(_digits(v)).between(9, 15)),
]
# Words that mix in a digit among their first characters: what identifiers without a known form look like.
UNKNOWN = Kind("unknown", r"(?<![\p{L}\p{N}])(?=[A-Za-z-]{0,8}[0-9])[A-Za-z0-9][A-Za-z0-9._/-]{4,}+[A-Za-z0-9]?", lambda t: t.rlike("[0-9]"))


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def _occurrences(docs: DataFrame) -> DataFrame:
    """Each seed and each unknown identifier with the patterns around it; copies of a text count once."""
    text = F.col("text")

    def found(kind: Kind) -> Column:
        fields = ("start", "end", "value", "before", "after")
        return F.transform(spans(text, kind), lambda s: F.struct(F.lit(kind.name).alias("kind"), *[s[f].alias(f) for f in fields]))

    rows = docs.select(_text(docs).alias("text")).filter(text.rlike("[0-9@]"))
    rows = rows.select(F.sha2(text, 256).alias("digest"), F.explode(F.concat(*map(found, [*KINDS, UNKNOWN]))).alias("s"))
    left = F.lower(F.regexp_extract("s.before", r"(\p{L}+)[^\p{L}\n]*$", 1))
    right = F.lower(F.regexp_extract("s.after", r"^[^\p{L}\n]*(\p{L}+)", 1))
    patterns = F.filter(
        F.array(F.when(left != "", F.concat(left, F.lit(" *"))), F.when((left != "") & (right != ""), F.concat_ws(" * ", left, right))),
        lambda p: p.isNotNull(),
    )
    return rows.select("digest", "s.kind", "s.start", "s.end", "s.value", patterns.alias("patterns")).distinct()


def score_patterns(edges: DataFrame, rounds: int = 3, doubt: float = 2.0) -> DataFrame:
    """``pattern, kind, trust`` from ``edges``: distinct ``pattern, value, kind`` (``unknown`` unless a seed).

    Trust is the summed score of a pattern's instances over their number plus ``doubt``, so that rare
    patterns stay below common ones.
    """
    totals = edges.groupBy("pattern").agg(F.count_distinct("value").alias("n"))
    seeds = edges.filter(F.col("kind") != UNKNOWN.name).groupBy("pattern", "kind").agg(F.count("*").cast("double").alias("seeds"))
    known = seeds.join(totals, "pattern").checkpoint()
    unknown = edges.filter(F.col("kind") == UNKNOWN.name).select("pattern", "value")
    trust = known.withColumn("trust", F.col("seeds") / (F.col("n") + doubt))
    for _ in range(rounds):
        linked = unknown.join(trust.select("pattern", "kind", "trust"), "pattern")
        score = (1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("score")
        instances = linked.groupBy("value", "kind").agg(score)
        gained = linked.select("pattern", "value", "kind").join(instances, ["value", "kind"]).groupBy("pattern", "kind").agg(F.sum("score").alias("gained"))
        total = F.col("seeds") + F.coalesce("gained", F.lit(0.0))
        trust = known.join(gained, ["pattern", "kind"], "left").select(*known.columns, (total / (F.col("n") + doubt)).alias("trust")).checkpoint()
    return trust.select("pattern", "kind", "trust")


def learned_spans(docs: DataFrame, threshold: float = 0.8, rounds: int = 3) -> DataFrame:
    """Identifiers found by context: one row per distinct text (its SHA-256 as ``digest``) with ``learned`` spans."""
    occurrences = stored(_occurrences(docs), "identifiers")
    edges = occurrences.select(F.explode("patterns").alias("pattern"), "value", "kind").distinct().checkpoint()
    trusted = score_patterns(edges, rounds).filter(F.col("trust") >= threshold)
    unknown = occurrences.filter(F.col("kind") == UNKNOWN.name)
    found = unknown.select("digest", "start", "end", "value", F.explode("patterns").alias("pattern")).join(trusted, "pattern")
    best = found.groupBy("digest", "start", "end", "value").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
    span = F.struct(*[F.col(c).alias(c) for c in ("start", "end", "kind", "value")])
    return best.groupBy("digest").agg(F.sort_array(F.collect_list(span)).alias("learned"))


def find_personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with ``found``: spans ``(order, start, end, kind)`` by kind as in ``KINDS``, then start.

    Learned spans follow with orders from ``len(KINDS)`` on; they never overlap those found by form. Every
    row comes back, repeated ones too; null texts count as empty. A column named ``found``, ``learned`` or
    ``digest`` is replaced.
    """
    docs = docs.drop("found", "learned", "digest")
    learned = learned_spans(docs, threshold)
    with_learned = docs.withColumn("digest", F.sha2(_text(docs), 256)).join(learned, "digest", "left")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = F.concat(*[of_kind(spans(text, k), i, k.name) for i, k in enumerate(KINDS)])
    order = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k.name), F.lit(len(KINDS) + i))])
    new = F.filter("learned", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    typed = F.transform(new, lambda s: F.struct(order[s["kind"]].alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    found = F.when(F.col("learned").isNull(), F.col("base")).otherwise(F.concat("base", F.sort_array(typed)))
    return with_learned.withColumn("base", base).withColumn("found", found).select(*docs.columns, "found")


def mask_personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by the kind in brackets, such as ``[email]``.

    A learned identifier is replaced wherever it stands in the text that it was found in. Null texts stay null.
    """
    learned = learned_spans(docs, threshold)
    joined = docs.withColumn("_digest", F.sha2(_text(docs), 256)).join(learned.withColumnsRenamed({"digest": "_digest", "learned": "_learned"}), "_digest", "left")
    text = F.col("text").cast("string")
    for kind in KINDS:
        text = replaced(text, kind, f"[{kind.name}]")
    values = F.transform("_learned", lambda s: s["value"])
    unknown = Kind(UNKNOWN.name, UNKNOWN.pattern, lambda t: F.col("_learned").isNotNull(), lambda v: F.array_contains(values, v))
    return joined.withColumn("text", text).withColumn("text", replaced(F.col("text"), unknown, "[identifier]")).select(*docs.columns)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by form, a digest of their places, and all places."""
    found = find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("found", lambda s: s["order"] < len(KINDS))
    counts = [count_of(base, k.name).alias(f"n_{k.name}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(labelled(base), 256).alias("base_sha256"), labelled(F.col("found")).alias("spans"))
