"""Secrets in every version of every file, scanning each content only once.

The ledger is a folder of Parquet rows, one per content (addressed by its SHA-256)
and run, saying which rule versions have been applied and what they found. A run
looks up the contents of its versions there and scans only pairs of content and
rule version that are new: a copied, renamed or restored file costs a lookup, and
a changed rule is applied alone. Findings are joined back to all paths.

Each rule finds leftmost matches that don't overlap; those failing its test are
dropped without another try at the same place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import Kind, count_of, labelled, spans
from tessera.plans.storage import scratch_path
from tessera.plans.tables import table

LEDGER = "blob string, rules array<string>, findings array<struct<rule:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise ``version`` with every change, so that known contents are scanned again."""

    kind: Kind
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind.name}@{self.version}"


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""

ASSIGN = Rule(Kind("assign", _ASSIGNED, lambda t: t.rlike("[:=]"), lambda v: F.char_length(F.regexp_extract(v, _ASSIGNED, 1)) >= 12))
ACCESS = Rule(Kind("access", "AKIA[A-Z0-9]{14,}+", lambda t: t.contains("AKIA")))
HEX = Rule(Kind("hex", "[0-9a-f]{16,}+", lambda t: t.rlike("[0-9]|[a-f]{16}")))
BASE_RULES = [ASSIGN, ACCESS, HEX]
# Formats that their issuers publish.
ISSUED_RULES = [
    Rule(Kind("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", lambda t: t.contains("PRIVATE KEY-----"))),
    Rule(Kind("code_host", "gh[pousr]_[A-Za-z0-9]{36,}+", lambda t: t.rlike("gh[pousr]_"))),
    Rule(Kind("chat", "xox[abprs]-[A-Za-z0-9-]{10,}+", lambda t: t.contains("xox"))),
    Rule(Kind("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", lambda t: t.contains("eyJ"))),
]


def _addressed(versions: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return versions.withColumn("text", text).withColumn("blob", F.sha2(text, 256))


def update_ledger(versions: DataFrame, ledger: str, rules: list[Rule]) -> None:
    """Scan what is new in ``versions`` (a ``text`` column; null as empty) and append it to the folder ``ledger``."""
    spark = versions.sparkSession
    keys = F.array(*[F.lit(r.key) for r in rules])
    seen = ledger_rows(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    contents = _addressed(versions).groupBy("blob").agg(F.first("text").alias("text"))
    due = F.array_except(keys, F.coalesce(F.col("seen"), F.array().cast("array<string>")))
    new = contents.join(seen, "blob", "left").withColumn("rules", due).filter(F.size("rules") > 0)

    def findings(rule: Rule):
        wanted = F.when(F.array_contains("rules", rule.key), F.col("text"))  # null finds nothing
        return F.transform(spans(wanted, rule.kind), lambda s: F.struct(F.lit(rule.key).alias("rule"), s["start"].alias("start"), s["end"].alias("end")))

    new.select("blob", "rules", F.concat(*map(findings, rules)).alias("findings")).write.mode("append").parquet(ledger)


def ledger_rows(spark: SparkSession, ledger: str) -> DataFrame:
    """The rows of a ledger; none if it has not been started."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger)


def scan_versions(versions: DataFrame, ledger: str, rules: list[Rule]) -> DataFrame:
    """``versions`` without ``text``, with ``blob`` and ``secrets``: structs ``(start, order, end, kind)`` in order.

    ``order`` is the place of the rule in ``rules``. Every row of ``versions`` comes back, repeated ones
    too; null and empty texts have no secrets. Columns named ``blob`` or ``secrets`` are replaced.
    """
    update_ledger(versions, ledger, rules)
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))])
    kind = F.element_at(F.split("finding.rule", "@"), 1)
    finding = F.struct(F.col("finding.start").alias("start"), order[F.col("finding.rule")].alias("order"), F.col("finding.end").alias("end"), kind.alias("kind"))
    current = ledger_rows(versions.sparkSession, ledger).select("blob", F.explode("findings").alias("finding"))
    current = current.filter(F.col("finding.rule").isin([r.key for r in rules]))
    # A content scanned by two runs at once is in the ledger twice: a set holds its findings once.
    per_blob = current.groupBy("blob").agg(F.sort_array(F.collect_set(finding)).alias("secrets"))
    return _addressed(versions.drop("blob", "secrets")).drop("text").join(per_blob, "blob", "left")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three general kinds, a digest of their places, and all places."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_versions(docs, scratch_path(spark, "secret-ledger"), BASE_RULES + ISSUED_RULES)
    secrets = F.coalesce("secrets", F.array().cast(dict(found.dtypes)["secrets"]))
    base = F.filter("all", lambda s: s["order"] < len(BASE_RULES))
    counts = [count_of(F.col("all"), r.kind.name).alias(f"n_{r.kind.name}") for r in BASE_RULES]
    return found.withColumn("all", secrets).select("doc_id", *counts, F.sha2(labelled(base), 256).alias("base_sha256"), labelled(F.col("all")).alias("spans"))
