"""TF-IDF and related text operators over ``doc_id, text`` line tables.

Tokens are lower-cased ASCII letter runs. Term frequency is a term's share of
its document's tokens; inverse document frequency is the unsmoothed
``log10(N / df)`` with N the number of documents, those without tokens
included. Scores are ``tf * idf`` and are never normalised.

Plans avoid windows keyed on a document or a term: a single large document
(or a very common term) would otherwise land whole in one task. Per-document
totals are grouped with partial aggregation and joined back instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import ascii_terms, base_name, is_hidden_name
from tessera.operators.order import top_k, with_position
from tessera.operators.skew import SMALL, lookup_join, spread_join
from tessera.plans.storage import checkpoint_dir, stored
from tessera.sources.corpus import documents


def tokenize(docs: DataFrame) -> DataFrame:
    """One row per token occurrence: ``doc_id, term``."""
    return docs.select("doc_id", F.explode(ascii_terms("text")).alias("term"))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each document: ``doc_id, term, n``."""
    tokens = tokenize(docs).filter(F.col("doc_id").isNotNull() & F.col("term").isNotNull())
    return tokens.groupBy("doc_id", "term").agg(F.count("*").alias("n"))


def corpus_term_counts(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """``doc_id, term, n`` straight from ``path, line`` rows and the directory listing.

    A listing of up to ``SMALL`` documents goes to every executor, so that only the counts are shuffled, once. With
    more documents, tokens are counted per (path, term) first and only those rows meet the listing.
    """
    listed = documents(listing)
    # One row more than fits tells that there are too many.
    if listed.limit(SMALL + 1).count() <= SMALL:
        named = lines.join(F.broadcast(listed), "path").select("doc_id", F.col("line").alias("text"))
        return term_counts(named)
    readable = lines.filter(~is_hidden_name(base_name("path")))
    tokens = readable.select("path", F.explode(ascii_terms("line")).alias("term"))
    per_path = tokens.groupBy("path", "term").agg(F.count("*").alias("n"))
    listed = spread_join(per_path, documents(listing), "path", "term")
    return listed.groupBy("doc_id", "term").agg(F.sum("n").alias("n"))


def doc_lengths(counts: DataFrame) -> DataFrame:
    """Tokens per document: ``doc_id, n_tokens``."""
    return counts.groupBy("doc_id").agg(F.sum("n").alias("n_tokens"))


def doc_frequency(counts: DataFrame) -> DataFrame:
    """Documents containing each term: ``term, df``."""
    # count_if keeps n referenced, so this branch shares the counting shuffle.
    return counts.groupBy("term").agg(F.count_if(F.col("n") > 0).alias("df"))


def _n(n_docs: Column | int) -> Column:
    return n_docs if isinstance(n_docs, Column) else F.lit(n_docs)


def inverse_doc_frequency(doc_freq: DataFrame, n_docs: Column | int) -> DataFrame:
    """``term, idf`` with ``idf = log10(N / df)``; ``n_docs`` is a number or a scalar column."""
    return doc_freq.select("term", F.log10(_n(n_docs).cast("double") / F.col("df")).alias("idf"))


def term_frequency(counts: DataFrame) -> DataFrame:
    """``doc_id, term, n, tf`` with ``tf = n / tokens of the document``.

    ``counts`` are read twice, so they should be a stored table.
    """
    return lookup_join(counts, doc_lengths(counts), "doc_id", "term").select(
        "doc_id", "term", "n", (F.col("n") / F.col("n_tokens")).alias("tf")
    )


def score_terms(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """Join term frequencies with idf on term: adds ``idf`` and ``tfidf``."""
    return lookup_join(tf, idf.select("term", "idf"), "term", "doc_id").select(*tf.columns, "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def tfidf_from_counts(counts: DataFrame, n_docs: Column | int) -> DataFrame:
    """All stages after counting: ``doc_id, term, n, tf, idf, tfidf``.

    The counts are stored once, so that the corpus is tokenized once.
    """
    counts = stored(counts, "term-counts")
    idf = inverse_doc_frequency(doc_frequency(counts), n_docs)
    return score_terms(term_frequency(counts), idf).select("doc_id", "term", "n", "tf", "idf", "tfidf")


def tfidf(docs: DataFrame, n_docs: Column | int) -> DataFrame:
    """Corpus lines to scored terms: ``doc_id, term, n, tf, idf, tfidf``."""
    return tfidf_from_counts(term_counts(docs), n_docs)


def score_order() -> list[Column]:
    """Score descending, then term, then document id (code points)."""
    return [F.desc("tfidf"), F.asc("term"), F.asc("doc_id")]


def rank_terms(scores: DataFrame, limit: int | None = None) -> DataFrame:
    """Scores in one descending order across documents, with ``position``.

    Ties on the score are broken by term, then document id.
    """
    if limit is not None:
        return top_k(scores, score_order(), limit)
    return with_position(scores, score_order())


def top_terms_per_doc(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best terms of every document: ``doc_id, rank_in_doc, term, tfidf``.

    ``row_number`` followed by a limit filter lets Spark keep only the best
    ``k`` rows of each document in every task before the shuffle.
    """
    w = Window.partitionBy("doc_id").orderBy(F.desc("tfidf"), F.asc("term"))
    ranked = scores.select("doc_id", "term", "tfidf", F.row_number().over(w).alias("rank_in_doc"))
    return ranked.filter(F.col("rank_in_doc") <= k).select(
        "doc_id", F.col("rank_in_doc").cast("int"), "term", "tfidf"
    )


def doc_term_vectors(scores: DataFrame) -> DataFrame:
    """One sparse vector per document: ``doc_id, n_terms, vector``, terms ascending."""
    vec = F.array_sort(F.collect_list(F.struct("term", "tfidf")))
    return scores.groupBy("doc_id").agg(vec.alias("vector")).select(
        "doc_id", F.size("vector").cast("int").alias("n_terms"), "vector"
    )


def vocabulary(counts: DataFrame, n_docs: Column | int) -> DataFrame:
    """``term, total, df, idf`` for every term of the corpus."""
    per_term = counts.groupBy("term").agg(F.sum("n").alias("total"), F.count("*").alias("df"))
    return per_term.select(
        "term", "total", "df", F.log10(_n(n_docs).cast("double") / F.col("df")).alias("idf")
    )


def line_counts(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """``doc_id, n_lines`` of listed documents with lines.

    Lines are counted per file first (partial aggregation), so only one row per
    file meets the listing.
    """
    per_path = lines.groupBy("path").agg(F.count("*").alias("n_lines"))
    return per_path.join(documents(listing), "path").groupBy("doc_id").agg(F.sum("n_lines").alias("n_lines"))


def document_stats(docs_listed: DataFrame, per_doc_lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Per listed document: ``doc_id, n_lines, n_tokens, n_terms, no_tokens``.

    ``docs_listed`` has one row per document (``doc_id``), so documents without
    lines or tokens get zeros; ``per_doc_lines`` is ``doc_id, n_lines``.
    """
    per_doc_terms = counts.groupBy("doc_id").agg(F.sum("n").alias("n_tokens"), F.count("*").alias("n_terms"))
    base = docs_listed.select("doc_id").distinct()
    out = base.join(per_doc_lines, "doc_id", "left").join(per_doc_terms, "doc_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "doc_id",
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_tokens", zero).alias("n_tokens"),
        F.coalesce("n_terms", zero).alias("n_terms"),
        (F.coalesce("n_tokens", zero) == 0).alias("no_tokens"),
    )


def query_terms(spark: SparkSession, q: str) -> DataFrame:
    """Distinct tokens of a query text, tokenized like the corpus: ``term``."""
    return spark.range(1).select(F.explode(ascii_terms(F.lit(q))).alias("term")).distinct()


def search(scores: DataFrame, terms: DataFrame) -> DataFrame:
    """Documents ranked by the summed scores of the query terms they contain.

    ``doc_id, score, matched, position``; ``terms`` is a small table of query
    terms (one row per term), bounded by the query's length.
    """
    hits = scores.join(F.broadcast(terms), "term")
    per_doc = hits.groupBy("doc_id").agg(
        F.sum("tfidf").alias("score"), F.count("*").cast("int").alias("matched")
    )
    return with_position(per_doc, [F.desc("score"), F.asc("doc_id")])


def collocations(docs: DataFrame) -> DataFrame:
    """``term, next_term, n, pmi`` of every pair of tokens that follow each other in a line of ``docs``.

    ``pmi`` is ``log10(n * T / (a * b))`` with T all pairs, a those starting with ``term`` and b those ending
    with ``next_term``; it is above 0 for pairs that are more frequent than chance would have them.
    """
    checkpoint_dir(docs.sparkSession)
    terms = docs.select(ascii_terms("text").alias("t")).filter(F.size("t") > 1)
    pairs = terms.select(F.explode(F.arrays_zip(F.slice("t", 1, F.size("t") - 1).alias("a"), F.slice("t", 2, F.size("t") - 1).alias("b"))).alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("term"), F.col("p.b").alias("next_term")).agg(F.count("*").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0]
    starts = counts.groupBy("term").agg(F.sum("n").alias("a"))
    ends = counts.groupBy("next_term").agg(F.sum("n").alias("b"))
    both = spread_join(spread_join(counts, starts, "term", "next_term"), ends, "next_term", "term")
    chance = F.col("a").cast("double") * F.col("b")
    return both.select("term", "next_term", "n", F.log10(F.col("n") * F.lit(float(total or 0)) / chance).alias("pmi"))


def phrase_counts(docs: DataFrame, phrases: DataFrame, longest: int = 5) -> DataFrame:
    """``phrase, doc_id, n``: how often each of ``phrases`` stands word for word in the lines of each document.

    A phrase is a text of one to ``longest`` tokens joined by single blanks (column ``phrase``); longer ones are
    not found. It occurs where its tokens follow each other in a line, whatever separates them there, also
    where occurrences overlap. Every run of tokens is looked up by equality, so a search for many phrases
    reads the documents once.
    """
    asked = phrases.select(F.col("phrase")).dropna().distinct()
    asked = stored(asked.withColumn("size", F.size(F.split("phrase", " "))), "phrases")
    # Only lengths that are asked for are cut from the lines.
    sizes = [r.size for r in asked.select("size").distinct().filter(F.col("size") <= longest).collect()]
    lines = docs.select("doc_id", ascii_terms("text").alias("t"))

    def runs(size: int) -> DataFrame:
        starts = F.sequence(F.lit(1), F.size("t") - size + 1)
        cut = F.transform(starts, lambda i: F.array_join(F.slice("t", i, size), " "))
        return lines.filter(F.size("t") >= size).select("doc_id", F.explode(cut).alias("phrase"))

    found = [lookup_join(runs(size), asked.filter(F.col("size") == size).select("phrase"), "phrase", "doc_id") for size in sorted(sizes)]
    if not found:
        return asked.select("phrase").limit(0).join(docs.select("doc_id").limit(0)).withColumn("n", F.lit(0).cast("bigint"))
    return reduce(DataFrame.unionByName, found).groupBy("phrase", "doc_id").agg(F.count("*").alias("n"))
