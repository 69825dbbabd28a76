"""Text jobs over the stored corpus tables (``corpus_lines``, ``corpus_listing``).

A document is a listed ``file`` whose base name does not start with '.' or
'_'; its lines are its rows in ``corpus_lines``. N counts every document,
including empty ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sketches, spelling, text
from tessera.operators.clustering import kmeans
from tessera.operators.similarity import most_similar
from tessera.plans.storage import stored
from tessera.plans.tables import table
from tessera.sources import corpus as corpus_source
from tessera.sources.corpus import CORPUS_SCAN_SQL, CORPUS_SIZE_SQL, DOCUMENTS_SQL

# Query text used by the registered search report.
DEFAULT_QUERY = "The river, the forest & the old house!"


def _listing(spark, tables_dir):
    return table(spark, tables_dir, "corpus_listing")


def corpus_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the listed documents: ``doc_id, text``."""
    return corpus_source.corpus_scan(table(spark, tables_dir, "corpus_lines"), _listing(spark, tables_dir))


def n_docs(spark: SparkSession, tables_dir: str):
    """N as a scalar subquery column."""
    return corpus_source.corpus_size(_listing(spark, tables_dir)).scalar()


def corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of a listed document: ``doc_id, text``."""
    return corpus_docs(spark, tables_dir)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, next_term, n, pmi`` of all word pairs that stand side by side."""
    return text.collocations(corpus_docs(spark, tables_dir))


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, n, suggestion, suggestion_n``: the most frequent word one change away, if it is more frequent."""
    totals = _counts(spark, tables_dir).groupBy("term").agg(F.sum("n").alias("n"))
    return spelling.spelling_suggestions(totals)


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``n_docs``."""
    return corpus_source.corpus_size(_listing(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: ``doc_id, term``."""
    return text.tokenize(corpus_docs(spark, tables_dir))


def _counts(spark, tables_dir):
    return text.corpus_term_counts(table(spark, tables_dir, "corpus_lines"), _listing(spark, tables_dir))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, term, n``."""
    return _counts(spark, tables_dir)


def doc_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens`` for documents with tokens."""
    return text.doc_lengths(_counts(spark, tables_dir))


def doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, df``."""
    return text.doc_frequency(_counts(spark, tables_dir))


def inverse_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, idf`` with ``idf = log10(N / df)``."""
    return text.inverse_doc_frequency(text.doc_frequency(_counts(spark, tables_dir)), n_docs(spark, tables_dir))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, term, tf``."""
    return text.term_frequency(stored(_counts(spark, tables_dir), "term-counts")).select("doc_id", "term", "tf")


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, term, n, tf, idf, tfidf`` for the whole corpus."""
    return text.tfidf_from_counts(_counts(spark, tables_dir), n_docs(spark, tables_dir))


def tfidf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, term, tfidf``."""
    return scores(spark, tables_dir).select("doc_id", "term", "tfidf")


def tfidf_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score in one descending order: ``doc_id, term, tfidf, position``."""
    return text.rank_terms(tfidf_scores(spark, tables_dir))


def tfidf_ranking_top(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``doc_id, term, tfidf, position``: the ``k`` highest scores of the corpus.

    Each task keeps its best ``k`` rows before the merge, so no global sort of
    every score is needed.
    """
    return text.rank_terms(tfidf_scores(spark, tables_dir), limit=k)


def tfidf_top_terms_per_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten keywords per document: ``doc_id, rank_in_doc, term, tfidf``."""
    return text.top_terms_per_doc(tfidf_scores(spark, tables_dir), 10)


def doc_term_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_terms, vector`` (array of term, tfidf sorted by term)."""
    return text.doc_term_vectors(tfidf_scores(spark, tables_dir))


def corpus_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, total, df, idf``."""
    return text.vocabulary(_counts(spark, tables_dir), n_docs(spark, tables_dir))


def document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_lines, n_tokens, n_terms, no_tokens`` for every listed document."""
    listing = _listing(spark, tables_dir)
    per_doc_lines = text.line_counts(table(spark, tables_dir, "corpus_lines"), listing)
    return text.document_stats(corpus_source.documents(listing), per_doc_lines, _counts(spark, tables_dir))


def term_search(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Documents ranked for the query text ``q``: ``doc_id, score, matched, position``."""
    return text.search(tfidf_scores(spark, tables_dir), text.query_terms(spark, q))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct terms per document and for the corpus (NULL ``doc_id``)."""
    return sketches.distinct_terms(tokenize(spark, tables_dir))


def approx_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, est_df, est_idf`` from a count-min table."""
    return sketches.count_min_doc_frequency(_counts(spark, tables_dir), n_docs(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Up to ``k`` most frequent terms of the corpus: ``term, est_total``.

    Totals are exact (partial aggregation keeps one row per term and task);
    only terms holding at least a thousandth of all tokens are reported.
    """
    totals = _counts(spark, tables_dir).groupBy("term").agg(F.sum("n").alias("est_total"))
    all_tokens = totals.agg(F.sum("est_total")).scalar()
    frequent = totals.filter(F.col("est_total") >= all_tokens * F.lit(0.001))
    return frequent.orderBy(F.desc("est_total"), F.asc("term")).limit(k)


def document_clusters(spark: SparkSession, tables_dir: str, k: int = 8, iterations: int = 10) -> DataFrame:
    """``doc_id, cluster, similarity``: topical clusters from TF-IDF vectors (spherical k-means)."""
    return kmeans(tfidf_scores(spark, tables_dir), k, iterations)


def doc_similarity_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, rank, other_doc_id, similarity``: the five most similar other documents of each document."""
    return most_similar(tfidf_scores(spark, tables_dir), 5)


# DuckDB statements stating the same results.
TOKENS_SQL = f"""
SELECT doc_id, lower(t) AS term
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z]+')) AS t FROM ({CORPUS_SCAN_SQL}))
"""
TERM_COUNTS_SQL = f"SELECT doc_id, term, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY doc_id, term"
DOC_LENGTHS_SQL = f"SELECT doc_id, CAST(sum(n) AS BIGINT) AS n_tokens FROM ({TERM_COUNTS_SQL}) GROUP BY doc_id"
DOC_FREQUENCY_SQL = f"SELECT term, count(*) AS df FROM ({TERM_COUNTS_SQL}) GROUP BY term"
IDF_SQL = f"""
SELECT term, log10(CAST(({CORPUS_SIZE_SQL}) AS DOUBLE) / df) AS idf FROM ({DOC_FREQUENCY_SQL})
"""
COUNTS_TF_SQL = f"""
SELECT c.doc_id, c.term, c.n, CAST(c.n AS DOUBLE) / l.n_tokens AS tf
FROM ({TERM_COUNTS_SQL}) c JOIN ({DOC_LENGTHS_SQL}) l USING (doc_id)
"""
TERM_FREQUENCY_SQL = f"SELECT doc_id, term, tf FROM ({COUNTS_TF_SQL})"
SCORES_SQL = f"""
SELECT f.doc_id, f.term, f.n, f.tf, i.idf, f.tf * i.idf AS tfidf
FROM ({COUNTS_TF_SQL}) f JOIN ({IDF_SQL}) i USING (term)
"""
TFIDF_SCORES_SQL = f"SELECT doc_id, term, tfidf FROM ({SCORES_SQL})"
TFIDF_RANKING_SQL = f"""
SELECT doc_id, term, tfidf, row_number() OVER (ORDER BY tfidf DESC, term, doc_id) AS position
FROM ({TFIDF_SCORES_SQL})
"""
TFIDF_RANKING_TOP_SQL = f"""
SELECT doc_id, term, tfidf, row_number() OVER (ORDER BY tfidf DESC, term, doc_id) AS position
FROM ({TFIDF_SCORES_SQL}) ORDER BY tfidf DESC, term, doc_id LIMIT 100
"""
TOP_TERMS_PER_DOC_SQL = f"""
SELECT doc_id, CAST(rank_in_doc AS INTEGER) AS rank_in_doc, term, tfidf FROM (
  SELECT doc_id, term, tfidf,
         row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term) AS rank_in_doc
  FROM ({TFIDF_SCORES_SQL})) WHERE rank_in_doc <= 10
"""
DOC_TERM_VECTORS_SQL = f"""
SELECT doc_id, CAST(count(*) AS INTEGER) AS n_terms,
       list({{'term': term, 'tfidf': tfidf}} ORDER BY term) AS vector
FROM ({TFIDF_SCORES_SQL}) GROUP BY doc_id
"""
VOCABULARY_SQL = f"""
SELECT term, CAST(sum(n) AS BIGINT) AS total, count(*) AS df,
       log10(CAST(({CORPUS_SIZE_SQL}) AS DOUBLE) / count(*)) AS idf
FROM ({TERM_COUNTS_SQL}) GROUP BY term
"""
DOCUMENT_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT doc_id FROM ({DOCUMENTS_SQL})),
     l AS (SELECT doc_id, count(*) AS n_lines FROM ({CORPUS_SCAN_SQL}) GROUP BY doc_id),
     t AS (SELECT doc_id, CAST(sum(n) AS BIGINT) AS n_tokens, count(*) AS n_terms
           FROM ({TERM_COUNTS_SQL}) GROUP BY doc_id)
SELECT d.doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_tokens, 0) AS n_tokens,
       coalesce(n_terms, 0) AS n_terms, coalesce(n_tokens, 0) = 0 AS no_tokens
FROM d LEFT JOIN l USING (doc_id) LEFT JOIN t USING (doc_id)
"""
TERM_SEARCH_SQL = f"""
WITH q AS (SELECT DISTINCT lower(unnest(regexp_extract_all('{DEFAULT_QUERY}', '[A-Za-z]+'))) AS term),
     s AS (SELECT doc_id, sum(tfidf) AS score, CAST(count(*) AS INTEGER) AS matched
           FROM ({TFIDF_SCORES_SQL}) JOIN q USING (term) GROUP BY doc_id)
SELECT doc_id, score, matched, row_number() OVER (ORDER BY score DESC, doc_id) AS position FROM s
"""
COLLOCATIONS_SQL = f"""
WITH lines AS (SELECT list_transform(regexp_extract_all(text, '[A-Za-z]+'), lambda x: lower(x)) AS t FROM ({CORPUS_SCAN_SQL})),
pairs AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS p FROM lines WHERE len(t) > 1),
counts AS (SELECT p[1] AS term, p[2] AS next_term, count(*) AS n FROM pairs GROUP BY ALL)
SELECT term, next_term, n, log10(n * (SELECT sum(n) FROM counts)::DOUBLE
       / (sum(n) OVER (PARTITION BY term)::DOUBLE * sum(n) OVER (PARTITION BY next_term))) AS pmi
FROM counts
"""
DOC_SIMILARITY_SQL = f"""
WITH s AS (SELECT * FROM ({TFIDF_SCORES_SQL}) WHERE tfidf <> 0),
v AS (SELECT doc_id, term, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY doc_id)) AS w FROM s),
p AS (SELECT a.doc_id, b.doc_id AS other_doc_id, round(sum(a.w * b.w), 12) AS similarity
      FROM v a JOIN v b ON a.term = b.term AND a.doc_id <> b.doc_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY similarity DESC, other_doc_id) AS rank FROM p)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, other_doc_id, similarity FROM r WHERE rank <= 5
"""
SPELLING_SQL = f"""
WITH w AS (SELECT term, CAST(sum(n) AS BIGINT) AS n FROM ({TERM_COUNTS_SQL}) GROUP BY term)
SELECT a.term, a.n, arg_min(b.term, (-b.n, b.term)) AS suggestion, max(b.n) AS suggestion_n
FROM w a JOIN w b ON b.n > a.n AND abs(length(a.term) - length(b.term)) <= 1 AND damerau_levenshtein(a.term, b.term) = 1
GROUP BY a.term, a.n
"""
