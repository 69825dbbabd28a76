"""TF-IDF rules on small hand-made corpora."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import  sketches, text
from tessera.operators.skew import pair_join, spread_join
from tessera.sources.corpus import corpus_scan, corpus_size, documents


@pytest.fixture
def listing(spark):
    rows = [
        ("corpus/d1", "file"), ("corpus/d2", "file"), ("corpus/d3", "file"),
        ("corpus/empty.txt", "file"), ("corpus/.hidden", "file"), ("corpus/_SUCCESS", "file"),
        ("corpus/sub", "dir"),
    ]
    return spark.createDataFrame(rows, "path string, kind string")


@pytest.fixture
def lines(spark):
    # Made-up document lines for the test.
    rows = [
        ("corpus/d1", "Red fox, red hen."),
        ("corpus/d2", "Fox's café"),
        ("corpus/d3", "123"),
        ("corpus/.hidden", "red red red"),
        ("corpus/_SUCCESS", "fox"),
    ]
    return spark.createDataFrame(rows, "path string, line string")


def test_documents_skip_hidden_and_dirs(listing):
    assert sorted(r.doc_id for r in documents(listing).collect()) == ["d1", "d2", "d3", "empty.txt"]
    assert corpus_size(listing).first().n_docs == 4


def test_scores_follow_unsmoothed_idf(spark, lines, listing):
    docs = corpus_scan(lines, listing)
    n = corpus_size(listing).scalar()
    got = {(r.doc_id, r.term): r for r in text.tfidf(docs, n).collect()}
    # Four documents: d1, d2, d3 and the empty file.
    assert set(got) == {("d1", "red"), ("d1", "fox"), ("d1", "hen"), ("d2", "fox"), ("d2", "s"), ("d2", "caf")}
    assert got[("d1", "red")].n == 2
    assert got[("d1", "red")].tf == pytest.approx(0.5)
    assert got[("d1", "red")].tfidf == pytest.approx(0.5 * math.log10(4 / 1))
    assert got[("d2", "fox")].tfidf == pytest.approx(math.log10(4 / 2) / 3)


def test_tokens_are_ascii_letter_runs(spark):
    docs = spark.createDataFrame(
        [("a", "Don't stop-now\tCAFÉ Kelvin ﬁne 42x"), ("a", "")], "doc_id string, text string"
    )
    terms = sorted(r.term for r in text.tokenize(docs).collect())
    # The Kelvin sign and the ligature are separators, not letters.
    assert terms == sorted(["don", "t", "stop", "now", "caf", "elvin", "ne", "x"])


def test_case_never_changes_terms(spark):
    a = spark.createDataFrame([("a", "Hello World hello")], "doc_id string, text string")
    b = a.select("doc_id", F.upper("text").alias("text"))
    assert sorted(text.term_counts(a).collect()) == sorted(text.term_counts(b).collect())


def test_term_in_every_document_keeps_zero_rows(spark):
    docs = spark.createDataFrame([("a", "x y"), ("b", "x")], "doc_id string, text string")
    rows = {(r.doc_id, r.term): r.tfidf for r in text.tfidf(docs, 2).collect()}
    assert rows[("a", "x")] == 0.0 and rows[("b", "x")] == 0.0


def test_tf_sums_to_one(spark, lines, listing):
    tf = text.term_frequency(text.term_counts(corpus_scan(lines, listing)))
    for r in tf.groupBy("doc_id").agg(F.sum("tf").alias("s")).collect():
        assert r.s == pytest.approx(1.0)


def test_ranking_positions_are_dense_and_ordered(spark):
    rows = [(f"d{i % 7}", f"t{i}", float(i % 11)) for i in range(500)]
    scores = spark.createDataFrame(rows, "doc_id string, term string, tfidf double").repartition(5)
    ranked = text.rank_terms(scores).collect()
    assert [r.position for r in ranked] == list(range(1, 501))
    keys = [(-r.tfidf, r.term, r.doc_id) for r in ranked]
    assert keys == sorted(keys)
    top = text.rank_terms(scores, limit=10).collect()
    assert [(r.term, r.position) for r in top] == [(r.term, r.position) for r in ranked[:10]]


def test_top_terms_per_doc_keeps_ties_by_term(spark):
    rows = [("a", f"t{i:02d}", 1.0) for i in range(15)] + [("b", "z", 0.0)]
    scores = spark.createDataFrame(rows, "doc_id string, term string, tfidf double")
    got = text.top_terms_per_doc(scores, 10).collect()
    a = sorted((r.rank_in_doc, r.term) for r in got if r.doc_id == "a")
    assert a == [(i + 1, f"t{i:02d}") for i in range(10)]
    assert [(r.rank_in_doc, r.term) for r in got if r.doc_id == "b"] == [(1, "z")]


def test_search_ignores_case_and_punctuation(spark):
    scores = spark.createDataFrame(
        [("a", "fox", 0.5), ("a", "hen", 0.25), ("b", "fox", 0.75), ("c", "cat", 1.0)],
        "doc_id string, term string, tfidf double",
    )
    got = text.search(scores, text.query_terms(spark, "FOX, hen! fox")).collect()
    assert [(r.doc_id, r.score, r.matched, r.position) for r in got] == [("a", 0.75, 2, 1), ("b", 0.75, 1, 2)]
    assert text.search(scores, text.query_terms(spark, "123 ...")).count() == 0


def test_document_stats_zero_for_empty_files(spark, lines, listing):
    counts = text.term_counts(corpus_scan(lines, listing))
    stats = text.document_stats(documents(listing), text.line_counts(lines, listing), counts)
    got = {r.doc_id: r for r in stats.collect()}
    assert got["empty.txt"].n_lines == 0 and got["empty.txt"].no_tokens
    assert got["d3"].n_lines == 1 and got["d3"].n_tokens == 0 and got["d3"].no_tokens
    assert got["d1"].n_terms == 3 and not got["d1"].no_tokens


def test_count_min_never_underestimates(spark):
    rows = [(f"d{d}", f"t{t}", 1) for d in range(40) for t in range(d % 13 + 1)]
    counts = spark.createDataFrame(rows, "doc_id string, term string, n bigint")
    exact = {r.term: r.df for r in text.doc_frequency(counts).collect()}
    est = {r.term: r.est_df for r in sketches.count_min_doc_frequency(counts, F.lit(40)).collect()}
    assert set(est) == set(exact)
    for term, df in exact.items():
        assert df <= est[term] <= 40


def test_counting_paths_agree(spark, lines, listing):
    by_path = sorted(tuple(r) for r in text.corpus_term_counts(lines, listing).collect())
    by_document = sorted(tuple(r) for r in text.term_counts(corpus_scan(lines, listing)).collect())
    assert by_path == by_document


def test_frequent_keys_are_split(spark):
    rows = spark.range(64_000).selectExpr("if(id % 2 = 0, 'common', cast(id as string)) AS term", "id AS doc_id")
    lookup = rows.select("term").distinct().selectExpr("term", "length(term) AS size")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = spread_join(rows, lookup, "term", "doc_id")
        tasks = [r["count"] for r in got.filter("term = 'common'").groupBy(F.spark_partition_id()).count().collect()]
        assert got.count() == 64_000 and got.columns == ["term", "doc_id", "size"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(tasks) > 3 and max(tasks) < 20_000


def test_copied_rows_are_not_sent_whole_to_every_executor(spark, out_dir, capsys):
    spark.range(2000).selectExpr("id AS doc_id", "id % 100 AS term").write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    lookup = rows.select("term", F.col("doc_id").alias("other"))
    joins = [spread_join(rows, lookup, "term", "doc_id"), pair_join(rows, lookup, "term", "doc_id"), pair_join(rows, lookup, "term", "doc_id", chunk=5)]
    for joined in joins:
        joined.explain()
        assert "SortMergeJoin" in capsys.readouterr().out
        assert joined.count() == 40_000


def test_known_scores_of_a_novel(spark):
    # A word that is 360 of a novel's 32,291 tokens and missing from the only other document.
    rows = [("novel", "buck", 360), ("novel", "other words", 31_931), ("second", "more words", 121_840)]
    scores = text.tfidf_from_counts(spark.createDataFrame(rows, "doc_id string, term string, n long"), 2)
    got = scores.filter("term = 'buck'").first()
    assert got.tf == pytest.approx(0.011148617261775727, rel=1e-12)
    assert got.idf == pytest.approx(0.3010299956639812, rel=1e-12)
    assert got.tfidf == pytest.approx(0.003356068205971733, rel=1e-12)


def test_phrases_are_found_word_for_word(spark):
    docs = spark.createDataFrame([("a", "Ra ra-RA; ra"), ("a", "a well-known river"), ("b", "well known"), ("b", "well"), ("b", "known"), ("c", None)], "doc_id string, text string")
    asked = spark.createDataFrame([("ra ra",), ("well known",), ("known river",), ("river well",), ("well",), ("ra ra",), (None,)], "phrase string")
    found = {(r.phrase, r.doc_id): r.n for r in text.phrase_counts(docs, asked).collect()}
    assert found == {("ra ra", "a"): 3, ("well known", "a"): 1, ("well known", "b"): 1, ("known river", "a"): 1, ("well", "a"): 1, ("well", "b"): 2}
    assert text.phrase_counts(docs, asked.limit(0)).count() == 0
