"""How term counts are made."""

from tessera.operators.text import corpus_term_counts


def test_counting_terms_shuffles_once(spark):
    lines = spark.createDataFrame([("c/a", "One two one"), ("c/_b", "two"), ("d/a", "two")], "path string, line string")
    listing = spark.createDataFrame([("c/a", "file"), ("c/_b", "file"), ("d/a", "file")], "path string, kind string")
    counts = corpus_term_counts(lines, listing)
    assert sorted(map(tuple, counts.collect())) == [("a", "one", 2), ("a", "two", 2)]
    assert counts._jdf.queryExecution().sparkPlan().toString().count("Join") == 1
