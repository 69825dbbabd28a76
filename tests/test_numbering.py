"""Numbers in place of node names, and joins that keep large tables out of the driver."""

import contextlib
import io
from tessera.operators.skew import lookup_join


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def test_larger_lookups_are_merged_without_copies(spark):
    rows, lookup = spark.range(20).withColumnRenamed("id", "k"), spark.range(10).selectExpr("id AS k", "-id AS v")
    joined = lookup_join(rows, lookup, "k", small=5)
    assert "SortMergeJoin" in _plan(joined) and "Generate" not in _plan(joined)
    assert sorted(map(tuple, joined.collect())) == [(i, -i) for i in range(10)]
