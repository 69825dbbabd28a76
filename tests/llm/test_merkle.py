import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes, fanout):
    """The top digest and, per leaf, its siblings as (left, right) of each level."""
    proofs = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, members = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start : start + fanout]
            for k in range(len(run)):
                for leaf in below[start + k]:
                    proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(_h("".join(run)))
            members.append(sum(below[start : start + fanout], []))
        nodes, below = parents, members
    return nodes[0], proofs


def _expected(rows, fanout):
    groups = {}
    for source, key, leaf in rows:
        groups.setdefault(source, []).append((key is not None, key or 0, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for *_, leaf in sorted(groups[s])], fanout) for s in names}
    root, tops = _tree([trees[s][0] for s in names], fanout)
    found = []
    for s, top in zip(names, tops):
        for (_, key, leaf), proof in zip(sorted(groups[s]), trees[s][1]):
            found.append((leaf, trees[s][0], root, tuple(proof + top)))
    return sorted(found)


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_equals_plain_trees(spark, fanout):
    sizes = {None: 3, "a": 1, "b": 40, "é": 17, "Z": 16, "": 2}
    rows = [(s, i, _h(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    rows += [("b", 5, _h("b5")), ("b", None, _h("no key"))]  # a repeated row and a null key
    df = spark.createDataFrame(rows, "root string, key long, leaf string")  # "root" is also the name of a result
    found = merkle.manifest(df, "root", "key", "leaf", fanout).select("row.leaf", "subroot", "root", "proof").collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple((p.left, p.right) for p in r.proof)) for r in found) == _expected(rows, fanout)


def test_one_row_and_no_rows(spark):
    df = spark.createDataFrame([("a", 1, _h("x"))], "source string, key long, leaf string")
    row = merkle.manifest(df, "source", "key", "leaf").first()
    assert (row.subroot, row.root, row.proof) == (_h("x"), _h("x"), [])
    assert merkle.manifest(df.limit(0), "source", "key", "leaf").count() == 0


def test_changed_rows_give_another_root(spark):
    df = spark.range(100).select("id", F.lit("s").alias("source"), merkle.row_digest(F.col("id"), F.lit(None)).alias("leaf"))
    proof = F.col("proof")
    arrived = F.when(F.col("row.id") == 7, F.sha2(F.lit("other"), 256)).otherwise(F.col("row.leaf"))
    checked = merkle.manifest(df, "source", "id", "leaf").select("row.id", (merkle.folded(arrived, proof) == F.col("root")).alias("ok"))
    assert [r.id for r in checked.filter("not ok").collect()] == [7]


def test_row_digest_tells_values_apart(spark):
    rows = [("é", None), ("é", "-"), ("", "é"), (None, "é"), ("é", "")]
    df = spark.createDataFrame(rows, "a string, b string").select(merkle.row_digest(F.col("a"), F.col("b")).alias("d"))
    assert [r.d for r in df.collect()] == [_h(t) for t in ("2:é-", "2:é1:-", "0:2:é", "-2:é", "2:é0:")]
