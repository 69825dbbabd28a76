"""Links between vectors against all pairs."""

import numpy as np

from tessera.llm.near_vectors import Lines, near_vectors


def collection():
    draw = np.random.default_rng(6)
    rows = []
    for label in (1, 2, None):
        rows += [(v, label) for v in draw.normal(size=(300, 24))]
        for size, noise in ((80, 0.05), (12, 0.25), (12, 0.3), (12, 0.2)):
            centre = draw.normal(size=24)
            rows += [(centre + noise * draw.normal(size=24), label) for _ in range(size)]
    rows += [(rows[0][0] * 5, 1), (rows[0][0], 2), (np.zeros(24), 1), (np.ones(3), 1), (np.ones(3) * 1e-200, 1), (np.full(24, np.inf), 1)]
    plain = [([float(x) for x in v], label) for v, label in rows] + [(None, 1), ([], 1), ([1.0, None, 2.0], 1)]
    return [(1000 - i, v, label) for i, (v, label) in enumerate(plain)]


def expected(rows, cosine):
    links = {i: set() for i, _, _ in rows}
    usable = [(i, np.array(v, float), label) for i, v, label in rows if v and None not in v and label is not None and np.isfinite(v).all() and any(v)]
    for i, v, a in usable:
        for j, w, b in usable:
            if i != j and a == b and len(v) == len(w):
                v1, w1 = v / np.abs(v).max(), w / np.abs(w).max()
                if v1 @ w1 / np.linalg.norm(v1) / np.linalg.norm(w1) >= cosine:
                    links[i].add(j)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


def test_links_equal_all_pairs(spark):
    rows = collection()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    want = expected(rows, 0.93)
    for block in (1000, 50):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df, Lines(block=block)).collect()}
        assert got == want


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 1)] * 3, "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in near_vectors(df).collect()] == [(1, 2, 1, True)] * 3
    assert near_vectors(df.limit(0)).count() == 0
