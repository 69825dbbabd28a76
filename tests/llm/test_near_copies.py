"""Classes and links of near copies against all pairs."""

import random

import numpy as np

from tessera.llm.near_copies import Forest, _links_between, compare_groups, near_copies, ngrams


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = [grams(t) for _, t in rows]
    links = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    out = {}
    for i, (doc_id, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        out[doc_id] = (min(rows[j][0] for j in seen), len(links[i]))
    return out


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def collection():
    pick = random.Random(8)
    rows = [None, "", " \n", "one", "One ", "two words", "a b c d e", "A b  c d e", "a b c d f"]
    for g in range(40):
        base = [f"w{pick.randrange(3000)}" for _ in range(pick.choice([40, 120, 400]))]
        rows += [edited(pick, base, e) for e in range(pick.choice([1, 2, 5]))] + [" ".join(base)] * pick.choice([0, 1, 3])
    shared = " ".join(f"passage{i}" for i in range(60))
    rows += [shared + " " + " ".join(f"w{pick.randrange(3000)}" for _ in range(90)) for _ in range(60)]
    hot = [f"hot{i}" for i in range(150)]
    rows += [edited(pick, hot, pick.choice([0, 1, 1, 2])) for _ in range(250)]
    pick.shuffle(rows)
    return [(i * 2, t) for i, t in enumerate(rows)]


def test_links_and_classes_equal_all_pairs(spark):
    rows = collection()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string").repartition(4)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_copies(df).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    assert {d for d in want if got[d][0] != want[d][0]} == set()
    assert sum(n for _, n in got.values()) >= 0.99 * sum(n for _, n in want.values())
    assert all(got[d][1] <= want[d][1] for d in want)


def test_blocks_count_every_link_once(spark):
    rows = [(i, t) for i, t in collection() if grams(t)]
    unique = {tuple(ngrams(t, 5)): (i, t) for i, t in rows}
    df = spark.createDataFrame([(str(i).encode(), t, 1, 2) for i, t in unique.values()], "text_id binary, text string, component int, copies long")
    whole, split = (compare_groups(df, Forest(), block).groupBy("text_id").sum("links") for block in (10_000, 40))
    assert {bytes(r[0]): r[1] for r in whole.collect()} == {bytes(r[0]): r[1] for r in split.collect()}


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in near_copies(df).collect()) == [(0, 0, 0), (0, 1, 2), (1, 1, 2), (1, 1, 2)]
    assert near_copies(df.limit(0)).count() == 0


def test_prefix_is_shortened_until_the_recall():
    lengths = [Forest(recall=r).prefix for r in (0.5, 0.9, 0.99, 0.9999)]
    assert lengths == sorted(lengths, reverse=True) and lengths[0] == 8 and lengths[-1] < 6


def test_links_are_the_same_in_small_tables():
    pick = random.Random(3)
    sets = [np.unique(np.array([pick.randrange(60) for _ in range(n)], np.uint64)) for n in (1, 5, 40, 80, 300, 300, 300)]
    whole = [list(r) for r in _links_between(sets, sets, 0.5)]
    assert whole == [[len(np.intersect1d(a, b)) >= 0.5 * len(np.union1d(a, b)) for b in sets] for a in sets]
    for flags in (1, 200):
        assert [list(r) for r in _links_between(sets, sets, 0.5, flags)] == whole
