"""Restored words and learned toxicity. The insults and texts are made up for the test."""

import random
import zlib

import pytest

from tessera.llm.deobfuscate import Restorer, trigram_counts
from tessera.llm.toxicity import copy_key, lexicon, score, toxicity_scores, train
from tessera.plans.tables import table


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


@pytest.fixture(scope="module")
def corpus():
    pick = random.Random(3)
    words = ["river", "stone", "meadow", "little", "window", "garden", "summer", "letter", "orange", "planet", "forest", "silver"]
    rows = []
    for i in range(600):
        own = [pick.choice(words) + pick.choice(["", "s", "like"]) for _ in range(40)]
        if toxic := i % 6 == 0:
            own.insert(7, pick.choice(["blockhead", "dimwit"]) + pick.choice(["", "s", "ish"]))
        rows.append((i, " ".join(own), int(toxic), "x"))
    return rows


def test_disguised_words_are_restored(spark, corpus):
    restorer = Restorer(trigram_counts(texts(spark, corpus)))
    words = "d1mw1t bl0ckh3ad, b-l-o-c-k-h-e-a-d dimmmwit! (bl0ckhe@d!!)".split()
    assert [restorer.restored(w) for w in words] == ["dimwit", "blockhead", "blockhead", "dimwit", "blockhead"]
    assert restorer.spaced_out("you d i m w i t and a b c d1".split()) == ["dimwit"]
    assert [restorer.restored(w) for w in "plain letters, 3.5 1999 hello!! ### co-op".split()] == [None] * 7


def test_learned_lexicon(spark, corpus):
    model = train(texts(spark, corpus), texts(spark, corpus + [(9999, None, None, "x"), (9998, None, 0, "x")]))
    new = [(0, "the dimwitted garden", None, ""), (1, "the silver garden", None, ""), (2, None, None, ""), (3, "", None, ""), (4, "what a bl0ckh3ad " + "river " * 50000, None, "")]
    got = {r.doc_id: r.score for r in score(texts(spark, new), model).collect()}
    assert got[0] > 0.9 and got[4] > 0.9
    assert got[1] == got[2] == got[3] < 0.1


def test_words_spelled_out_letter_by_letter(spark, corpus):
    rows = [(i, f"a {t}", x, s) for i, t, x, s in corpus]
    model = train(texts(spark, rows), texts(spark, rows))
    toxic = [
        "what a d i m w i t", "what a r i v e r d i m w i t!", "d 1 m w 1 t", " ".join("silvergardenlittlewindowblockheadsummerletter"),
        "a bl0ck" + "h" * 60 + "ead",
    ]
    clean = [" ".join("silvergardenlittlewindowsummerletter"), "1 2 3 4 5", "r 1 v e r"]
    got = {r.doc_id: r.score for r in score(texts(spark, [(i, t, None, "") for i, t in enumerate(toxic + clean)]), model).collect()}
    assert [got[i] > 0.9 for i in range(len(got))] == [True] * len(toxic) + [False] * len(clean)


def test_short_words_are_learned(spark, corpus):
    rows = [(i, t.replace("blockhead", "oaf").replace("dimwit", "oaf").replace("oafs", "oaf").replace("oafish", "oaf"), x, s) for i, t, x, s in corpus]
    model = train(texts(spark, rows), texts(spark, rows))
    new = [(0, "the oaf sat", None, ""), (1, "an 0af!", None, ""), (2, "the loaf of an oak", None, "")]
    got = {r.doc_id: r.score for r in score(texts(spark, new), model).collect()}
    assert got[0] > 0.9 and got[1] > 0.9 and got[2] < 0.1


def test_a_shared_line_does_not_make_texts_copies(spark, corpus):
    # The line whose hash is the smallest of many, as any passage that texts share may have.
    line = min((f"license number n{i}" for i in range(200_000)), key=lambda t: zlib.crc32(t.encode()))
    rows = [(i, f"{line} {t}", x, s) for i, t, x, s in corpus]
    model = train(texts(spark, rows), texts(spark, rows))
    assert score(texts(spark, [(0, "what a dimwit", None, "")]), model).first().score > 0.9


def test_all_labelled_texts_count(spark):
    pick = random.Random(5)
    lines = ["river " + " ".join("".join(pick.choices("aeioulnrst", k=7)) for _ in range(2)) for _ in range(30_000)]
    rows = [(i, t + " dimwit" * (i % 10 == 0), int(i % 10 == 0), "") for i, t in enumerate(lines)]
    model = train(texts(spark, rows), texts(spark, rows))
    assert model.words["river"] == len({copy_key(t) for _, t, _, _ in rows})
    assert "dimwit$" in model.lexicon or "dimw" in model.lexicon


def test_the_lexicon_is_the_same_in_rounds(spark):
    pick = random.Random(8)
    places = [(-pick.random(), 4, f"part{i}") for i in range(40)]
    rows = [(sorted(pick.sample(places, pick.randint(1, 5))), int(pick.random() < 0.6), 1) for _ in range(500)]
    groups = spark.createDataFrame(rows, "parts array<struct<unsure: double, length: int, part: string>>, toxic int, n int")
    open_rows, expected = rows, {}
    for place in sorted(places):
        own = [t for p, t, _ in open_rows if place in p]
        if 2 * sum(own) > len(own):
            expected[place[2]] = -place[0]
            open_rows = [r for r in open_rows if place not in r[0]]
    assert lexicon(groups) == lexicon(groups, few=20) == expected
    assert 0 < len(expected) < 40


def test_without_labels_or_rows(spark, corpus):
    docs = texts(spark, corpus[:20])
    model = train(docs, docs.limit(0))
    assert score(docs, model).filter("score > 0.5").count() == 0
    assert score(docs.limit(0), train(docs.limit(0), docs.limit(0))).count() == 0


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = toxicity_scores(spark, tables)
    assert got.count() == table(spark, tables, "documents").count()
    rows = got.filter("held_out").join(table(spark, tables, "labels"), "doc_id").collect()
    hits = sum(r.predicted for r in rows if r.toxic)
    assert hits >= 0.8 * sum(r.toxic for r in rows)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.005 * len(rows)
