"""Language identification. The labels and odd texts are made up for the test."""

import duckdb
import numpy as np
import pytest

from tessera.llm.language import PIECE, describe, document_languages, family_of, fit, identify, train

SENTENCES = {
    "en": ["the house by the river was empty", "when she came back they had gone", "this is what he thought about it", "with a little more time we would have seen that"],
    "de": ["das haus am fluss war leer", "als sie wiederkam waren alle schon gegangen", "das ist was er darüber dachte", "mit etwas mehr zeit hätten wir das gesehen"],
    "fr": ["la maison près de la rivière était vide", "quand elle est revenue ils étaient partis", "c'est ce qu'il en pensait", "avec un peu plus de temps nous aurions vu cela"],
    "pt": ["a casa perto do rio estava vazia", "quando ela voltou eles já tinham ido embora", "isto é o que ele pensava sobre isso", "com um pouco mais de tempo teríamos visto isso"],
    "xx": ["zub zub krako plimi", "krako zub nolo plimi plimi", "nolo nolo krako zubi", "plimi krako krako zub"],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(t, lang) for lang, ts in SENTENCES.items() for t in ts * 3]
    odd = [(None, "en"), ("12 34 !!", "de"), ("no label", None), ("", "fr")]
    return train(spark.createDataFrame(rows + odd, "text string, lang string"))


def test_families_and_pairs(model):
    assert model.languages == {"germanic": ["de", "en"], "romance": ["fr", "pt"], "xx": ["xx"]}
    assert len(model.pairs) == 3 + 1 + 1
    assert [family_of(c) for c in ("pt-BR", "EN", "sw")] == ["romance", "germanic", "sw"]


def test_odd_texts(spark, model):
    texts = ["THE RIVER WAS EMPTY", "le temps était vide", "zub krako", None, "", " \n", "123 !?", "das war schon alles " * 100_000, "la maison était vide", "la maison était vide"]
    df = spark.createDataFrame([(i, t, "kept", 5.0) for i, t in enumerate(texts)], "lang int, text string, lang_pred string, other double")
    rows = sorted(identify(df, model).collect())
    assert [r.lang_pred for r in rows] == ["en", "fr", "xx", "und", "und", "und", "und", "de", "fr", "fr"]
    assert all(0 <= r.score <= 1 for r in rows) and rows[3].score == 0
    assert identify(df.limit(0), model).columns == ["lang", "text", "other", "lang_pred", "score"]


def test_few_or_no_languages(spark, model):
    none = train(spark.createDataFrame([], "text string, lang string"))
    one = train(spark.createDataFrame([("only this", "en")], "text string, lang string"))
    assert none.predict("text") == ("und", 0.0)
    assert one.predict("texte")[0] == "en"


def test_long_texts_are_read_whole():
    long = "a" * PIECE + " zub" * 1000
    assert (describe(long) > 0).sum() > (describe("a" * PIECE) > 0).sum()
    assert not describe("12 !").any() or describe("12 !").max() <= 1


def test_fit_separates_points():
    draw = np.random.default_rng(2)
    rows = np.concatenate([draw.normal(1, 0.3, (80, 5)), draw.normal(-1, 0.3, (20, 5))]).astype(np.float32)
    sides = np.repeat([1, -1], [80, 20])
    assert (np.sign(rows @ fit(rows, sides)) == sides).all()


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    langs = dict(duckdb.sql(f"SELECT doc_id, lang FROM '{tables}/documents.parquet' WHERE lang IS NOT NULL").fetchall())
    rows = [r for r in document_languages(spark, tables).collect() if r.held_out and r.doc_id in langs]
    assert len(rows) > 100
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) >= 0.97 * len(rows)
