"""Leaked questions, word for word and with other values. The questions are made up for the test."""

from tessera.llm.decontaminate import find_leaks, leaked_questions, remove_leaks

QUESTION = "A train leaves Paris at 9 with 120 passengers. After 35 km it meets Anna, who carries 9 apples and gives 3 of them to the driver."
OTHER = "the train leaves rome\nat noon and nobody counts its passengers, who eat apples on the way to the sea"


def tables(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    return docs, spark.createDataFrame([(7, QUESTION), (8, "Too short."), (9, None), (10, QUESTION)], "item_id long, text string")


def test_copies_and_changed_values(spark):
    new = QUESTION.replace("Paris", "Oslo").replace("9", "4").replace("120", "77").replace("km", "miles").replace("Anna", "Boris")
    mixed = QUESTION.replace("at 9", "at 5").replace("120", "3").replace("carries 9", "carries 6").replace("35", "6")
    texts = [f"Some words before. {QUESTION} and after", f"x {new} y", OTHER, None, "", "1 2 3 4 5 6 7 8 9 10 11 12", mixed, "filler " * 40000 + QUESTION, texts_upper := QUESTION.upper()]
    docs, items = tables(spark, texts)
    assert texts_upper
    kept = {r.doc_id for r in remove_leaks(docs, items).collect()}
    assert kept & {0, 1, 7, 8} == set() and {2, 3, 4, 5, 6} <= kept
    assert remove_leaks(docs, items).columns == docs.columns
    found = find_leaks(docs.filter("doc_id = 1"), items).collect()
    assert {r.item_id for r in found} == {7, 10} and all(r.changed > 0 and r.share > 0.9 for r in found)


def leaks(spark, question, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = remove_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string"))
    return {*range(len(texts))} - {r.doc_id for r in kept.collect()}


def test_questions_of_numbers_and_names(spark):
    total = "Evaluate the sum 3 + 7 + 11 + 15 + 19 + 23 + 27 + 31 + 35."
    assert leaks(spark, total, [f"Now: {total} Good luck", "Evaluate the sum 2 + 4 + 6 + 8 + 10 + 12 + 14 + 16", "3 5 7 9 11 13 15 17 19"]) == {0}


def test_questions_shorter_than_a_run(spark):
    assert leaks(spark, "What is the capital of France?", ["So what is the capital of France? Paris.", "What is the capital of Spain?"]) == {0}
    assert leaks(spark, "法国的首都是哪座城市？", ["问题：法国的首都是哪座城市？巴黎。", "法国的城市"]) == {0}


def test_one_contradiction_leaves_the_other_runs(spark):
    asked = "Somebody puts 3 apples and 5 pears into a basket and carries it slowly over the old bridge to the market before noon"
    assert leaks(spark, asked, [asked.replace("3", "4").replace("5", "4"), asked.replace("3", "5")]) == {0, 1}


def test_empty_tables(spark):
    docs, items = tables(spark, [QUESTION])
    assert remove_leaks(docs, items.limit(0)).count() == 1
    assert remove_leaks(docs.limit(0), items).count() == 0


def test_stored_tables_against_plain_search(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    squeeze = lambda t: " ".join((t or "").split())
    items = {r.item_id: squeeze(r.text) for r in spark.read.parquet(f"{tables_dir}/benchmark.parquet").collect()}
    docs = {r.doc_id: squeeze(r.text) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    want = {(d, i) for d, t in docs.items() for i, q in items.items() if q in t}
    got = {(r.doc_id, r.item_id) for r in leaked_questions(spark, tables_dir).collect()}
    assert want and want <= got and len(got) <= 1.2 * len(want) + 2
