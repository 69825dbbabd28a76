"""The stages of the corpus pipeline on stored tables."""

import corpus_pipeline
from tessera.plans.storage import stored
from tessera.plans.tables import table


def test_every_stage_keeps_clean_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = table(spark, tables, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, tables), name)
        assert after.columns == docs.columns and after.dtypes == docs.dtypes
        assert after.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        docs = after
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_repeated_rows_leave_one(spark, data_root):
    docs = table(spark, f"{data_root}/sf0.001", "documents").limit(5)
    kept = corpus_pipeline.drop_near_copies(spark, stored(docs.unionByName(docs), "twice"), "")
    assert kept.count() == kept.select("text").distinct().count() <= 5


def test_odd_tables(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert packed.count() > 0
