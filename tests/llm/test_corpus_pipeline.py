"""The corpus pipeline from documents to token sequences."""

import corpus_pipeline
from paysight.llm.common import keep, read_table


def test_stages_hand_on_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, small_dir), "test")
        assert docs.columns == columns, name
    assert 0 < docs.select("doc_id").distinct().count() < before
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert sequences.count() > 0


def test_documents_stay_when_none_has_a_language(spark, small_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None), (3, "12 !?", None), (4, "", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, small_dir).collect()] == [(1, "some words", None)]
