"""The corpus pipeline: every stage acts on what the one before kept."""

import corpus_pipeline
from frames import data_dir


def test_stages_act_and_keep_the_columns(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        docs = docs.checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.select("doc_id").distinct().count() == before
