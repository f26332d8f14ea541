"""The whole pipeline over a small table."""

import os

import corpus_pipeline
from petrostar.llm.tables import read_table


def test_every_stage_narrows_the_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids, name
        ids = kept
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == ids
