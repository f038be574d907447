"""The corpus pipeline over a small table."""

import os

import corpus_pipeline
from ionospark.llm.tables import read_table


def test_stages_keep_the_columns_and_remove_copies(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, folder, "documents").limit(120).cache()
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= len(texts)
    kept = [r.text for r in docs.collect()]
    assert len(kept) == len(set(kept))
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == len(kept)
