import os

import pytest


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_document_columns(spark, folder):
    import corpus_pipeline
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, path), "stage")
        assert docs.columns == columns, name
        assert docs.count() >= before * 0.5, name
        before = docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, path).count() > 0
