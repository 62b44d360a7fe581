import os

import pytest

import corpus_pipeline
from pulsegrid.llm.exact_dedup import exact_duplicates


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_in_order(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, base), "test-stage")
        assert docs.columns == columns
        counts.append(docs.count())
        if name == "exact dedup":
            assert exact_duplicates(docs).where("group_size > 1").count() == 0
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0.5 * counts[0]
    pieces = corpus_pipeline.pack(spark, docs, base)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents(spark, data_root, no_docs):
    base = os.path.join(data_root, "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, base).count() == 0
