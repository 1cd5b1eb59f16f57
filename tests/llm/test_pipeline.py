import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_stage_keeps_whole_documents(spark, data_root, folder):
    import corpus_pipeline as pipeline

    tables = os.path.join(data_root, folder)
    docs = given = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    counts = []
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, tables), "stage")
        assert docs.columns == given.columns, name
        counts.append(docs.count())
    assert given.count() > counts[0] > counts[1] >= counts[2] == counts[3] > 0
    packed = pipeline.pack_sequences(spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_run_packs_what_remains(spark, data_root):
    import corpus_pipeline as pipeline

    packed = pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
