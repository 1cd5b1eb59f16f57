import os

from pyspark.sql import functions as F

from sensorflow.llm import language


def test_languages_of_held_out_documents_are_found(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    result = language.identify(docs.where(fold == 0), language.learn(docs.where(fold > 0)), columns=["lang"])
    right = F.avg((F.col("lang_pred") == F.col("row.lang")).cast("int"))
    assert result.where("row.lang is not null and lang_pred <> 'und'").select(right).first()[0] > 0.95
    assert result.where("not score between 0 and 1").count() == 0


def test_odd_texts_and_empty_tables(spark, documents, no_documents):
    model = language.learn(documents)
    assert model.languages == ["en", "fr"]
    got = language.identify(documents, model).select("row.text", "lang_pred", "score").collect()
    assert len(got) == documents.count()
    for row in got:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
    nothing = language.learn(no_documents)
    assert {tuple(r) for r in language.identify(documents, nothing).select("lang_pred", "score").distinct().collect()} == {("und", 0.0)}
    assert language.identify(no_documents, model).count() == 0


def test_a_prediction_does_not_depend_on_neighbours(spark, documents):
    model = language.learn(documents)
    together = {r.text: r.score for r in language.identify(documents.coalesce(1), model).select("row.text", "score").collect()}
    alone = {r.text: r.score for r in language.identify(documents.repartition(40), model).select("row.text", "score").collect()}
    assert together == alone
