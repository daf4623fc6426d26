import pytest

import corpus_pipeline
from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, scale):
    folder = data_dir(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns and 0.6 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_rows_without_an_id_and_with_shared_ids(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").select("doc_id")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    index = corpus_pipeline.toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    toxic = corpus_pipeline.toxicity.toxicity(docs.join(labels, "doc_id"), index).where("predicted = 1").select("doc_id")
    toxic = docs.join(toxic, "doc_id").first()["text"]
    clean = "plain words about gardens and rivers in the quiet valley " * 12
    other = " ".join(f"word{i}" for i in range(80))
    rows = [(1, toxic), (1, clean), (None, toxic), (None, clean), (None, clean), (None, other), (3, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string")

    left = corpus_pipeline.drop_toxic(spark, made, folder)
    assert sorted(r["text"] or "" for r in left.collect()) == sorted(["", clean, clean, clean, other])
    left = corpus_pipeline.keep_one_of_near_copies(spark, left, folder)
    assert sorted(r["text"] or "" for r in left.collect()) == sorted(["", clean, other])


def test_empty_tables(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert corpus_pipeline.stored(stage(spark, docs, folder), name).count() == 0
