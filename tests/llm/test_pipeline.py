"""The corpus pipeline on stored tables, stage by stage."""

import os

import pytest

import corpus_pipeline

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_stages_keep_the_columns_and_take_effect(spark, data_dir, tmp_path, folder):
    tables = os.path.join(data_dir, folder)
    docs = first = spark.read.parquet(f"{tables}/documents.parquet")
    rows = {"start": docs.count()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == first.columns
        rows[name] = docs.count()
    assert rows["start"] > rows["toxicity"] > rows["near_duplicates"] >= rows["decontamination"] == rows["personal_data"] > 0


def test_empty_documents(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
