"""All stages of the corpus pipeline over small made-up tables."""

from __future__ import annotations

import uuid

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, sentence, tmp_path_factory):
    base = f"{tmp_path_factory.mktemp('corpus')}/{uuid.uuid4().hex}"
    text = {i: ". ".join(sentence(100 * i + k, 9) for k in range(12)) + "." for i in range(40)}
    rows = [(i, t, len(t), "x") for i, t in text.items()]
    rows += [(100 + i, text[i], 0, "copy") for i in range(10)] + [(200, None, None, None), (201, "", 0, "blank")]
    spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, `a.b` string").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, text[3][:200])], "item_id int, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_pipeline_keeps_one_copy_and_no_leaks(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == set(range(40)) - {3} | {200, 201}
    assert {p.doc_id for p in pieces if p.doc_tokens == 1} == {200, 201}


def test_stages_keep_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema.simpleString() == docs.schema.simpleString()
        empty = stage(spark, docs.limit(0), folder)
        assert empty.collect() == [] and empty.columns == docs.columns
