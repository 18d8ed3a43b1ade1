"""The corpus pipeline end to end: every stage keeps the columns of documents and acts on what it is for."""

from __future__ import annotations

import os

import corpus_pipeline
from vitrina.llm import near_duplicates


def test_stages(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == columns, name
    sequences = corpus_pipeline.run(spark, data_dir)
    ids = {s["doc_id"] for r in sequences.select("segments").collect() for s in r["segments"]}
    assert 0.7 * before < len(ids) < before
    assert sequences.where("text rlike '[a-z0-9]+@[a-z0-9]+[.]example[.]com'").count() == 0


def test_few_texts_are_looked_up(spark):
    """All wanted documents are marked and hardly any others; rows without an id stay, unmarked."""
    docs = spark.range(2000).selectExpr("id AS doc_id", "'made up' AS text").union(spark.sql("SELECT CAST(NULL AS BIGINT), 'made up'"))
    marked = near_duplicates._with_likely(docs, spark.range(0, 2000, 100))
    assert marked.columns == ["doc_id", "text", "_likely"] and marked.count() == 2001
    likely = {r["doc_id"] for r in marked.where("_likely").collect()}
    assert likely >= set(range(0, 2000, 100)) and len(likely) < 25 and None not in likely
