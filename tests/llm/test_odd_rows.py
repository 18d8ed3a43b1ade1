"""Every text operator takes nulls, empty and very long texts, repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrina.llm import (
    chat, decontamination, language, near_duplicates, packing, personal_data, quality_model, quality_rules, repeats, toxicity,
)

LONG = "lorem ipsum dolor " * 12_000
# Made-up texts: missing, empty, white space only, very long, repeated, and with characters of four bytes.
TEXTS = [(1, None), (2, ""), (3, " \n\t "), (4, LONG), (5, "same words again and again"), (6, "same words again and again"),
         (7, "😀" * 700), (7, "😀" * 700), (8, "x" * 900), (None, "no id at all")]
CLASHES = ("id", "hub", "n", "part", "slot", "bits", "words", "spans", "items", "personal", "stratum", "score", "anchor", "key", "_hit", "_copy")


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(i, t, "en", "site") for i, t in TEXTS], "doc_id long, text string, lang string, source string")
    for name in CLASHES:
        docs = docs.withColumn(name, F.lit(None).cast("string"))
    labels = spark.createDataFrame([(1, 0, 1), (4, 1, 0), (5, None, None), (99, 1, 0)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([(1, "same words again"), (2, None), (3, ""), (None, "x")], "item_id long, text string")
    pages = spark.createDataFrame(
        [(1, None, None), (2, "", ""), (3, "not an address", "<html lang=en>same words"), (4, "http://a.example/x", "<p>" + LONG)],
        "page_id long, url string, html string")
    messages = spark.createDataFrame(
        [(1, 1, None, None, None, None), (1, 2, 1, "assistant", "", 1.0), (1, 3, 9, "user", LONG, None), (2, 5, 5, "user", "own parent", 0.0)],
        "tree long, node long, parent long, role string, text string, score double")
    return {"docs": docs, "labels": labels, "bench": bench, "pages": pages, "messages": messages}


OPERATORS = {
    "packing": (lambda t: packing.packed_sequences(t["docs"]), None),
    "language": (lambda t: language.page_languages(t["pages"], t["docs"]), 4),
    "quality_rules": (lambda t: quality_rules.judged(t["docs"], t["labels"]), 10),
    "personal_data": (lambda t: personal_data.personal_spans(t["docs"].drop("personal")), 10),
    "redaction": (lambda t: personal_data.redact(t["docs"]), 10),
    "chat": (lambda t: chat.conversations(t["messages"], best=None), 3),
    "quality_model": (lambda t: quality_model.quality_scores(t["docs"], t["labels"]), 10),
    "toxicity": (lambda t: toxicity.toxicity_scores(t["docs"], t["labels"]), 10),
    "repeats": (lambda t: repeats.repeated_ranges(t["docs"]), None),
    "decontamination": (lambda t: decontamination.find_windows(t["docs"], t["bench"]), 10),
    "clean_of_benchmarks": (lambda t: decontamination.drop_contaminated(t["docs"], t["bench"]), 10),
    "near_duplicates": (lambda t: near_duplicates.near_duplicates(t["docs"]), 10),
    "one_of_each": (lambda t: near_duplicates.drop_near_duplicates(t["docs"]), 8),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(tables, name):
    run, rows = OPERATORS[name]
    found = run(tables).collect()
    assert rows is None or len(found) == rows


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables(tables, name):
    assert OPERATORS[name][0]({k: df.limit(0) for k, df in tables.items()}).collect() == []
