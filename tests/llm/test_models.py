"""Fitted operators, judged on documents whose labels they did not see."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from vitrina.llm import language, quality_model, toxicity
from vitrina.llm.arrays import blocks


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out_accuracy(spark, scored, data_dir, label):
    rows = scored.where("held_out").join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").select("predicted", label).collect()
    assert len(rows) > 500
    return [sum(p == y == k for p, y in rows) / sum(y == k for _, y in rows) for k in (0, 1)]


def test_quality_network(spark, data_dir):
    bad, good = held_out_accuracy(spark, quality_model.document_quality(spark, data_dir), data_dir, "quality")
    assert bad > 0.95 and good > 0.99


@pytest.mark.parametrize("labels", [[], [(k, 1) for k in range(9)], [(k, 0) for k in range(9)]])
def test_documents_stay_without_labels_of_both_kinds(spark, labels):
    docs = spark.createDataFrame([(k, f"A clean text about the weather on day {k}.") for k in range(20)], "doc_id long, text string")
    kept = quality_model.drop_bad(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(20))


def test_toxicity(spark, data_dir):
    clean, toxic = held_out_accuracy(spark, toxicity.document_toxicity(spark, data_dir), data_dir, "toxic")
    assert clean > 0.99 and toxic > 0.9


def test_misspelt_stems_and_quotations():
    automaton = toxicity.StemAutomaton(["idiot", "scum"])
    # Made-up words: right, with a letter changed, missing or added, and too far off.
    for word, edits in {"Idiots": 0, "id1ot": 1, "idit": 1, "iddiot": 1, "idoit": None, "odiot": 1, "1diot": 1, "diot": 1,
                        "xidiot": 1, "id\u200biot": 1, "oddiot": None, "scum": 0, "scam": None, "zcum": None}.items():
        _, code, _ = toxicity.stem_hits(automaton, next(blocks(pa.array([word]))))
        assert [c % 2 for c in code] == ([] if edits is None else [edits]), word
    _, _, quoted = toxicity.stem_hits(automaton, next(blocks(pa.array(['he wrote "you idiot" once', "you idiot", "« idiot »"]))))
    assert quoted.tolist() == [True, False, True]


def test_edits_are_counted_in_characters():
    automaton = toxicity.StemAutomaton(["débile", "идиот"])
    # Made-up words: right, in capitals, without the accent, with another letter changed, and with two changes.
    for word, edits in {"débile": 0, "DÉBILE": 0, "debile": 1, "dèbile": 1, "debil3": None, "Идиоты": 0, "идеот": 1, "едиот": 1, "едеот": None}.items():
        _, code, _ = toxicity.stem_hits(automaton, next(blocks(pa.array([word]))))
        assert [c % 2 for c in code] == ([] if edits is None else [edits]), word
    _, code, quoted = toxicity.stem_hits(automaton, next(blocks(pa.array(["“débile” «debile»", "—débile"]))))
    assert [c % 2 for c in code] == [0, 1, 0] and quoted.tolist() == [True, True, False]


def test_refused_misspellings_leave_the_others():
    automaton = toxicity.StemAutomaton(["trash", "brass"])
    hits = lambda word: [int(c) for c in toxicity.stem_hits(automaton, next(blocks(pa.array([word]))))[1]]
    assert (hits("crash"), hits("tr4sh"), hits("trash")) == ([toxicity.FIRST], [toxicity.LATER], [0])
    automaton.refuse({toxicity.FIRST})
    assert (hits("crash"), hits("tr4sh"), hits("trash")) == ([], [toxicity.LATER], [0])


def test_page_languages(spark, data_dir):
    rows = language.languages_of_pages(spark, data_dir).collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/pages.parquet").count()
    assert sum(r["lang"] == r["text_lang"] for r in rows) > 0.98 * len(rows)


def test_declaration_and_host_decide_short_texts(spark):
    # Made-up pages: a host that is French throughout, and pages without text of their own.
    docs = spark.createDataFrame([("fr", "le chat est sur la table avec le chien " * 20), ("en", "the cat is on the table with the dog " * 20)], "lang string, text string")
    pages = [(i, f"http://fr.example.com/{i}", "<html lang='fr'>le chat est sur la table avec le chien") for i in range(20)]
    pages += [(i, f"http://en.example.org/{i}", "<html lang='en'>the cat is on the table with the dog") for i in range(20, 60)]
    pages += [(100, "http://fr.example.com/x", "<html><p>42</p>"), (101, "http://new.example.net/x", "<html lang='fr'><p>42</p>")]
    found = {r["page_id"]: r["lang"] for r in language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert found[100] == found[101] == "fr"
    assert all(found[i] == ("fr" if i < 20 else "en") for i in range(60))
