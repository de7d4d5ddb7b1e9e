"""Every stage of the corpus pipeline on small documents: what goes, what stays, and that columns stay."""

import os

import pytest

import corpus_pipeline as pipeline

from .conftest import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text in texts], SCHEMA)


def test_unlabelled_documents_are_not_lost(spark):
    rows = documents(spark, [(1, "some words"), (2, None)], lang=None)
    assert pipeline.known_languages(spark, rows, "").count() == 2


def test_one_document_of_each_group_stays(spark):
    text, other = sentence(1, 100), sentence(2, 100)
    rows = documents(spark, [(1, text), (1, text), (2, f"{text} more"), (2, other), (3, None), (None, f"more {text}"), (None, sentence(3, 50))])
    kept = pipeline.one_of_each_group(spark, rows, "")
    assert kept.columns == rows.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted([(1, text), (2, other), (3, ""), (0, sentence(3, 50))])


def test_repeated_lines_and_benchmarks_go(spark, tmp_path):
    line = sentence(4, 60)
    rows = documents(spark, [(1, f"{line}\nfirst"), (2, f"{line}\nsecond"), (3, line), (4, None)])
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in pipeline.unrepeated_lines(spark, rows, "").collect()} == {
        1: (f"{line}\nfirst", len(line) + 6), 2: ("second", 6), 4: (None, None)}
    spark.createDataFrame([("q", " ".join(line.split()[5:30]))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r["doc_id"] for r in pipeline.without_benchmarks(spark, documents(spark, [(1, line), (2, "clean words"), (None, None)]), str(tmp_path)).collect()} == {2, None}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_tokens_decode_to_the_text(spark):
    found = pipeline.tokens(spark, documents(spark, [(1, "Ünïcode 🙂\n\n words"), (2, None), (3, "")]), "").collect()
    assert {r["doc_id"]: r["round_trip"] for r in found} == {1: True, 2: True, 3: True}
