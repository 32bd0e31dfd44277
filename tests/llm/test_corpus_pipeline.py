"""Stages of the corpus pipeline. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_unlabelled_documents_with_letters_are_kept(spark):
    rows = [(1, "some words", None), (2, "12 -- 3", None), (3, None, None), (4, "\u6587\n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [rows[0], rows[3]]
