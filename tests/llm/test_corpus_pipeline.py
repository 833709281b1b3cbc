"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from spendwatch.llm import quality_classifier


def test_copies_with_a_few_other_words_are_removed(spark):
    words = [f"w{i}" for i in range(100)]
    copy = [*words[:30], "other", *words[31:60], "other", *words[61:]]
    rows = [(1, " ".join(words), "a"), (2, " ".join(copy), "b"), (3, " ".join(words[50:]), "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_repeats_and_missing_values_pass_through_the_stages(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text, "a"), (1, text, "a"), (None, text, None), (2, None, "a"), (3, "", None), (None, "other words of its own", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    texts = sorted(r.text or "" for r in kept.collect())
    assert texts == ["", "", "other words of its own", text]
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert mixed.columns == docs.columns
    for stage in (corpus_pipeline.apply_quality_rules, corpus_pipeline.remove_near_duplicates, corpus_pipeline.mix_sources):
        assert stage(spark, docs.limit(0), "").count() == 0


def test_sequences_hold_the_tokens_of_every_document(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {1: "a few words " * 3000, 2: "some more", 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {}
    for piece in corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "start").collect():
        found.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, corpus_pipeline.END_TOKEN] for i, t in texts.items()}
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0


def test_kept_documents_are_scored_once(spark, capsys):
    docs = spark.createDataFrame([(1, "good words", "a"), (2, None, "b")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_classifier.with_quality(docs, labels, host=docs.source, path=docs.source)
    judged.where("kept").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert judged.where("text_score IS NOT NULL").count() == 2
