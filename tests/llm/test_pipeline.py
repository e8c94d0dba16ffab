"""The corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string"


def test_documents_without_languages_are_kept(spark, tmp_path):
    rows = [(1, "The red fox runs home", "a", None), (2, "Der Hund schläft heute lange", "b", None),
            (3, "12 + 30 = 42", "a", None), (4, None, "b", None), (5, "漢字", "b", None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 2, 5}


def test_no_text_is_dropped_for_an_even_score(spark):
    # Too few words to tell four languages apart: each has a quarter of the score.
    rows = [(1, "red fox", "a", "en"), (2, "roter Fuchs", "a", "de"), (3, "renard roux", "a", "fr"),
            (4, "zorro rojo", "a", "es"), (5, "12 + 30", "a", "en")]
    kept = corpus_pipeline.keep_known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4}


def test_planted_copies_and_bad_texts_leave(spark, tmp_path):
    # Prose made up from a few words; the bad texts bear marks that the labels object to.
    rng = random.Random(5)
    words = "the river runs past old mills and quiet fields where people walk home before rain comes again".split()
    prose = [" ".join(rng.choices(words, k=80)) + "." for _ in range(60)]
    bad = [" $$$ ".join(rng.choices(words, k=40)).upper() + "!!!" for _ in range(20)]
    exact, near = 60, 61
    texts = prose + [prose[0].replace(" ", "\t", 3), prose[1] + " again"] + bad + ["12 + 30 = 42"]
    # Columns named as the stages might name their own.
    rows = [(i, text, "a", "en", i, i, i) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA + ", chosen long, again long, count long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 62)) for i in range(len(texts) - 1) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, apply in corpus_pipeline.STAGES[:4]:
        docs = apply(spark, docs, str(tmp_path))
        kept[name] = {r.doc_id for r in docs.collect()}
        assert docs.columns[-3:] == ["chosen", "again", "count"]
    assert kept["quality"] >= set(range(62)) and not kept["quality"] & set(range(62, 82))
    assert exact not in kept["exact copies"] and kept["exact copies"] >= set(range(60))
    assert len(kept["near copies"] & {1, near}) >= 1 and len(kept["near copies"]) >= 55
