"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

from corpus_pipeline import drop_near_duplicates


def test_copies_go_whatever_their_ids(spark):
    # invented texts
    words = [f"word{i}" for i in range(60)]
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    alone, own = "a text that nothing else in this table repeats", "one more text that stands quite alone here"
    rows = [
        (1, text, "a"),
        (1, text, "a"),
        (2, near, "a"),
        (2, alone, "a"),
        (None, near, "a"),
        (None, text, None),
        (None, own, "a"),
        (None, own, "a"),
        (None, own, None),
        (3, "", "a"),
        (3, "", "a"),
        (4, "", "a"),
        (5, None, "a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    kept = sorted(((row.doc_id, row.text) for row in found.collect()), key=str)
    assert kept == sorted([(1, text), (2, alone), (None, own), (3, ""), (4, ""), (5, None)], key=str)
