"""How passages are matched: in stretches of windows, each as a whole where possible."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from ratingflow.llm import passages


def test_equal_passages_are_matched_in_few_stretches():
    # made-up texts: one passage of 400 words after openings of different lengths
    passage = " ".join(f"p{k}" for k in range(400))
    texts = [" ".join(f"w{i}x{k}" for k in range(7 * i + 3)) + " " + passage for i in range(4)]
    batch = pa.record_batch({"id": range(4), "version": range(4), "text": texts})
    every = SimpleNamespace(value=SimpleNamespace(has=lambda keys: np.ones(len(keys), bool)))
    found = pa.Table.from_batches(passages._candidates(every)([batch])).to_pandas()
    windows = sum(len(text.split()) - 49 for text in texts)
    assert found["size"].sum() == windows and len(found) < windows / 5
    # but for the edges of the passage, all texts are cut at the same places
    alike = found.groupby("mark").filter(lambda own: len(own) == 4 and own["content"].nunique() == 1)
    assert alike["size"].sum() > 4 * 250


def test_repeating_texts_lose_only_what_an_earlier_one_holds(spark):
    # made-up texts whose words recur, so that stretches differ in length only
    words = {1: ["a", "b"] * 40, 2: ["a", "b"] * 60 + ["end"], 3: ["b", "a"] * 70, 4: ["c"] * 49, 5: ["c"] * 90, 6: ["c"] * 50}
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in words.items()], "doc_id long, text string")
    found = {row.doc_id: (row.n_removed, row["row"].text) for row in passages.remove_repeated_passages(docs, keep=["text"]).collect()}
    assert found == {i: (n, " ".join(words[i])) for i, n in {1: 0, 2: 120, 3: 140, 4: 0, 5: 0, 6: 50}.items()}


def test_a_common_passage_is_matched_once_for_all_texts_that_hold_it(spark):
    # made-up texts: one passage between words that no other text has
    passage = [f"p{k}" for k in range(120)]
    every = SimpleNamespace(value=SimpleNamespace(has=lambda keys: np.ones(len(keys), bool)))
    sizes = []
    for count in (6, 60):
        rows = [(i, i, " ".join([f"a{i}x{k}" for k in range(60)] + passage + [f"b{i}x{k}" for k in range(60)])) for i in range(count)]
        texts = spark.createDataFrame(rows, "id long, version long, text string").repartition(3)
        stretches = texts.mapInArrow(passages._single(every), "id long, version long, start int, hashes array<long>")
        sizes.append(passages._distinct_windows(passages._shared_parts(stretches)).count())
    assert sizes == [len(passage) - 49] * 2


def test_parts_of_a_passage_are_cut_where_an_earlier_text_holds_them(spark):
    # made-up texts: later ones hold other parts of one passage, and one of them is there twice
    passage = [f"p{k}" for k in range(150)]
    spans = {1: (40, 110), 2: (0, 150), 3: (0, 90), 4: (60, 150), 5: (61, 110), 6: (0, 150), None: (30, 150)}
    texts = {i: [f"a{i}x{k}" for k in range(30)] + passage[a:b] + [f"b{i}x{k}" for k in range(30)] for i, (a, b) in spans.items()}
    rows = [(i, " ".join(own)) for i, own in texts.items()]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string").repartition(3)
    found = sorted((row.doc_id or 9, row.n_removed) for row in passages.remove_repeated_passages(docs).collect())
    assert found == [(1, 0), (2, 70), (3, 90), (4, 90), (4, 90), (5, 0), (6, 150), (9, 120)]
