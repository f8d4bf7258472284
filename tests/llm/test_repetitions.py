"""Runs of repeated phrases against a search of all periods."""

from __future__ import annotations

import random
import re

import numpy as np

from ratingflow.llm.repetitions import collapse_runs, lyndon_lengths

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words):
    """Every maximal stretch with a smallest period that it holds four times."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : start + length]
            smaller = any(stretch[:-p] == stretch[p:] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_words_match_the_least_suffixes():
    draw = random.Random(2)
    for _ in range(500):
        text = [draw.randrange(draw.choice((1, 2, 4))) for _ in range(draw.randrange(30))]
        longest = [next((j for j in range(i + 1, len(text)) if text[j:] <= text[i:]), len(text)) - i for i in range(len(text))]
        assert lyndon_lengths(np.array(text, np.int64)).tolist() == longest


def test_runs_match_all_periods(spark, odd_rows, no_docs):
    draw, rows = random.Random(3), list(odd_rows)
    for i in range(100, 250):
        words = []
        for _ in range(draw.randrange(8)):
            phrase = [draw.choice("abé") for _ in range(draw.randrange(1, 7))]
            words += phrase * draw.randrange(1, 7) + phrase[: draw.randrange(3)]
        rows.append((i, draw.choice((" ", "\n", " \t ")).join(words)))
    rows += [(None, "a b " * 5), (100, "x " * 6), (100, "x " * 6)]
    docs = spark.createDataFrame([(i, text, "n", "w") for i, text in rows], "doc_id long, text string, runs string, id string")
    expected = []
    for i, text in rows:
        words = WORD.findall(text or "")
        runs = all_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((i, len(words), runs, " ".join(word for k, word in enumerate(words) if k not in gone)))
    found = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed_text) for r in collapse_runs(docs.repartition(3)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(len(runs) for _, _, runs, _ in expected) > 100
    assert collapse_runs(no_docs).count() == 0
