"""Groups found through sketches against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from ratingflow.llm import sketched_duplicates as module
from ratingflow.llm.sketched_duplicates import least_matches, sketched_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_pairs(rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(own), group[i], group[i] == i) for i, own in sets.items()}


@pytest.mark.parametrize("block", [512, 8])
def test_groups_match_all_pairs(spark, odd_rows, no_docs, monkeypatch, block):
    """Small blocks split the buckets of large groups, which must not change any group."""
    monkeypatch.setattr(module, "BLOCK", block)
    draw, rows = random.Random(6), list(odd_rows)
    for start in (100, 200):
        base = [f"w{draw.randrange(900)}" for _ in range(120)]
        for i in range(start, start + 60):
            text = list(base)
            for _ in range(draw.randrange(7)):
                text[draw.randrange(120)] = f"v{draw.randrange(900)}"
            rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([(i, text, 1, 2) for i, text in rows], "doc_id long, text string, node int, size int")
    expected = all_pairs(rows)
    found = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in sketched_duplicates(docs.repartition(4)).collect()}
    assert found == expected
    assert 60 < sum(not kept for _, _, kept in expected.values()) < 160
    assert sketched_duplicates(no_docs).count() == 0


def test_null_and_repeated_ids(spark):
    text = "one two three four five"
    docs = spark.createDataFrame([(None, text), (4, text), (4, "other words stand here"), (9, text), (None, None)], "doc_id long, text string")
    found = sorted((tuple(row) for row in sketched_duplicates(docs).collect()), key=str)
    assert found == sorted([(None, 3, None, True), (4, 3, 4, True), (4, 2, 4, True), (9, 3, 4, False), (None, 0, None, True)], key=str)


def test_pruning_keeps_pairs_at_the_limit():
    # at a similarity of 0.85, 101 of 120 places agree on average, with a deviation of 4
    assert 75 <= least_matches(85)[-1] <= 88
    assert list(least_matches(85)) == sorted(least_matches(85))
