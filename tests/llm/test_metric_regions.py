"""Joins by nearest pivots against a comparison of all pairs, on sets made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingflow.llm import near_duplicates as join
from ratingflow.llm.metric_regions import Region


def random_sets(rng, count):
    """Sets of many degrees of likeness: each changes some values of an earlier one."""
    sets = [np.unique(rng.integers(0, 400, 40))]
    while len(sets) < count:
        old = sets[rng.integers(len(sets))]
        kept = old[rng.random(len(old)) > rng.choice([0.03, 0.1, 0.5, 1.0])]
        sets.append(np.unique(np.append(kept, rng.integers(0, 400, 41 - len(kept) if len(kept) < 40 else 1))))
    return sets


def groups_of(count, links):
    group = np.arange(count)
    for a, b in links:
        group[group == group[b]] = group[a]
    return [int(np.flatnonzero(group == own)[0]) for own in group]


def all_links(sets, percent):
    both = lambda a, b: len(np.intersect1d(a, b))
    pairs = [(i, j) for i in range(len(sets)) for j in range(i)]
    return [(i, j) for i, j in pairs if (100 + percent) * both(sets[i], sets[j]) >= percent * (len(sets[i]) + len(sets[j]))]


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("percent", [75, 85])
def test_regions_find_the_groups_of_all_pairs(seed, percent):
    sets = random_sets(np.random.default_rng(seed), 150)
    region = Region(sets, percent)
    region.join(np.arange(len(sets)))
    links = all_links(sets, percent)
    assert set(map(frozenset, region.links)) <= set(map(frozenset, links))
    assert groups_of(len(sets), region.links) == groups_of(len(sets), links)


def test_large_regions_are_divided_on_the_cluster(spark, monkeypatch):
    """Blocks of four members force every step on a few hundred texts, many of them near copies."""
    monkeypatch.setattr(join, "BLOCK", 4)
    sets = random_sets(np.random.default_rng(9), 160)
    docs = spark.createDataFrame([(i, " ".join(map(str, values))) for i, values in enumerate(sets)], "doc_id long, text string")
    found = join.near_duplicates(docs.repartition(3), width=1).orderBy("doc_id").select(F.col("component_id")).collect()
    assert [row.component_id for row in found] == groups_of(len(sets), all_links(sets, 75))
