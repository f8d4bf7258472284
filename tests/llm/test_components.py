"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from ratingflow.llm.components import connected_components


def brute_force(links):
    least = {node: node for link in links if link[0] != link[1] for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


CASES = {
    "none": [],
    "only to itself": [(3, 3)],
    "chain": [(i, i + 1) for i in range(20)],
    "star around its greatest node": [(99, i) for i in range(30)] + [(99, 5)],
    "random": [(a, b) for rng in [random.Random(4)] for a, b in [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(70)]],
}


@pytest.mark.parametrize("name", CASES)
def test_components_match_brute_force(spark, name):
    rows = connected_components(spark.createDataFrame(CASES[name], "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == brute_force(CASES[name])
