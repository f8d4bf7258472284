"""Which documents the similarity join compares at all, and the counts behind that choice."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ratingflow.llm import near_duplicates as join
from ratingflow.llm.totals import count_shared, split_by_keys


def test_shared_keys_are_counted_across_and_within_batches(spark):
    draw = np.random.default_rng(3)
    keys = draw.integers(0, 1 << 63, 60, dtype=np.uint64) << np.uint64(1)
    held = {owner: {0, *draw.choice(60, 12).tolist()} for owner in range(40)}

    def entries(batches):
        for batch in batches:
            for owner in batch["id"].to_pylist():
                own = np.array(sorted(held[owner]))
                yield keys[own], np.full(len(own), owner, np.uint32)

    owners = defaultdict(set)
    for owner, own in held.items():
        for key in own:
            owners[key].add(owner)
    expected = {owner: sum(len(owners[key]) > 1 for key in own) for owner, own in held.items()}
    whole = {row.owner: row.shared for row in count_shared(spark.range(0, 40, 1, 4), entries, held_rows=1).collect()}
    assert whole == expected
    within = {row.owner: row.shared for row in count_shared(spark.range(0, 40, 1, 1), entries).collect()}
    assert within == expected


def test_documents_that_share_only_a_passage_are_not_compared(spark):
    # made-up texts: all hold one passage, and only the last two are near copies
    passage = " ".join(f"p{k}" for k in range(20))
    rows = [(i, f"{passage} " + " ".join(f"w{i}x{k}" for k in range(60))) for i in range(8)]
    rows.append((8, rows[7][1] + " end"))
    texts = spark.createDataFrame(rows, "id long, text string").repartition(3)
    named = texts.mapInArrow(join._names(5), "id long, size long, node long")
    heads = named.groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size"))
    assert {row.id for row in join._candidates(texts, heads, 5, 75).collect()} == {7, 8}


def test_the_lowest_shingles_tell_which_sets_may_be_linked(spark):
    # made-up texts: pairs that share just enough to be linked, and one text alone
    rows = []
    for pair, size in enumerate([1, 2, 4, 7, 8, 20, 61, 200]):
        words = [f"w{pair}x{k}" for k in range(size)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[: -(-3 * size // 4)]))]
    rows.append((100, " ".join(f"alone{k}" for k in range(90))))
    texts = spark.createDataFrame(rows, "id long, text string").repartition(3)
    sent = sum(len(keys) for keys, _ in join._held(1, 75)(texts.select("text").toArrow().to_batches()))
    assert sent < 0.5 * sum(len(text.split(" ")) for _, text in rows)
    heads = texts.mapInArrow(join._names(1), "id long, size long, node long").groupBy("node")
    heads = heads.agg(F.min("id").alias("id"), F.first("size").alias("size"))
    linked = {row.id for row in join._candidates(texts, heads, 1, 75).collect()}
    # the first two pairs are equal sets, which need no comparison
    assert linked == set(range(4, 16))


def test_rows_without_a_known_key_are_not_shuffled(spark):
    frame = spark.range(0, 2000, 1, 3).selectExpr("id", "cast(id as string) as text")
    maybe, never = split_by_keys(frame, spark.range(0, 2000, 100))
    found, others = ({row.id for row in part.collect()} for part in (maybe, never))
    assert found >= set(range(0, 2000, 100)) and len(found) < 200
    assert not found & others and len(found) + len(others) == 2000
    assert "Exchange" not in never._jdf.queryExecution().executedPlan().toString()
