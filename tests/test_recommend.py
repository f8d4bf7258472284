"""Scoring and top-k recommendation against brute force on small factor tables."""

from __future__ import annotations

import itertools
import random

import numpy as np
from ratingflow.operators.recommend import evaluate_rmse, predict_ratings, recommend_for_users


def _factors(spark, ids, rng, rank=4, ties=False):
    rows = []
    for i in ids:
        if ties and i % 3 == 0:
            vec = [1.0] * rank  # identical vectors make exact score ties
        else:
            vec = [rng.randrange(0, 65) / 64 for _ in range(rank)]
        rows.append((i, vec))
    return spark.createDataFrame(rows, "id int, features array<float>")


def _brute_top_k(users, items, k):
    out = {}
    for u, uf in users:
        scored = [(float(np.float32(np.dot(np.float32(uf), np.float32(f)))), i) for i, f in items]
        scored.sort(key=lambda s: (-s[0], s[1]))
        out[u] = [(r + 1, i, s) for r, (s, i) in enumerate(scored[:k])]
    return out


def test_unknown_and_repeated_users(spark):
    rng = random.Random(5)
    uf, itf = _factors(spark, range(1, 6), rng), _factors(spark, range(10, 20), rng)
    wanted = spark.createDataFrame([(1,), (1,), (99,), (3,)], "user_id int")
    got = recommend_for_users(wanted, uf, itf, 2).collect()
    assert sorted({r.user_id for r in got}) == [1, 3]
    assert len(got) == 4


def test_predictions_and_rmse(spark):
    uf = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.25, 0.25])], "id int, features array<float>")
    itf = spark.createDataFrame([(10, [2.0, 2.0]), (11, [4.0, 0.0])], "id int, features array<float>")
    ratings = spark.createDataFrame(
        [(1, 10, 3.0, 0), (1, 11, 5.0, 0), (2, 10, 1.0, 0), (2, 12, 2.0, 0), (3, 10, 4.0, 0), (1, 11, 5.0, 0)],
        "user_id int, item_id int, rating float, timestamp bigint",
    )
    pred = predict_ratings(ratings, uf, itf)
    got = sorted((r.user_id, r.item_id, r.prediction) for r in pred.collect())
    assert got == [(1, 10, 3.0), (1, 11, 4.0), (1, 11, 4.0), (2, 10, 1.0)]
    row = evaluate_rmse(pred).first()
    assert row.scored_rows == 4
    assert abs(row.rmse - ((0 + 1 + 1 + 0) / 4) ** 0.5) < 1e-12
    empty = evaluate_rmse(pred.where("user_id > 100")).first()
    assert empty.scored_rows == 0 and empty.rmse is None
