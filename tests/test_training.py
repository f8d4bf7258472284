"""ALS training invariants on planted low-rank ratings."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ratingflow.operators.ratings import split_ratings
from ratingflow.operators.recommend import hourly_error
from ratingflow.operators.training import factor_table, fit_als, fit_with_retune, model_rmse, retrain


def planted(spark, users=60, items=40, rank=2, seed=11):
    rng = random.Random(seed)
    uf = {u: [rng.uniform(0.5, 1.5) for _ in range(rank)] for u in range(1, users + 1)}
    itf = {i: [rng.uniform(0.5, 1.5) for _ in range(rank)] for i in range(1, items + 1)}
    rows = []
    for u in uf:
        for i in itf:
            if rng.random() < 0.6:
                score = sum(a * b for a, b in zip(uf[u], itf[i]))
                rows.append((u, i, float(min(5.0, max(0.5, round(score * 2) / 2))), 1000 + len(rows)))
    return spark.createDataFrame(rows, "user_id int, item_id int, rating float, timestamp bigint")


def test_fit_gives_nonnegative_factors_for_every_training_id(spark):
    ratings = planted(spark)
    split = split_ratings(ratings)
    train = split.where(F.col("split") == "train").drop("split")
    table = factor_table(fit_als(train, rank=10, max_iter=5)).collect()
    users = {r.user_id for r in train.select("user_id").distinct().collect()}
    items = {r.item_id for r in train.select("item_id").distinct().collect()}
    assert {r.id for r in table if r.side == "user"} == users
    assert {r.id for r in table if r.side == "item"} == items
    assert all(len(r.features) == 10 and all(x >= 0 and math.isfinite(x) for x in r.features) for r in table)


def test_model_beats_global_mean_and_does_not_retune(spark):
    split = split_ratings(planted(spark))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    result = fit_with_retune(train, test)
    mean = train.agg(F.avg("rating")).first()[0]
    baseline = test.select(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert not result.retuned and result.final_rank == 10
    assert result.first_rmse == result.final_rmse
    assert result.first_rmse < baseline


def test_retune_branch_refits_with_rank_20(spark):
    split = split_ratings(planted(spark, users=30, items=20))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    result = fit_with_retune(train, test, max_rmse=0.0)
    assert result.retuned and result.final_rank == 20
    factors = factor_table(result.model).first().features
    assert len(factors) == 20
    assert abs(model_rmse(result.model, test).first().rmse - result.final_rmse) < 1e-9


def test_unknown_users_and_items_are_not_scored(spark):
    ratings = planted(spark, users=20, items=10)
    model = fit_als(ratings, rank=3, max_iter=3)
    unseen = spark.createDataFrame([(999, 1, 3.0, 0), (1, 999, 3.0, 0)], "user_id int, item_id int, rating float, timestamp bigint")
    row = model_rmse(model, unseen).first()
    assert row.scored_rows == 0 and row.rmse is None


def test_hourly_error_counts_unscored_events(spark):
    factors_of = lambda rows: spark.createDataFrame(rows, "id int, features array<float>")
    users, items = factors_of([(1, [1.0, 2.0])]), factors_of([(5, [1.0, 1.0]), (6, [0.0, 0.5])])
    rows = [("2024-03-04 18:00:00", 1, 5, 5.0), ("2024-03-04 18:59:59", 1, 6, 1.0), ("2024-03-04 18:10:00", 2, 5, 1.0), ("2024-03-04 20:00:00", 1, 7, 3.0)]
    events = spark.createDataFrame(rows, "time string, user_id int, item_id int, rating float").withColumn("event_time", F.to_timestamp("time"))
    found = [tuple(row)[1:] for row in hourly_error(events, users, items).orderBy("hour_start").collect()]
    assert found == [(3, 2, math.sqrt(2.0), False), (1, 0, None, False)]
    assert hourly_error(events, users, items, max_rmse=1.4).where("needs_retraining").count() == 1
