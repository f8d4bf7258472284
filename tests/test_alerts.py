"""Alert thresholds, message text and per-batch rankings on one hand-built batch."""

from __future__ import annotations

import datetime as dt
from ratingflow.operators.buckets import high_rated_top_trending, item_stats, top_trending, with_bucket

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _batch(spark, rows):
    data = [(u, i, float(r), T0 + dt.timedelta(seconds=s)) for u, i, r, s in rows]
    return spark.createDataFrame(data, "user_id int, item_id int, rating float, event_time timestamp")


def boundary_batch(spark):
    rows = []
    rows += [(1, 100 + n, 3.0, n % 10) for n in range(1, 12)]  # user 1: 11 events
    rows += [(2, 100 + n, 3.0, n % 10) for n in range(1, 11)]  # user 2: exactly 10
    rows += [(3, 7, 5.0, 1), (3, 7, 4.5, 2)]  # user 3 rates item 7 twice
    rows += [(4, 8, 4.5, 3)]  # exactly 4.5
    rows += [(5, 9, 5.0, 4)]  # one 5.0 rating
    return _batch(spark, rows)


def test_top_trending_ties_and_cut_before_filter(spark):
    top = top_trending(item_stats(boundary_batch(spark)), 5).orderBy("rank").collect()
    assert [(r.rank, r.item_id, r.trending_score) for r in top] == [
        (1, 7, 9.5), (2, 101, 6.0), (3, 102, 6.0), (4, 103, 6.0), (5, 104, 6.0)
    ]
    high = high_rated_top_trending(top_trending(item_stats(boundary_batch(spark)), 5)).collect()
    assert [(r.rank, r.item_id) for r in high] == [(1, 7)]
