"""Each query against its reference SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from sql_rows import assert_same_rows, duck_for
from ratingflow.plans import buckets, interactions, ratings, reports, streams

BATCH_QUERIES = [
    (interactions, "decode_interactions"),
    (interactions, "valid_interactions"),
    (interactions, "valid_interactions_in_range"),
    (ratings, "normalize_ratings"),
    (ratings, "ingest_rating_history"),
    (ratings, "clean_ratings"),
    (ratings, "sample_ratings"),
    (ratings, "split_ratings"),
    (ratings, "split_counts"),
    (buckets, "active_users_per_bucket"),
    (buckets, "item_stats_per_bucket"),
    (buckets, "user_activity_per_bucket"),
    (buckets, "repeat_ratings_per_bucket"),
    (buckets, "top_trending_per_bucket"),
    (buckets, "high_rated_top_trending"),
    (buckets, "trending_item_alerts"),
    (buckets, "user_spike_alerts"),
    (buckets, "manipulation_alerts"),
    (reports, "parse_item_window_output"),
    (reports, "parse_user_window_output"),
    (reports, "parse_alert_log"),
    (reports, "ensure_trending_score"),
    (reports, "trending_leaderboard"),
    (reports, "trending_leaderboard_distinct"),
    (reports, "active_user_leaderboard"),
    (reports, "active_user_leaderboard_distinct"),
    (reports, "popular_recommendations"),
    (reports, "latest_alerts"),
    (reports, "overview_metrics"),
    (reports, "recent_output_files"),
    (reports, "recent_windows"),
    (reports, "combine_results"),
    (reports, "dashboard_refresh"),
]

STREAM_QUERIES = [
    (streams, "ingest_interactions"),
    (streams, "window_analytics"),
    (streams, "closed_user_windows"),
    (streams, "alert_stream"),
    (streams, "recommendation_stream"),
    (streams, "user_totals_whole_stream"),
    (streams, "item_totals_whole_stream"),
    (streams, "stream_manipulation_alerts"),
]


def _check(spark, folder, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    result = getattr(module, name)(spark, folder)
    rel = duck_for(folder).execute(sql)
    assert result.columns == [d[0] for d in rel.description]
    assert_same_rows(result, rel)


@pytest.mark.parametrize("module,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_batch_query_matches_sql_on_small_tables(spark, small_dir, module, name):
    _check(spark, small_dir, module, name)


@pytest.mark.parametrize("module,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_batch_query_matches_sql_on_odd_rows(spark, odd_dir, module, name):
    _check(spark, odd_dir, module, name)


@pytest.mark.parametrize("module,name", STREAM_QUERIES, ids=[n for _, n in STREAM_QUERIES])
def test_stream_query_matches_sql(spark, odd_dir, module, name):
    _check(spark, odd_dir, module, name)


def test_reference_results_are_not_empty(sf_dir):
    con = duck_for(sf_dir)
    for module, name in BATCH_QUERIES:
        n = con.execute(f"SELECT count(*) FROM ({getattr(module, name.upper() + '_SQL')})").fetchone()[0]
        assert n > 0, name
    assert os.path.isdir(sf_dir)
