"""Queries without a fixed result: approximate counts and the processing clock."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratingflow.plans import buckets, interactions, reports


def test_approx_active_users_within_five_percent(spark, sf_dir):
    exact = buckets.active_users_per_bucket(spark, sf_dir).groupBy("bucket_start").agg(F.count(F.lit(1)).alias("n"))
    approx = buckets.approx_active_users_per_bucket(spark, sf_dir)
    joined = exact.join(approx, "bucket_start", "full_outer").collect()
    assert joined and all(r.n is not None and r.active_users is not None for r in joined)
    assert all(abs(r.active_users - r.n) <= 0.05 * r.n for r in joined)


def test_approx_overview_within_five_percent(spark, sf_dir):
    exact = reports.overview_metrics(spark, sf_dir).first()
    approx = reports.approx_overview_metrics(spark, sf_dir).first()
    assert approx.window_interactions == exact.window_interactions
    assert approx.mean_window_rating == exact.mean_window_rating
    for name in ("distinct_items", "distinct_users"):
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]


def test_processing_clock_stamps_every_complete_record(spark, small_dir):
    stamped = interactions.interactions_processing_clock(spark, small_dir)
    valid = interactions.valid_interactions(spark, small_dir)
    # Every valid event is complete; complete events with unparseable times are stamped too.
    assert valid.join(stamped, ["partition", "offset"], "left_anti").count() == 0
    assert stamped.count() >= valid.count()
    assert stamped.select(F.countDistinct("event_time")).first()[0] == 1
    assert stamped.select("partition", "offset").distinct().count() == stamped.count()
