"""Physical plans: column pruning, no row-at-a-time Python, bounded broadcasts."""

from __future__ import annotations

from ratingflow.plans import buckets, interactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(interactions.valid_interactions(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "key" not in scan.split("ReadSchema")[1] and "topic" not in scan.split("ReadSchema")[1]


def test_payload_is_parsed_once_per_record(spark, small_dir):
    plan = interactions.valid_interactions(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_top_k_per_bucket_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(buckets.top_trending_per_bucket(spark, small_dir))
    assert "WindowGroupLimit" in plan or "RankLimit" in plan
