"""Column helpers: exact rounding, number text, seeded hashing, time formats."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from ratingflow.functions import format_time, unit_hash


def _half_star_means():
    """Every average of n half-star ratings for n up to 60, plus random doubles."""
    values = {k / (2 * n) for n in range(1, 61) for k in range(1, 10 * n + 1)}
    rng = random.Random(7)
    values |= {rng.uniform(0, 100) for _ in range(3000)}
    values |= {4.625, 4.675, 4.525, 0.125, 2.675, 1.005, 0.0, 99.0}
    return sorted(values)


def test_unit_hash_is_md5_prefix(spark):
    rows = [(1, 2, 3), (-5, 0, 1600000000), (2147483647, 7, 0)]
    df = spark.createDataFrame(rows, "user_id int, item_id int, timestamp bigint")
    got = [r.h for r in df.select(unit_hash("sample", 42, "user_id", "item_id", "timestamp").alias("h")).collect()]
    for (u, i, t), h in zip(rows, got):
        digest = hashlib.md5(f"sample:42:{u}:{i}:{t}".encode()).hexdigest()
        assert h == int(digest[:8], 16) / 2**32


def test_format_time_is_utc_whatever_the_session_zone(spark):
    instant = dt.datetime(2024, 3, 4, 18, 5, 9, 750000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(format_time(F.col("ts")).alias("t")).first().t == "2024-03-04 18:05:09"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hash_split_is_stable_under_repartitioning(spark):
    from ratingflow.operators.ratings import sample_ratings, split_ratings

    rows = [(u, i, 3.0, 1000 + u * i) for u in range(1, 60) for i in range(1, 30)]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating float, timestamp bigint")
    a = sorted(tuple(r) for r in split_ratings(sample_ratings(df, 0.5)).collect())
    b = sorted(tuple(r) for r in split_ratings(sample_ratings(df.repartition(7), 0.5)).collect())
    assert a == b
    native = split_ratings(df, native=True)
    assert native.where("split = 'train'").count() + native.where("split = 'test'").count() == df.count()
