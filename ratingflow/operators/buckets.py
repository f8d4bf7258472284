"""Per-batch statistics. On a stream they run inside ``foreachBatch`` with no
scope; on a table each fixed event-time bucket stands for one micro-batch and
is passed as ``scope``, so one definition serves both."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "bucket_start"


def with_bucket(df: DataFrame, every: str = "10 seconds", time_col: str = "event_time") -> DataFrame:
    """Add ``bucket_start``: the start of the epoch-aligned tumbling bucket holding the event."""
    return df.withColumn(BUCKET, F.window(time_col, every)["start"])


def active_users(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct users with at least one event, per scope."""
    return df.select(*scope, "user_id").distinct()


# Sketch size for distinct-count estimates: 2**14 buckets, about 0.8% relative
# standard error on large sets; small sets are counted almost exactly.
SKETCH_LG_K = 14


def approx_distinct(col: str) -> Column:
    """Estimated number of distinct non-null values of ``col``, as a double.

    Uses Apache DataSketches HLL sketches, which merge map-side (only one
    bounded sketch per group and task is shuffled) and keep small sets as
    lists of hash coupons, so small counts are not skewed by
    register collisions.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("double")


def approx_active_users(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Estimated distinct active users per scope, as ``active_users``."""
    return df.groupBy(*scope).agg(approx_distinct("user_id").alias("active_users"))


def item_stats(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per scope and item: ``interaction_count``, ``avg_rating`` and ``trending_score``.

    Counts are of events (repeats included). The average is of the float
    ratings in double; the score is ``count * average`` with no time decay.
    """
    stats = df.groupBy(*scope, "item_id").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        F.avg("rating").alias("avg_rating"),
    )
    return with_trending_score(stats)


def with_trending_score(stats: DataFrame) -> DataFrame:
    """``trending_score = interaction_count * avg_rating``."""
    return stats.withColumn("trending_score", F.col("interaction_count").cast("double") * F.col("avg_rating"))


def user_activity(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per scope and user: ``activity_count``, the number of events."""
    return df.groupBy(*scope, "user_id").agg(F.count(F.lit(1)).alias("activity_count"))


def repeat_ratings(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """User-item pairs with more than one event per scope, as ``rating_count``."""
    return (
        df.groupBy(*scope, "user_id", "item_id")
        .agg(F.count(F.lit(1)).alias("rating_count"))
        .where(F.col("rating_count") > 1)
    )


def top_trending(stats: DataFrame, k: int = 5, scope: Sequence[str] = ()) -> DataFrame:
    """The ``k`` highest-scoring items per scope, with ``rank`` from 1.

    Order: score descending (NaN first), then lower item id. Spark plans the
    rank filter as a per-partition group limit before the shuffle, so only
    ``k`` rows per scope and partition move.
    """
    order = [F.col("trending_score").desc(), F.col("item_id").asc()]
    w = Window.partitionBy(*scope).orderBy(*order) if scope else Window.orderBy(*order)
    ranked = stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*scope, "rank", "item_id", "interaction_count", "avg_rating", "trending_score")


def high_rated_top_trending(top: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Rows of a top-trending list with ``avg_rating > threshold``; ranks keep their gaps."""
    return top.where(F.col("avg_rating") > threshold)
