"""Per-micro-batch queries. Each 10-second, epoch-aligned bucket of event
time stands for one micro-batch of the stream jobs; all valid events count
(no lateness cut)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import alerts, buckets
from ratingflow.plans.interactions import valid
from ratingflow.plans.sql_parts import BUCKETED_CTE, round2

SCOPE = [buckets.BUCKET]


def bucketed(spark: SparkSession, folder: str) -> DataFrame:
    return buckets.with_bucket(valid(spark, folder))


def active_users_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active users per bucket: the users the recommender serves."""
    return buckets.active_users(bucketed(spark, folder), SCOPE)


ACTIVE_USERS_PER_BUCKET_SQL = "WITH " + BUCKETED_CTE + " SELECT DISTINCT bucket_start, user_id FROM bucketed"


def approx_active_users_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per bucket, from mergeable HLL sketches."""
    return buckets.approx_active_users(bucketed(spark, folder), SCOPE)


def item_stats_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Per bucket and item: event count, average rating and trending score."""
    return buckets.item_stats(bucketed(spark, folder), SCOPE).select(
        "bucket_start", "item_id", "interaction_count", "avg_rating", "trending_score"
    )


ITEM_STATS_PER_BUCKET_SQL = "WITH " + BUCKETED_CTE + " SELECT * FROM item_stats"


def user_activity_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Per bucket and user: the number of events."""
    return buckets.user_activity(bucketed(spark, folder), SCOPE)


USER_ACTIVITY_PER_BUCKET_SQL = "WITH " + BUCKETED_CTE + """
SELECT bucket_start, user_id, count(*) AS activity_count FROM bucketed GROUP BY bucket_start, user_id"""


def repeat_ratings_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """User-item pairs rated more than once within one bucket."""
    return buckets.repeat_ratings(bucketed(spark, folder), SCOPE)


REPEAT_RATINGS_PER_BUCKET_SQL = "WITH " + BUCKETED_CTE + """
SELECT bucket_start, user_id, item_id, count(*) AS rating_count FROM bucketed
GROUP BY bucket_start, user_id, item_id HAVING count(*) > 1"""


def top_trending_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-scoring items of each bucket, ranked."""
    return buckets.top_trending(buckets.item_stats(bucketed(spark, folder), SCOPE), 5, SCOPE)


TOP_TRENDING_PER_BUCKET_SQL = "WITH " + BUCKETED_CTE + " SELECT * FROM top_trending"


def high_rated_top_trending(spark: SparkSession, folder: str) -> DataFrame:
    """Of each bucket's top five, the items averaging above 4.5; the cut comes first."""
    return buckets.high_rated_top_trending(top_trending_per_bucket(spark, folder))


HIGH_RATED_TOP_TRENDING_SQL = "WITH " + BUCKETED_CTE + " SELECT * FROM top_trending WHERE avg_rating > 4.5"


def trending_item_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """TRENDING_ITEM alerts: items averaging above 4.5 within a bucket."""
    return alerts.trending_item_alerts(buckets.item_stats(bucketed(spark, folder), SCOPE), scope=SCOPE)


TRENDING_ITEM_ALERTS_SQL = "WITH " + BUCKETED_CTE + f"""
SELECT bucket_start, item_id, interaction_count AS event_count, avg_rating,
       'Item ' || item_id || ' is trending with avg rating ' ||
       CASE WHEN isinf(avg_rating) THEN 'Infinity'
            ELSE CAST({round2('avg_rating')} AS VARCHAR) END ||
       ' and ' || interaction_count || ' interactions' AS message
FROM item_stats WHERE avg_rating > 4.5"""


def user_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """USER_SPIKE alerts: users with more than ten events in a bucket."""
    return alerts.user_spike_alerts(buckets.user_activity(bucketed(spark, folder), SCOPE), scope=SCOPE)


USER_SPIKE_ALERTS_SQL = "WITH " + BUCKETED_CTE + """
SELECT bucket_start, user_id, count(*) AS event_count,
       'User ' || user_id || ' has unusually high activity with ' || count(*) || ' interactions' AS message
FROM bucketed GROUP BY bucket_start, user_id HAVING count(*) > 10"""


def manipulation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """RATING_MANIPULATION alerts: a user rating one item more than once in a bucket."""
    return alerts.manipulation_alerts(buckets.repeat_ratings(bucketed(spark, folder), SCOPE), scope=SCOPE)


MANIPULATION_ALERTS_SQL = "WITH " + BUCKETED_CTE + """
SELECT bucket_start, user_id, item_id, count(*) AS event_count,
       'User ' || user_id || ' rated item ' || item_id || ' multiple times (' || count(*) || ' times)' AS message
FROM bucketed GROUP BY bucket_start, user_id, item_id HAVING count(*) > 1"""
