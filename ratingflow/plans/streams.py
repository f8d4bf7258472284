"""Queries that run the streaming jobs over the stored topic records.

The records table is replayed as a file stream and consumed to the end with
an ``availableNow`` trigger; each run writes under a fresh folder of the
session's shared checkpoint folder, and the query returns what the job
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators.reports import parse_item_window_lines, parse_user_window_lines
from ratingflow.plans.interactions import VALID_INTERACTIONS_SQL
from ratingflow.plans.model import FACTORS_CTE, TOP5_TEMPLATE, item_factors, user_factors
from ratingflow.plans.buckets import MANIPULATION_ALERTS_SQL, TRENDING_ITEM_ALERTS_SQL, USER_SPIKE_ALERTS_SQL
from ratingflow.plans.sql_parts import BUCKETED_CTE, VALID_INTERACTIONS_CTE, round2
from ratingflow.plans.windows import WINDOWED_CTE
from ratingflow.schemas import INTERACTION_SCHEMA
from ratingflow.session import run_dir
from ratingflow.sources.outputs import read_output_lines
from ratingflow.sources.records import stored_records_stream
from ratingflow.streaming import totals_job
from ratingflow.streaming.alert_job import ALERT_COLUMNS, current_alerts, start_alerts
from ratingflow.streaming.common import read_batches, run_to_end
from ratingflow.streaming.ingest import start_ingest
from ratingflow.streaming.live_system import LiveSystem
from ratingflow.streaming.progress import progress_log
from ratingflow.streaming.recommendation_job import RecommendationOutputs, start_recommendations
from ratingflow.streaming.replay import closed_windows, late_events, replay_minutes, stage_minutes, start_closed_windows
from ratingflow.streaming.window_job import (
    ALL_OUTPUTS,
    ITEM_UPDATES_SCHEMA,
    USER_UPDATES_SCHEMA,
    WindowOutputs,
    start_window_analytics,
)

RECORDS_FILE = "interaction_records.parquet"
AVAILABLE_NOW = {"availableNow": True}


def slots(spark: SparkSession) -> int:
    """State partitions for a job run: one per task slot of the cluster."""
    return spark.sparkContext.defaultParallelism


def record_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stored_records_stream(spark, folder, RECORDS_FILE)


def _ingest(spark: SparkSession, folder: str) -> str:
    root = run_dir(spark, "ingest")
    run_to_end([start_ingest(record_stream(spark, folder), f"{root}/interactions", f"{root}/_checkpoint", AVAILABLE_NOW, slots(spark))])
    return f"{root}/interactions"


def ingest_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records into a typed interactions table and return the table."""
    return spark.read.schema(INTERACTION_SCHEMA).parquet(_ingest(spark, folder))


def _window_job(spark: SparkSession, folder: str, wanted: tuple[str, ...]) -> WindowOutputs:
    outputs = WindowOutputs(run_dir(spark, "windows"))
    run_to_end(start_window_analytics(record_stream(spark, folder), outputs, AVAILABLE_NOW, outputs_wanted=wanted,
                                      partitions=slots(spark)))
    return outputs


_ITEM_WINDOW_COLUMNS = ["window_start", "window_end", "item_id", "avg_rating", "interaction_count", "trending_score"]
_USER_WINDOW_COLUMNS = ["window_start", "window_end", "user_id", "interactions_count", "avg_rating"]


def _closed_items(spark: SparkSession, outputs: WindowOutputs) -> DataFrame:
    lines = read_output_lines(spark, outputs.trending, "trending")
    return parse_item_window_lines(lines).select(*_ITEM_WINDOW_COLUMNS)


def _closed_users(spark: SparkSession, outputs: WindowOutputs) -> DataFrame:
    lines = read_output_lines(spark, outputs.user_activity, "user_activity")
    return parse_user_window_lines(lines).select(*_USER_WINDOW_COLUMNS)


def window_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole window job; return the closed item windows it wrote.

    The records are ingested first, so that they are decoded, and their copies
    merged, once for all of the job's outputs.
    """
    events = spark.readStream.schema(INTERACTION_SCHEMA).parquet(_ingest(spark, folder))
    outputs = WindowOutputs(run_dir(spark, "windows"))
    run_to_end(start_window_analytics(events, outputs, AVAILABLE_NOW, outputs_wanted=ALL_OUTPUTS, partitions=slots(spark),
                                      merge_copies=False, typed=True))
    return _closed_items(spark, outputs)


def closed_item_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Item windows written once the 10-second watermark passed their end."""
    return _closed_items(spark, _window_job(spark, folder, ("trending",)))


def closed_user_windows(spark: SparkSession, folder: str) -> DataFrame:
    """User windows written once the 10-second watermark passed their end."""
    return _closed_users(spark, _window_job(spark, folder, ("user_activity",)))


def closed_windows_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Item and user windows that close while the records are replayed one arrival minute per trigger.

    Late events miss the windows that the 10-second watermark has closed.
    """
    root = run_dir(spark, "replay")
    stage_minutes(spark.read.parquet(f"{folder}/{RECORDS_FILE}"), f"{root}/minutes")
    events = replay_minutes(spark, f"{root}/minutes")
    run_to_end([start_closed_windows(events, f"{root}/closed", f"{root}/_checkpoint", AVAILABLE_NOW, partitions=slots(spark))])
    return closed_windows(spark, f"{root}/closed")


def live_system_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Run the window, alert and recommendation jobs over one replay; return all dashboard panels built from their output."""
    root = run_dir(spark, "live")
    stage_minutes(spark.read.parquet(f"{folder}/{RECORDS_FILE}"), f"{root}/minutes")
    system = LiveSystem(f"{root}/system")
    queries, scorer = system.start(
        spark, f"{root}/minutes", user_factors(spark, folder), item_factors(spark, folder), AVAILABLE_NOW, slots(spark)
    )
    try:
        run_to_end(queries)
    finally:
        scorer.release()
    return system.panels(spark)


def late_event_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Events that a replay drops behind the 10-second watermark, with ten minutes of arrivals per trigger.

    Rows with a window tell how many of its events its written output lacks.
    Rows with a ``batch_id`` give the stream's own count for that trigger: rows
    already combined per window and item or user, so a lower number.
    """
    root = run_dir(spark, "late")
    stage_minutes(spark.read.parquet(f"{folder}/{RECORDS_FILE}"), f"{root}/minutes", "10 minutes")
    with progress_log(spark) as log:
        query = start_closed_windows(
            replay_minutes(spark, f"{root}/minutes"), f"{root}/closed", f"{root}/_checkpoint", AVAILABLE_NOW, partitions=slots(spark)
        )
        run_to_end([query])
        reported = log.triggers(spark, query).where("late_rows > 0").selectExpr("batch_id", "late_rows as dropped")
    return late_events(spark, f"{root}/minutes", f"{root}/closed").unionByName(reported, allowMissingColumns=True)


def recommendation_latency(spark: SparkSession, folder: str, target_seconds: float = 5.0) -> DataFrame:
    """Seconds from each micro-batch's start to its committed recommendations, with an hour of arrivals per batch."""
    root = run_dir(spark, "latency")
    stage_minutes(spark.read.parquet(f"{folder}/{RECORDS_FILE}"), f"{root}/hours", "1 hour")
    with progress_log(spark) as log:
        query, scorer = start_recommendations(
            replay_minutes(spark, f"{root}/hours"), user_factors(spark, folder), item_factors(spark, folder),
            RecommendationOutputs(f"{root}/served"), AVAILABLE_NOW, partitions=slots(spark), typed=True,
        )
        try:
            run_to_end([query])
        finally:
            scorer.release()
        batches = log.triggers(spark, query).where("input_rows > 0")
    return batches.select("batch_id", "started_at", "input_rows", "seconds", (batches.seconds <= target_seconds).alias("within_target"))


def _updates(spark: SparkSession, folder: str, query: str, which: str, schema: str) -> DataFrame:
    outputs = _window_job(spark, folder, (query,))
    return read_batches(spark, outputs.path(which), schema)


def item_window_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Item-window rows emitted in update mode, with the ``batch_id`` that emitted them."""
    return _updates(spark, folder, "item_updates", "item_updates", ITEM_UPDATES_SCHEMA)


def high_rated_window_updates(spark: SparkSession, folder: str) -> DataFrame:
    """High-rated item-window rows emitted in update mode; never retracted."""
    return _updates(spark, folder, "item_updates", "high_rated_updates", ITEM_UPDATES_SCHEMA)


def user_window_updates(spark: SparkSession, folder: str) -> DataFrame:
    """User-window rows emitted in update mode, with their ``batch_id``."""
    return _updates(spark, folder, "user_updates", "user_updates", USER_UPDATES_SCHEMA)


def alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert job; return the typed alerts it logged."""
    root = run_dir(spark, "alerts")
    q = start_alerts(record_stream(spark, folder), f"{root}/alert_log", f"{root}/alerts", f"{root}/_checkpoint", AVAILABLE_NOW,
                     partitions=slots(spark))
    run_to_end([q])
    return current_alerts(spark, f"{root}/alerts").select(*ALERT_COLUMNS)


def recommendation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the recommendation job; return the per-batch recommendations it wrote."""
    outputs = RecommendationOutputs(run_dir(spark, "recommendations"))
    q, scorer = start_recommendations(
        record_stream(spark, folder), user_factors(spark, folder), item_factors(spark, folder), outputs, AVAILABLE_NOW,
        partitions=slots(spark),
    )
    try:
        run_to_end([q])
    finally:
        scorer.release()
    return outputs.current(spark, "recommendations").select("bucket_start", "user_id", "rank", "item_id", "score")


def _totals(spark: SparkSession, folder: str, key: str) -> DataFrame:
    root = run_dir(spark, f"totals-{key}")
    run_to_end([totals_job.start_totals(record_stream(spark, folder), key, f"{root}/updates", f"{root}/_checkpoint", AVAILABLE_NOW,
                                         slots(spark))])
    schema = totals_job.USER_TOTALS if key == "user_id" else totals_job.ITEM_TOTALS
    return totals_job.latest_values(spark, f"{root}/updates", [key], schema)


def user_totals_whole_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-user count and average over the whole stream, final values."""
    return _totals(spark, folder, "user_id").select("user_id", "interactions_count", "avg_rating")


def item_totals_whole_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-item count, average and trending score over the whole stream, final values."""
    return _totals(spark, folder, "item_id").select("item_id", "interaction_count", "avg_rating", "trending_score")


def stream_manipulation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs rated more than once across the whole stream, with final counts."""
    root = run_dir(spark, "stream-repeats")
    run_to_end([totals_job.start_stream_repeats(record_stream(spark, folder), f"{root}/updates", f"{root}/_checkpoint",
                                                 AVAILABLE_NOW, slots(spark))])
    final = totals_job.latest_values(spark, f"{root}/updates", ["user_id", "item_id"], totals_job.REPEATS)
    return totals_job.stream_manipulation_alerts(final)


INGEST_INTERACTIONS_SQL = VALID_INTERACTIONS_SQL

CLOSED_ITEM_WINDOWS_SQL = "WITH " + WINDOWED_CTE + """
SELECT * FROM item_windows WHERE window_end <= (SELECT max(event_time) FROM valid) - INTERVAL 10 SECOND"""

CLOSED_USER_WINDOWS_SQL = "WITH " + WINDOWED_CTE + """
SELECT * FROM user_windows WHERE window_end <= (SELECT max(event_time) FROM valid) - INTERVAL 10 SECOND"""

WINDOW_ANALYTICS_SQL = CLOSED_ITEM_WINDOWS_SQL

USER_TOTALS_WHOLE_STREAM_SQL = "WITH " + VALID_INTERACTIONS_CTE + """
SELECT user_id, count(*) AS interactions_count, avg(CAST(rating AS DOUBLE)) AS avg_rating FROM valid GROUP BY user_id"""

ITEM_TOTALS_WHOLE_STREAM_SQL = "WITH " + VALID_INTERACTIONS_CTE + """
SELECT item_id, count(*) AS interaction_count, avg(CAST(rating AS DOUBLE)) AS avg_rating,
       count(*) * avg(CAST(rating AS DOUBLE)) AS trending_score FROM valid GROUP BY item_id"""

STREAM_MANIPULATION_ALERTS_SQL = "WITH " + VALID_INTERACTIONS_CTE + """
SELECT user_id, item_id, count(*) AS rating_count,
       'User ' || user_id || ' rated item ' || item_id || ' multiple times (' || count(*) || ' times)' AS message
FROM valid GROUP BY user_id, item_id HAVING count(*) > 1"""


def _alert_part(sql: str, alert_type: str, cols: str) -> str:
    body = sql.split("\nSELECT ", 1)[1]
    return f"SELECT '{alert_type}' AS alert_type, {cols} FROM (SELECT {body})"


ALERT_STREAM_SQL = "WITH " + BUCKETED_CTE + ", t AS (" + _alert_part(
    TRENDING_ITEM_ALERTS_SQL, "TRENDING_ITEM",
    "bucket_start, CAST(NULL AS INTEGER) AS user_id, item_id, event_count, avg_rating, message",
) + "), s AS (" + _alert_part(
    USER_SPIKE_ALERTS_SQL, "USER_SPIKE",
    "bucket_start, user_id, CAST(NULL AS INTEGER) AS item_id, event_count, CAST(NULL AS DOUBLE) AS avg_rating, message",
) + "), m AS (" + _alert_part(
    MANIPULATION_ALERTS_SQL, "RATING_MANIPULATION",
    "bucket_start, user_id, item_id, event_count, CAST(NULL AS DOUBLE) AS avg_rating, message",
) + """), a AS (SELECT * FROM t UNION ALL SELECT * FROM s UNION ALL SELECT * FROM m)
SELECT bucket_start, strftime(bucket_start + INTERVAL 10 SECOND, '%Y-%m-%d %H:%M:%S') AS alert_time, alert_type,
       user_id, item_id, event_count, avg_rating, message FROM a"""

RECOMMENDATION_STREAM_SQL = "WITH " + BUCKETED_CTE + FACTORS_CTE + """,
active AS (SELECT DISTINCT bucket_start, user_id FROM bucketed),
top5 AS (""" + TOP5_TEMPLATE.format(users="uf") + """)
SELECT a.bucket_start, a.user_id, t.rank, t.item_id, t.score FROM active a JOIN top5 t USING (user_id)"""

# An event misses the windows that were closed before its trigger: those that end at or
# before the previous trigger's watermark.
_REPLAYED_CTE = VALID_INTERACTIONS_CTE + """,
triggers AS (
  SELECT minute, max(latest) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 10 SECOND AS closed
  FROM (SELECT date_trunc('minute', r.arrival) AS minute, max(v.event_time) AS latest
        FROM rec r LEFT JOIN valid v USING (partition, "offset") GROUP BY ALL)
),
counted AS (
  SELECT v.user_id, v.item_id, CAST(v.rating AS DOUBLE) AS rating, closed,
         make_timestamp((epoch_us(v.event_time) // 10000000 - unnest([0, 1, 2])) * 10000000) AS window_start,
         window_start + INTERVAL 30 SECOND AS window_end
  FROM valid v JOIN triggers t ON t.minute = date_trunc('minute', v.arrival)
),
kept AS (
  SELECT * FROM counted WHERE (closed IS NULL OR window_end > closed)
    AND window_end <= (SELECT max(event_time) FROM valid) - INTERVAL 10 SECOND
),
replayed AS (
  SELECT window_start, window_end, item_id, CAST(NULL AS INTEGER) AS user_id, avg(rating) AS avg_rating,
         count(*) AS interaction_count, CAST(NULL AS BIGINT) AS interactions_count, sum(rating) AS trending_score
  FROM kept GROUP BY window_start, window_end, item_id
  UNION ALL
  SELECT window_start, window_end, NULL, user_id, avg(rating), NULL, count(*), NULL
  FROM kept GROUP BY window_start, window_end, user_id
)"""

CLOSED_WINDOWS_REPLAY_SQL = "WITH " + _REPLAYED_CTE + """
SELECT window_start, window_end, item_id, user_id, avg_rating, interaction_count, interactions_count, trending_score FROM replayed"""

# What a replay with one trigger per arrival minute drops from each closed window.
LATE_EVENTS_SQL = "WITH " + _REPLAYED_CTE + """
SELECT window_start, window_end, count(*) AS dropped FROM counted
WHERE window_end <= closed AND window_end <= (SELECT max(event_time) FROM valid) - INTERVAL 10 SECOND
GROUP BY window_start, window_end"""

LIVE_SYSTEM_REPLAY_SQL = "WITH " + _REPLAYED_CTE + f""",
trending AS (
  SELECT *, row_number() OVER (ORDER BY trending_score DESC, item_id, window_start) AS rank FROM replayed WHERE item_id IS NOT NULL
),
activity AS (
  SELECT *, row_number() OVER (ORDER BY interactions_count DESC, user_id, window_start) AS rank FROM replayed WHERE user_id IS NOT NULL
),
feed AS (
  SELECT message, row_number() OVER (ORDER BY bucket_start DESC,
           list_position(['TRENDING_ITEM', 'USER_SPIKE', 'RATING_MANIPULATION'], alert_type) DESC, user_id DESC, item_id DESC) AS rank
  FROM ({ALERT_STREAM_SQL})
),
panels AS (
  SELECT 'trending' AS panel, rank, window_start, item_id, NULL AS user_id, trending_score AS value, avg_rating, NULL AS message
  FROM trending WHERE rank <= 10
  UNION ALL
  SELECT 'activity', rank, window_start, NULL, user_id, interactions_count, avg_rating, NULL FROM activity WHERE rank <= 10
  UNION ALL
  SELECT 'popular', rank, NULL, item_id, NULL, {round2("trending_score")}, {round2("avg_rating")}, NULL FROM trending WHERE rank <= 5
  UNION ALL
  SELECT 'metrics', unnest([1, 2, 3, 4]), NULL, NULL, NULL,
         unnest([coalesce(sum(interaction_count), 0)::DOUBLE, count(DISTINCT item_id)::DOUBLE, count(DISTINCT user_id)::DOUBLE,
                 coalesce({round2("avg(avg_rating) FILTER (item_id IS NOT NULL)")}, 0)::DOUBLE]), NULL, NULL
  FROM replayed
  UNION ALL
  SELECT 'alerts', rank, NULL, NULL, NULL, NULL, NULL, message FROM feed WHERE rank <= 20
)
SELECT panel, CAST(rank AS INTEGER) AS rank, window_start, CAST(item_id AS INTEGER) AS item_id, CAST(user_id AS INTEGER) AS user_id,
       CAST(value AS DOUBLE) AS value, avg_rating, message FROM panels"""
