"""Whole-stream running aggregates: per-user and per-item totals and
repeat ratings across the whole stream, in update mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingflow.functions.messages import manipulation_message
from ratingflow.operators.buckets import with_trending_score
from ratingflow.streaming.common import nonempty_batches, read_batches, stream_settings, valid_event_stream, with_trigger, write_batch


USER_TOTALS = "user_id int, interactions_count bigint, avg_rating double"
ITEM_TOTALS = "item_id int, interaction_count bigint, avg_rating double, trending_score double"
REPEATS = "user_id int, item_id int, rating_count bigint"


def running_totals(events: DataFrame, key: str) -> DataFrame:
    """Running event count and average rating per ``key`` (``user_id`` or ``item_id``)."""
    count_name = "interactions_count" if key == "user_id" else "interaction_count"
    agg = events.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), F.avg("rating").alias("avg_rating"))
    return with_trending_score(agg) if key == "item_id" else agg


def running_repeats(events: DataFrame) -> DataFrame:
    """Running count per user-item pair that was rated more than once over the whole stream.

    Counts only rise, so a pair that is left out has never been reported.
    """
    return events.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("rating_count")).where("rating_count > 1")


def start_updates(frame: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Write each trigger's changed aggregate rows to ``folder/batch_id=N`` (update mode)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folder, batch_id)

    w = frame.writeStream.outputMode("update").foreachBatch(nonempty_batches(handle)).option("checkpointLocation", checkpoint)
    with stream_settings(frame.sparkSession, partitions):
        return with_trigger(w, trigger).start()


def start_totals(records: DataFrame, key: str, folder: str, checkpoint: str, trigger: dict | None = None,
                 partitions: int | None = None, merge_copies: bool = True) -> StreamingQuery:
    """Start the running totals per ``key``. The state keeps one row per key."""
    events = valid_event_stream(records, merge_copies=merge_copies)
    return start_updates(running_totals(events, key), folder, checkpoint, trigger, partitions)


def start_stream_repeats(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                         partitions: int | None = None, merge_copies: bool = True) -> StreamingQuery:
    """Start whole-stream repeat detection; the state keeps one row per rated pair."""
    events = valid_event_stream(records, merge_copies=merge_copies)
    return start_updates(running_repeats(events), folder, checkpoint, trigger, partitions)


def latest_values(spark: SparkSession, folder: str, keys: list[str], schema: str) -> DataFrame:
    """The last emitted row per key from an update-mode output folder; none if nothing was emitted.

    A hash aggregate keeps, per key, the row of the highest ``batch_id``.
    """
    updates = read_batches(spark, folder, schema)
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    best = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_v"))
    return best.select(*keys, "_v.*")


def stream_manipulation_alerts(final_repeats: DataFrame) -> DataFrame:
    """Alerts for pairs rated more than once over the whole stream."""
    return final_repeats.select(
        "user_id", "item_id", "rating_count",
        manipulation_message("user_id", "item_id", "rating_count").alias("message"),
    )
