"""Window analytics: sliding item and user windows with a trending score,
emitted as updates each trigger and written once per closed window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingflow.operators.buckets import with_trending_score
from ratingflow.operators.interactions import valid_events
from ratingflow.operators.windows import WATERMARK_DELAY, WINDOW_SIZE, WINDOW_SLIDE, high_rated_windows
from ratingflow.streaming.common import nonempty_batches, stream_settings, with_trigger, write_batch


UPDATES = ("item_updates", "user_updates")
CLOSED = ("trending", "user_activity")
ALL_OUTPUTS = UPDATES + CLOSED
ITEM_UPDATES_SCHEMA = (
    "window_start timestamp, window_end timestamp, item_id int, avg_rating double, interaction_count bigint, "
    "trending_score double"
)
USER_UPDATES_SCHEMA = (
    "window_start timestamp, window_end timestamp, user_id int, interactions_count bigint, avg_rating double"
)


@dataclass(frozen=True)
class WindowOutputs:
    """Folders of the window job, all under one root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def trending(self) -> str:
        return self.path("trending")

    @property
    def user_activity(self) -> str:
        return self.path("user_activity")

    @property
    def item_updates(self) -> str:
        return self.path("item_updates")

    @property
    def high_rated_updates(self) -> str:
        return self.path("high_rated_updates")

    @property
    def user_updates(self) -> str:
        return self.path("user_updates")

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")


def windowed_events(records: DataFrame, delay: str = WATERMARK_DELAY, size: str = WINDOW_SIZE,
                    slide: str = WINDOW_SLIDE, clock: str = "payload", merge_copies: bool = True) -> DataFrame:
    """Valid events of raw topic records, one row per event and sliding window,
    with the watermark set (see ``windowed_typed_events``)."""
    return windowed_typed_events(valid_events(records, clock), delay, size, slide, merge_copies)


def windowed_typed_events(events: DataFrame, delay: str = WATERMARK_DELAY, size: str = WINDOW_SIZE,
                          slide: str = WINDOW_SLIDE, merge_copies: bool = True) -> DataFrame:
    """Typed events (``partition, offset, user_id, item_id, rating, event_time``), one
    row per event and sliding window, with the watermark set.

    The ``window`` column carries the event-time watermark, so dropping
    stored copies of a record per window judges lateness per window, as the
    aggregation does: a late event can miss one window and count in another.
    ``merge_copies=False`` skips that step for sources that deliver each
    record once (Kafka, or an ingested table that already merged copies).
    """
    watermarked = events.withWatermark("event_time", delay)
    per_window = watermarked.select(
        "partition", "offset", "user_id", "item_id", "rating",
        F.window("event_time", size, slide).alias("window"),
    )
    return per_window.dropDuplicates(["partition", "offset", "window"]) if merge_copies else per_window


def item_window_stream(windowed: DataFrame) -> DataFrame:
    """Per window and item: ``avg_rating``, ``interaction_count``, ``trending_score``."""
    agg = windowed.drop("user_id").groupBy("window", "item_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("interaction_count")
    )
    return with_trending_score(agg)


def user_window_stream(windowed: DataFrame) -> DataFrame:
    """Per window and user: ``interactions_count`` and ``avg_rating``."""
    return windowed.drop("item_id").groupBy("window", "user_id").agg(
        F.count(F.lit(1)).alias("interactions_count"), F.avg("rating").alias("avg_rating")
    )


def _flat(df: DataFrame) -> DataFrame:
    rest = [c for c in df.columns if c != "window"]
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest)


def start_window_analytics(records: DataFrame, outputs: WindowOutputs, trigger: dict | None = None,
                           threshold: float = 4.5, delay: str = WATERMARK_DELAY,
                           outputs_wanted: tuple[str, ...] = ALL_OUTPUTS,
                           partitions: int | None = None, merge_copies: bool = True,
                           typed: bool = False) -> list[StreamingQuery]:
    """Start the window job's queries, one for each of ``outputs_wanted``, and return them.

    ``item_updates``: item windows and the high-rated ones (one ``foreachBatch``
    serves both, so item windows are aggregated once for the two), and
    ``user_updates``: user windows, in update mode, each trigger's changed rows written to
    ``batch_id=N`` folders. High-rated rows are never retracted: a window
    emitted above the threshold that later falls emits nothing more.
    ``trending`` and ``user_activity``: item and user windows appended as JSON lines once the
    watermark passes their end, each with its own checkpoint.
    ``partitions`` sets the state partition count of newly started queries.
    With ``typed=True``, ``records`` is already a stream of typed events (for
    example the ingested interactions table read as a stream), so the job
    skips decoding.
    """
    if typed:
        windowed = windowed_typed_events(records, delay, merge_copies=merge_copies)
    else:
        windowed = windowed_events(records, delay, merge_copies=merge_copies)
    items = item_window_stream(windowed)
    users = user_window_stream(windowed)
    started = []

    def item_batch(batch: DataFrame, batch_id: int) -> None:
        flat = _flat(batch)
        write_batch(flat, outputs.item_updates, batch_id)
        write_batch(high_rated_windows(flat, threshold), outputs.high_rated_updates, batch_id)

    def user_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(_flat(batch), outputs.user_updates, batch_id)

    for name, frame, fn in (("item_updates", items, item_batch), ("user_updates", users, user_batch)):
        if name in outputs_wanted:
            w = frame.writeStream.outputMode("update").foreachBatch(nonempty_batches(fn)).option(
                "checkpointLocation", outputs.checkpoint(name)
            )
            with stream_settings(records.sparkSession, partitions):
                started.append(with_trigger(w, trigger).start())
    for name, frame, path in (("trending", items, outputs.trending), ("user_activity", users, outputs.user_activity)):
        if name in outputs_wanted:
            w = (
                frame.writeStream.outputMode("append")
                .format("json")
                .option("path", path)
                .option("checkpointLocation", outputs.checkpoint(name))
            )
            with stream_settings(records.sparkSession, partitions):
                started.append(with_trigger(w, trigger).start())
    return started
