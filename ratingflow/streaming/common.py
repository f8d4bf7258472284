"""Pieces shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratingflow.operators.buckets import BUCKET, with_bucket
from ratingflow.operators.interactions import valid_events
from ratingflow.sources.outputs import path_exists

_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting rows needs a read before every write; the count is only a metric.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def distinct_records(events: DataFrame) -> DataFrame:
    """Drop stored copies of one topic record (same partition and offset) from a stream.

    A copy may arrive in any later batch, however late, so the state keeps the
    partition and offset of every record and no watermark discards rows.
    """
    return events.dropDuplicates(["partition", "offset"])


def valid_event_stream(records: DataFrame, clock: str = "payload", merge_copies: bool = True) -> DataFrame:
    """Decoded, complete, time-stamped events of a record stream.

    ``merge_copies`` drops stored copies of a record, which only a replay of
    stored records can hold; a Kafka source delivers each offset once per
    query, so live jobs can skip the copy-detection state.
    """
    events = valid_events(records, clock)
    return distinct_records(events) if merge_copies else events


@contextmanager
def stream_settings(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Settings for streaming queries started inside the block; the session's own
    values are restored afterwards (a query copies them when it starts).

    State goes to RocksDB (off-heap, spilling to local disk, checkpointed with
    the query) unless the session names a state store provider: the default
    one holds every key on the executor heap, which window, copy-detection
    and whole-stream state outgrow at volume. ``partitions`` sets the shuffle
    and state partition count, which a query fixes in its checkpoint when it
    first starts and which adaptive execution does not coalesce for streams;
    it should match the cluster's task slots rather than the SQL default.
    """
    wanted: dict[str, str] = {}
    provider = spark.conf.get(_PROVIDER_KEY, None)
    if provider is None or provider.endswith("HDFSBackedStateStoreProvider"):
        wanted[_PROVIDER_KEY] = _ROCKSDB
        wanted.update(_ROCKSDB_SETTINGS)
    if partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. ``{"processingTime": "10 seconds"}``
    or ``{"availableNow": True}``; ``None`` keeps Spark's default."""
    return writer.trigger(**trigger) if trigger else writer


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``folder/batch_id=N``, replacing a retried batch."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all ``batch_id=N`` folders with their ``batch_id``; a job that had no input wrote none."""
    schema = f"{schema}, batch_id int"
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


@dataclass(frozen=True)
class BucketStore:
    """The events that a job has seen, so that event-time buckets can be judged whole.

    Triggers cut the stream anywhere, and late events reach buckets that were
    judged before. Each batch therefore judges every bucket that it adds to
    anew, from all of the bucket's events. Output of an earlier batch for such
    a bucket is superseded, and ``current`` leaves it out.
    """

    root: str

    def add(self, batch: DataFrame, batch_id: int, every: str) -> DataFrame:
        """Store a batch; return all events so far of the buckets that it adds to."""
        spark = batch.sparkSession
        events = with_bucket(batch, every).withColumn("day", F.to_date(BUCKET))
        span = events.groupBy("day").agg(F.min(BUCKET).alias("low"), F.max(BUCKET).alias("high")).collect()
        events.write.mode("overwrite").partitionBy("day").parquet(batch_folder(f"{self.root}/events", batch_id))
        touched = events.select(BUCKET).distinct()
        write_batch(touched, f"{self.root}/buckets", batch_id)
        low, high = min(row.low for row in span), max(row.high for row in span)
        known = spark.read.parquet(f"{self.root}/events").where(
            F.col("day").isin([row.day for row in span]) & F.col(BUCKET).between(low, high) & (F.col("batch_id") <= batch_id)
        )
        return known.join(touched, BUCKET, "left_semi").select(*batch.columns)

    def buckets(self, spark: SparkSession) -> DataFrame:
        """``bucket_start, batch_id``: each bucket with every batch that judged it."""
        return read_batches(spark, f"{self.root}/buckets", f"{BUCKET} timestamp")

    def current(self, output: DataFrame) -> DataFrame:
        """The rows of a per-batch output that no later batch supersedes."""
        last = self.buckets(output.sparkSession).groupBy(BUCKET).agg(F.max("batch_id").alias("batch_id"))
        return output.join(last, [BUCKET, "batch_id"], "left_semi")


def nonempty_batches(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch handler: skip empty batches and persist the batch while it runs."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                fn(batch, batch_id)
        finally:
            batch.unpersist()

    return handle


def run_to_end(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish; re-raise failures."""
    for q in queries:
        q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def process_batches(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                    trigger: dict | None = None, query_name: str | None = None,
                    partitions: int | None = None) -> StreamingQuery:
    """Apply batch logic to every non-empty micro-batch of ``stream``.

    ``fn(batch, batch_id)`` sees a static, persisted DataFrame. Output it
    writes should be keyed by ``batch_id`` (see ``write_batch``), since a
    batch is retried after a failure.
    """
    writer = stream.writeStream.foreachBatch(nonempty_batches(fn)).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    with stream_settings(stream.sparkSession, partitions):
        return with_trigger(writer, trigger).start()


def write_updates(frame: DataFrame, checkpoint: str, sink: str = "console", trigger: dict | None = None,
                  query_name: str | None = None, partitions: int | None = None, **options: str) -> StreamingQuery:
    """Emit the aggregate rows that changed in each trigger to ``sink`` (update mode).

    The console sink prints rows untruncated; ``memory`` keeps them in a table
    named ``query_name``.
    """
    writer = frame.writeStream.outputMode("update").format(sink).option("checkpointLocation", checkpoint)
    if sink == "console":
        writer = writer.option("truncate", "false")
    for key, value in options.items():
        writer = writer.option(key, value)
    if query_name:
        writer = writer.queryName(query_name)
    with stream_settings(frame.sparkSession, partitions):
        return with_trigger(writer, trigger).start()
