"""Decoding, validation, stamping and re-encoding of rating events read from
the message topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.payload import PAYLOAD_FIELDS, decode_payload_columns
from ratingflow.functions.times import format_time, parse_event_time
from ratingflow.schemas import INTERACTION_COLUMNS


def _decoded(records: DataFrame) -> DataFrame:
    """Records as ``partition, offset, <payload fields>, arrival``; the scan reads
    only the value, partition, offset and timestamp columns."""
    typed = records.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        "value",
        F.col("timestamp").cast("timestamp").alias("arrival"),
    )
    decoded = decode_payload_columns(typed, "value", keep=["partition", "offset", "arrival"])
    return decoded.select("partition", "offset", *PAYLOAD_FIELDS, "arrival")


def one_per_record(df: DataFrame) -> DataFrame:
    """Keep one row per topic record, identified by (partition, offset).

    A stored copy of a record is identical to it, so any copy will do. Run
    after decoding and filtering, so that only narrow rows are shuffled.
    """
    return df.dropDuplicates(["partition", "offset"])


def decode_interactions(records: DataFrame) -> DataFrame:
    """Every distinct record with its four payload fields; malformed fields are null.

    Returns ``partition, offset, user_id, item_id, rating, payload_time``.
    A stored copy of a record is byte-identical to it, so its decoded row is
    too: whole-row ``distinct`` merges copies with a hash aggregate, where
    keeping the first row per key would need a sort-based aggregate to carry
    the free-form ``payload_time`` text.
    """
    return _decoded(records).drop("arrival").distinct()


def _complete() -> Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("rating").isNotNull()
        & ~F.isnan("rating")
        & F.col("payload_time").isNotNull()
    )


def decoded_complete(records: DataFrame) -> DataFrame:
    """Decoded records whose four fields are present and whose rating is a number.

    Works on streams as well; copies of one record are not yet merged.
    """
    return _decoded(records).where(_complete())


def with_event_time(df: DataFrame, clock: str = "payload") -> DataFrame:
    """Add ``event_time``: the payload's time (rows that do not parse are dropped),
    or with ``clock="processing"`` the batch's processing time."""
    if clock == "processing":
        return df.withColumn("event_time", F.current_timestamp())
    if clock != "payload":
        raise ValueError(f"unknown clock {clock!r}")
    return df.withColumn("event_time", parse_event_time(F.col("payload_time"))).where(F.col("event_time").isNotNull())


def valid_events(records: DataFrame, clock: str = "payload") -> DataFrame:
    """Complete, typed events with their event time, one row per stored copy.

    Stream-safe (no aggregation); streams merge copies with
    ``ratingflow.streaming.common.distinct_records``, tables with
    ``valid_interactions``.
    """
    return with_event_time(decoded_complete(records), clock).select(*INTERACTION_COLUMNS)


def valid_interactions(records: DataFrame, clock: str = "payload") -> DataFrame:
    """Complete events with their event time, one row per distinct record.

    Ratings are not range-checked and late rows are kept; payload repeats at
    other offsets stay as separate rows.

    With the payload clock, a valid payload time is exactly the event time
    written ``yyyy-MM-dd HH:mm:ss``, so copies are merged on fixed-width
    columns only (a hash aggregate with map-side combining, no sort) and the
    text is written back afterwards.
    """
    events = valid_events(records, clock)
    if clock != "payload":
        return one_per_record(events)
    merged = one_per_record(events.drop("payload_time"))
    return merged.withColumn("payload_time", format_time(F.col("event_time"))).select(*INTERACTION_COLUMNS)


def in_rating_range(df: DataFrame, low: float = 0.5, high: float = 5.0) -> DataFrame:
    """Keep rows with ``low <= rating <= high`` (both ends inclusive, no rounding)."""
    return df.where(F.col("rating").between(low, high))


def encode_interactions(events: DataFrame) -> DataFrame:
    """Canonical topic records for events: key is the user id as UTF-8 digits,
    value is UTF-8 JSON ``{user_id, item_id, rating, timestamp}`` with the
    event time written ``yyyy-MM-dd HH:mm:ss``.

    Returns ``source_partition, source_offset, key, value``.
    """
    # Built as text so that an infinite rating stays a bare JSON token
    # (Infinity, -Infinity) rather than a quoted string.
    payload = F.concat(
        F.lit('{"user_id":'), F.col("user_id").cast("string"),
        F.lit(',"item_id":'), F.col("item_id").cast("string"),
        F.lit(',"rating":'), F.col("rating").cast("float").cast("string"),
        F.lit(',"timestamp":"'), format_time(F.col("event_time")), F.lit('"}'),
    )
    return events.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.encode(F.col("user_id").cast("string"), "UTF-8").alias("key"),
        F.encode(payload, "UTF-8").alias("value"),
    )
