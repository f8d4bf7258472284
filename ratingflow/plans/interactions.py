"""Queries over the interaction topic's stored records: decoding, validation,
stamping and re-encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import interactions as ops
from ratingflow.plans.sql_parts import DECODED_RECORDS_CTE, VALID_INTERACTIONS_CTE
from ratingflow.schemas import INTERACTION_COLUMNS
from ratingflow.session import run_dir
from ratingflow.sources.records import publish_records
from ratingflow.sources.tables import read_table

RECORDS = "interaction_records"


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORDS, heavy_rows=True)


def valid(spark: SparkSession, folder: str) -> DataFrame:
    """The valid interactions of the folder's records (shared by many queries)."""
    return ops.valid_interactions(records(spark, folder))


def decode_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record with its typed payload fields; malformed fields are null."""
    return ops.decode_interactions(records(spark, folder))


DECODE_INTERACTIONS_SQL = "WITH " + DECODED_RECORDS_CTE + """
SELECT partition, "offset", user_id, item_id, rating, payload_time FROM decoded"""


def valid_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Complete, typed events with their payload event time and arrival time."""
    return valid(spark, folder)


VALID_INTERACTIONS_SQL = "WITH " + VALID_INTERACTIONS_CTE + """
SELECT partition, "offset", user_id, item_id, rating, payload_time, event_time, arrival FROM valid"""


def interactions_processing_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Complete events stamped with the processing clock rather than their payload time.

    The clock is one value per query, so stored copies stay identical rows
    and a whole-row ``distinct`` (a hash aggregate) merges them.
    """
    stamped = ops.with_event_time(ops.decoded_complete(records(spark, folder)), clock="processing")
    return stamped.select(*INTERACTION_COLUMNS).distinct()


def valid_interactions_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events whose rating lies in the half-star range 0.5 to 5.0."""
    return ops.in_rating_range(valid(spark, folder))


VALID_INTERACTIONS_IN_RANGE_SQL = VALID_INTERACTIONS_SQL + " WHERE rating BETWEEN 0.5 AND 5.0"


def republish_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events re-encoded as canonical JSON records keyed by user, published to a
    fresh folder (a clean replay source) and read back."""
    target = run_dir(spark, "republish") + "/records"
    publish_records(ops.encode_interactions(valid(spark, folder)), path=target, sink_format="parquet")
    return spark.read.parquet(target)
