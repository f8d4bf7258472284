"""Column-level helpers: time formats, exact rounding, seeded hashing, payload
decoding and alert messages. All are built from Spark SQL expressions, so they
run inside whole-stage code generation with no Python UDF."""

from ratingflow.functions.hashing import unit_hash
from ratingflow.functions.payload import decode_payload_columns
from ratingflow.functions.times import format_time, parse_event_time

__all__ = [
    "decode_payload_columns",
    "format_time",
    "parse_event_time",
    "unit_hash",
]
