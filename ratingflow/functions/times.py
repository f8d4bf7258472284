"""Event-time parsing and formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payload's event time: a zone-less wall-clock time in UTC, always with
# two-digit fields and nothing before or after, not even a line end.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def parse_event_time(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp; null when it does not parse.

    Impossible dates and times (February 30th, hour 24) give null as well.
    """
    fields = [F.substring(text, start, length).cast("int") for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    seconds = F.substring(text, 18, 2).cast("decimal(8,6)")
    stamp = F.try_make_timestamp(*fields, seconds, F.lit("UTC"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), stamp)


def format_time(ts: Column) -> Column:
    """Render a timestamp as UTC ``yyyy-MM-dd HH:mm:ss`` text, to the second."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
