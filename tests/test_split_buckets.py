"""Event-time buckets that several batches add to, and inputs without any valid record."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratingflow.operators.reports import parse_alert_lines
from ratingflow.plans import reports, streams

# Item 7 looks trending until its second rating; user 3 rates item 7 twice and
# has eleven events, but neither within one batch.
BATCHES = [
    [(1, 7, 5.0, 3), *((2, 20 + n, 3.0, 3) for n in range(5)), (12, 9, 5.0, 4)],
    [(3, 7, 1.0, 3), *((4, 30 + n, 3.0, 3) for n in range(4))],
    [(25, 8, 2.0, 5)],
    [(13, 9, 1.0, 5)],
]


def _rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


@pytest.fixture(scope="module")
def unreadable():
    """A folder whose only topic record is no rating event."""
    folder = tempfile.mkdtemp(prefix="run-unreadable-")
    stamp = pa.array([dt.datetime(2024, 1, 1)], pa.timestamp("us", "UTC"))
    record = {"key": pa.array([None], pa.binary()), "value": pa.array([b"no event"]), "topic": ["user-interactions"]}
    place = {"partition": pa.array([0], pa.int32()), "offset": [0], "timestamp": stamp}
    pq.write_table(pa.table({**record, **place}), f"{folder}/interaction_records.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [
        streams.ingest_interactions,
        streams.window_analytics,
        streams.item_window_updates,
        streams.high_rated_window_updates,
        streams.user_window_updates,
        streams.alert_stream,
        streams.user_totals_whole_stream,
        streams.item_totals_whole_stream,
        streams.stream_manipulation_alerts,
    ],
)
def test_no_valid_record_gives_no_rows(spark, unreadable, query):
    assert query(spark, unreadable).collect() == []


def test_written_panels_equal_the_panels(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-panels-")
    panels = reports.dashboard_panels(spark, small_dir)
    reports.write_panels(panels, root)
    assert set(panels) == {"overview", "trending", "activity", "popular", "alerts"}
    for name, panel in panels.items():
        assert spark.read.parquet(f"{root}/{name}").collect() == panel.collect()
    assert spark.read.parquet(f"{root}/alerts").collect() == reports.latest_alerts(spark, small_dir).collect()
