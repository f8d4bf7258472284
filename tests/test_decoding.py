"""Payload decoding and event validation on hand-written records.

All payloads here are made up for the tests, including the damaged ones.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ratingflow.operators.interactions import decode_interactions, encode_interactions, valid_interactions

GOOD = b'{"user_id": 1, "item_id": 2, "rating": 4.5, "timestamp": "2024-01-01 00:00:00"}'

# (payload, expected (user_id, item_id, rating, payload_time)); rating "nan" means NaN.
CASES = [
    (GOOD, (1, 2, 4.5, "2024-01-01 00:00:00")),
    (b'{"user_id": 1, "item_id": 2, "rating": 4.5, "timestamp": "2024-01-01 00:00:00", "client": "web"}', (1, 2, 4.5, "2024-01-01 00:00:00")),
    (b'{"timestamp": "t", "rating": 4, "item_id": 2, "user_id": 1}', (1, 2, 4.0, "t")),
    (b'{"user_id": 1, "item_id": 2, "rating": 99, "timestamp": "t"}', (1, 2, 99.0, "t")),
    (b'{"user_id": 1, "item_id": 2, "rating": Infinity, "timestamp": "t"}', (1, 2, math.inf, "t")),
    (b'{"user_id": 1, "item_id": 2, "rating": -Infinity, "timestamp": "t"}', (1, 2, -math.inf, "t")),
    (b'{"user_id": 1, "item_id": 2, "rating": NaN, "timestamp": "t"}', (1, 2, "nan", "t")),
    (b'{"user_id": 1, "item_id": 2, "rating": "NaN", "timestamp": "t"}', (1, 2, "nan", "t")),
    (b'{"user_id": 1, "item_id": 2, "rating": "Infinity", "timestamp": "t"}', (1, 2, None, "t")),
    (b'{"user_id": 1, "item_id": 2, "rating": "4.5", "timestamp": "t"}', (1, 2, None, "t")),
    (b'{"user_id": 1, "item_id": 2, "rating": 4.5, "timestamp": 17}', (1, 2, 4.5, "17")),
    (b'{"user_id": 1, "item_id": 2, "rating": 4.5, "timestamp": null}', (1, 2, 4.5, None)),
    (b'{"user_id": 1, "item_id": 2, "rating": 4.5}', (1, 2, 4.5, None)),
    (b'{"user_id": "1", "item_id": 2, "rating": 4.5, "timestamp": "t"}', (None, 2, 4.5, "t")),
    (b'{"user_id": 1.5, "item_id": 2, "rating": 4.5, "timestamp": "t"}', (None, 2, 4.5, "t")),
    (b'{"user_id": 2147483648, "item_id": 2, "rating": 4.5, "timestamp": "t"}', (None, 2, 4.5, "t")),
    (b'{"user_id": -3, "item_id": 2147483647, "rating": 4.5, "timestamp": "t"}', (-3, 2147483647, 4.5, "t")),
    (b'{"USER_ID": 1, "ITEM_ID": 2, "RATING": 4.5, "TIMESTAMP": "t"}', (None, None, None, None)),
    (b'[' + GOOD + b']', (None, None, None, None)),
    (GOOD[:30], (None, None, None, None)),
    (b"", (None, None, None, None)),
    (None, (None, None, None, None)),
    (b"\xef\xbb\xbf" + GOOD, (None, None, None, None)),
    (b"  " + GOOD + b"\n", (1, 2, 4.5, "2024-01-01 00:00:00")),
    (GOOD[:-1] + b', "note": "caf\xe9"}', (None, None, None, None)),
    (GOOD + b" trailing", (None, None, None, None)),
    (b'"just text"', (None, None, None, None)),
]


def _records(spark, payloads, stamps=None):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(None, p, "user-interactions", 0, i, (stamps or {}).get(i, base)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_decoding_rules(spark):
    out = decode_interactions(_records(spark, [c for c, _ in CASES])).orderBy("offset").collect()
    assert len(out) == len(CASES)
    for row, (payload, want) in zip(out, CASES):
        got = tuple(_norm(v) for v in (row.user_id, row.item_id, row.rating, row.payload_time))
        assert got == want, payload


def test_stored_copies_count_once_but_payload_repeats_stay(spark):
    recs = _records(spark, [GOOD, GOOD]).unionByName(_records(spark, [GOOD]))
    assert decode_interactions(recs).count() == 2
    assert valid_interactions(recs).count() == 2


@pytest.mark.parametrize(
    "stamp,ok",
    [
        ("2024-01-01 00:00:00", True),
        ("2024-02-29 23:59:59", True),
        ("2024-02-30 00:00:00", False),
        ("2024-01-01 24:00:00", False),
        ("2024-01-01T00:00:00Z", False),
        ("2024-1-01 00:00:00", False),
        (" 2024-01-01 00:00:00", False),
        ("soon", False),
        ("17", False),
        ("", False),
    ],
)
def test_event_time_must_parse_exactly(spark, stamp, ok):
    payload = ('{"user_id": 1, "item_id": 2, "rating": 4.5, "timestamp": "%s"}' % stamp).encode()
    rows = valid_interactions(_records(spark, [payload])).collect()
    assert (len(rows) == 1) == ok
    if ok:
        assert rows[0].event_time.strftime("%Y-%m-%d %H:%M:%S") == stamp


def test_valid_rows_keep_out_of_range_ratings_and_drop_nan(spark):
    payloads = [
        b'{"user_id": 1, "item_id": 2, "rating": 99, "timestamp": "2024-01-01 00:00:00"}',
        b'{"user_id": 1, "item_id": 2, "rating": -1.0, "timestamp": "2024-01-01 00:00:00"}',
        b'{"user_id": 1, "item_id": 2, "rating": NaN, "timestamp": "2024-01-01 00:00:00"}',
        b'{"user_id": 1, "item_id": 2, "rating": null, "timestamp": "2024-01-01 00:00:00"}',
    ]
    got = sorted(r.rating for r in valid_interactions(_records(spark, payloads)).collect())
    assert got == [-1.0, 99.0]


def test_republished_records_decode_back(spark):
    payloads = [
        b'{"user_id": 7, "item_id": 9, "rating": Infinity, "timestamp": "2024-03-04 18:00:01"}',
        b'{"timestamp": "2024-03-04 18:00:02", "rating": 0.1, "item_id": 9, "user_id": 8, "client": "tv"}',
        b'  {"user_id": 9, "item_id": 1, "rating": 4, "timestamp": "2024-03-04 18:00:03"}\n',
    ]
    events = valid_interactions(_records(spark, payloads))
    encoded = encode_interactions(events)
    assert {bytes(r.key).decode() for r in encoded.collect()} == {"7", "8", "9"}
    replay = encoded.selectExpr("source_partition AS partition", "source_offset AS offset", "value",
                                "CAST(NULL AS binary) AS key", "current_timestamp() AS timestamp")
    back = {r.offset: r for r in decode_interactions(replay).collect()}
    for e in events.collect():
        b = back[e.offset]
        assert (b.user_id, b.item_id, b.rating) == (e.user_id, e.item_id, e.rating)
        assert b.payload_time == e.event_time.strftime("%Y-%m-%d %H:%M:%S")
