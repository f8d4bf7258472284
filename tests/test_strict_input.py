"""Input that is nearly right: payloads, times and numbers are read exactly or not at all."""

from __future__ import annotations

import pytest

from ratingflow.functions.payload import decode_payload_columns
from ratingflow.functions.times import parse_event_time
from ratingflow.operators.ratings import normalize_ratings
from ratingflow.operators.reports import parse_alert_lines, parse_user_window_lines

GOOD = '{"user_id": 1, "item_id": 2, "rating": 3.5, "timestamp": "2024-03-04 18:00:00"}'


# Payloads invented for this test, most of them deliberately broken.
@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        (GOOD, (1, 2, 3.5, "2024-03-04 18:00:00")),
        (GOOD.replace('"', "'"), (None,) * 4),
        (f"{GOOD} {GOOD}", (None,) * 4),
        (f"{GOOD}, {GOOD}", (None,) * 4),
        (f"{GOOD} junk}}", (None,) * 4),
        (f"[{GOOD}]", (None,) * 4),
        (GOOD.replace("3.5", "Infinity").replace("}", ', "more": {"rating": "x"}}'), (1, 2, float("inf"), "2024-03-04 18:00:00")),
        (GOOD.replace("3.5", '"Infinity"'), (1, 2, None, "2024-03-04 18:00:00")),
        (GOOD.replace("3.5", '"Infinity"').replace("}", ', "more": NaN}'), (1, 2, None, "2024-03-04 18:00:00")),
        (GOOD.replace("3.5", "1e39"), (1, 2, float("inf"), "2024-03-04 18:00:00")),
        (GOOD.replace("1,", '"1",'), (None, 2, 3.5, "2024-03-04 18:00:00")),
    ],
)
def test_payload_is_exactly_one_object(spark, payload, expected):
    rows = spark.createDataFrame([(payload.encode(),)], "value binary")
    assert tuple(decode_payload_columns(rows).first()) == expected


def test_event_time_has_nothing_after_it(spark):
    rows = spark.createDataFrame([("2024-01-01 00:00:60",), ("2024-01-01 00:00:59\n",), ("2024-01-01 00:00:59",)], "t string")
    assert [row[0] is not None for row in rows.select(parse_event_time(rows.t)).collect()] == [False, False, True]


def test_rating_export_numbers(spark):
    texts = ["4.5", "\t4\r", "4.5f", "4d", "0x1p2", "NaN", ""]
    rows = spark.createDataFrame([("\t7\r", "8\n", text, " 9 ") for text in texts], "user_id string, movie_id string, rating string, timestamp string")
    found = normalize_ratings(rows).collect()
    assert {tuple(row)[:2] + (row.timestamp,) for row in found} == {(7, 8, 9)}
    assert [str(row.rating) for row in found] == ["4.5", "4.0", "None", "None", "None", "nan", "None"]


def test_alert_line_is_exactly_one_object(spark):
    line = '{"timestamp": "t", "alert_type": "a", "message": "m"}'
    rows = spark.createDataFrame(enumerate([line, line.replace('"', "'"), f"{line} {line}", line[:-1], ""]), "line_no long, line string")
    assert [row.line_no for row in parse_alert_lines(rows).collect()] == [0]


def test_fields_of_another_type_are_null(spark):
    # log lines made up for this test
    log = ['{"timestamp": "t", "alert_type": "A", "message": 17}', '{"timestamp": true, "alert_type": {"a": "b"}, "message": "17"}']
    rows = parse_alert_lines(spark.createDataFrame(list(enumerate(log)), "line_no long, line string")).orderBy("line_no").collect()
    assert [tuple(row)[1:] for row in rows] == [("t", "A", None), (None, None, "17")]
    line = '{"window": {"start": 2024, "end": "2024-03-04T18:00:30.000Z"}, "user_id": 1}'
    lines = spark.createDataFrame([("user_activity", "f", 1, line)], "dir string, file_name string, line_no int, line string")
    row = parse_user_window_lines(lines).first()
    assert (row.window_start, row.window_end is not None, row.user_id) == (None, True, 1)
