"""Reports over hand-built output lines: damaged lines, empty input, leaderboards.

The output lines here are made up for the tests, including the truncated ones.
"""

from __future__ import annotations

import json
import os
import tempfile

from ratingflow.operators import reports as ops


def _item_line(start, item, avg, count, score=None, extra=None):
    obj = {"window": {"start": f"2024-03-04T18:00:{start:02d}.000Z", "end": f"2024-03-04T18:00:{start + 30:02d}.000Z"},
           "item_id": item, "avg_rating": avg, "interaction_count": count}
    if score is not None:
        obj["trending_score"] = score
    if extra:
        obj.update(extra)
    return json.dumps(obj)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "dir string, file_name string, line_no int, line string")


def test_corrupt_line_drops_only_itself_and_missing_score_is_filled(spark):
    good = _item_line(0, 5, 4.0, 3)
    rows = [
        ("trending", "a.json", 1, good),
        ("trending", "a.json", 2, good[:40]),
        ("trending", "a.json", 3, _item_line(10, 6, 2.5, 2, 5.0, {"source": "replay"})),
        ("trending", "a.json", 4, '{"window": 1, "item_id": "x", "avg_rating": 3.0}'),
        ("trending", "a.json", 5, good + " junk"),
        ("user_activity", "b.json", 1, good),
    ]
    parsed = ops.ensure_trending_score(ops.parse_item_window_lines(_lines(spark, rows))).orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [1, 3, 4]
    assert parsed[0].trending_score == 12.0
    assert parsed[1].trending_score == 5.0
    assert parsed[2].item_id is None and parsed[2].window_start is None and parsed[2].trending_score == 3.0


def test_distinct_leaderboard_matches_brute_force_with_a_hot_item(spark):
    rows, n = [], 0
    for f in range(6):
        for k in range(30):
            item = 1 if k % 3 == 0 else 2 + (k * 7 + f) % 15  # item 1 holds a third of the rows
            score = float((k * 13 + f * 5) % 11)
            n += 1
            rows.append(("trending", f"part-{f}.json", k + 1, _item_line(k % 20, item, score / 2, 2, score)))
    parsed = ops.parse_item_window_lines(_lines(spark, rows))
    got = [(r.rank, r.item_id, r.trending_score) for r in ops.trending_leaderboard(parsed, 10, distinct=True).orderBy("rank").collect()]
    full = sorted(parsed.collect(), key=lambda r: (-r.trending_score, r.item_id, r.window_start, r.file_name, r.line_no))
    seen, want = set(), []
    for r in full:
        if r.item_id not in seen:
            seen.add(r.item_id)
            want.append((len(want) + 1, r.item_id, r.trending_score))
    assert got == want[:10]


def test_latest_alerts_follow_log_position(spark):
    lines = [(i, json.dumps({"timestamp": f"2024-03-04 1{9 - i % 2}:00:00", "alert_type": "USER_SPIKE", "message": f"m{i}"}))
             for i in range(1, 31)]
    lines[29] = (30, "")
    lines[28] = (29, '{"timestamp": "2024-03-04 19:')
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    got = [(r.rank, r.line_no) for r in ops.latest_alerts(ops.parse_alert_lines(df), 20).orderBy("rank").collect()]
    assert got == [(k + 1, 28 - k) for k in range(20)]


def test_recent_output_files_take_greatest_names_per_folder(spark):
    rows = [(d, f"part-{n:02d}.json", 1, "{}") for d in ("trending", "user_activity") for n in range(15)]
    got = {(r.dir, r.file_name) for r in ops.recent_output_files(_lines(spark, rows), 10).collect()}
    assert got == {(d, f"part-{n:02d}.json") for d in ("trending", "user_activity") for n in range(5, 15)}
