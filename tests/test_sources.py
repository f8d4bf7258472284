"""Sources and sinks: the ratings CSV export, saved models, update sinks.

The CSV lines below are made up for the test, including the damaged ones.
"""

from __future__ import annotations

import os
import tempfile

from ratingflow.operators.ratings import drop_incomplete, filter_rating_range, normalize_ratings
from ratingflow.operators.training import factor_table, fit_als
from ratingflow.sources.ratings import read_ratings_csv, write_ratings
from ratingflow.streaming.common import write_updates
from ratingflow.streaming.totals_job import running_totals

CSV = """userId,movieId,rating,timestamp
1,10,4.0,1000
1,10,4.0,1000
2,11, 3.5,1001
2,12,4.5 ,1002
NA,12,3.0,1003
3,13,abc,1004
3,14,NaN,1005
3,15,5.5,1006
3,16,0.0,1007
4,17,4,
4,18,5,1008
"""


def test_csv_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    path = os.path.join(folder, "ratings.csv")
    with open(path, "w") as f:
        f.write(CSV)
    typed = normalize_ratings(read_ratings_csv(spark, path))
    assert typed.count() == 11
    complete = drop_incomplete(typed)
    assert sorted((r.user_id, r.item_id, r.rating) for r in complete.collect()) == [
        (1, 10, 4.0), (1, 10, 4.0), (2, 11, 3.5), (2, 12, 4.5), (3, 15, 5.5), (3, 16, 0.0), (4, 18, 5.0)
    ]
    assert filter_rating_range(complete).count() == 5
    out = os.path.join(folder, "table")
    write_ratings(complete, out)
    write_ratings(complete, out)  # replaces, never appends
    assert spark.read.parquet(out).count() == 7


def test_update_sink_keeps_changed_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-updates-")
    src = os.path.join(folder, "src")
    spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, 1, 5.0)], "user_id int, item_id int, rating float").write.parquet(src)
    stream = spark.readStream.schema("user_id int, item_id int, rating float").parquet(src)
    q = write_updates(running_totals(stream, "user_id"), os.path.join(folder, "ckpt"), sink="memory",
                      trigger={"availableNow": True}, query_name="user_totals_updates")
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.table("user_totals_updates").collect())
    assert got == [(1, 2, 3.0), (2, 1, 5.0)]
