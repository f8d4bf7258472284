"""Queries over the window jobs' JSON output and the alert log, as the
dashboard reads them: parsing, leaderboards, overview figures and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import reports as ops
from ratingflow.plans.sql_parts import round2
from ratingflow.session import run_dir
from ratingflow.sources.tables import read_table

WINDOW_LINES = "window_output_lines"
ALERT_LINES = "alert_log_lines"


def window_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WINDOW_LINES)


def item_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.ensure_trending_score(ops.parse_item_window_lines(window_lines(spark, folder)))


def user_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_user_window_lines(window_lines(spark, folder))


def alert_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_alert_lines(read_table(spark, folder, ALERT_LINES))


def _j(path: str, kinds: str, cast: str) -> str:
    return (f"CASE WHEN json_type(line, '{path}') IN ({kinds}) "
            f"THEN try_cast(json_extract_string(line, '{path}') AS {cast}) END")


_INT = "'UBIGINT', 'BIGINT'"
_NUM = "'UBIGINT', 'BIGINT', 'DOUBLE'"
_TS = "timezone('UTC', try_cast(json_extract_string(line, '{p}') AS TIMESTAMPTZ))"

_PARSED_CTE = f"""
ok_lines AS (
  SELECT * FROM window_output_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
),
item_parsed AS (
  SELECT file_name, line_no,
         CASE WHEN json_type(line, '$.window.start') = 'VARCHAR' THEN {_TS.format(p='$.window.start')} END AS window_start,
         CASE WHEN json_type(line, '$.window.end') = 'VARCHAR' THEN {_TS.format(p='$.window.end')} END AS window_end,
         {_j('$.item_id', _INT, 'INTEGER')} AS item_id,
         {_j('$.avg_rating', _NUM, 'DOUBLE')} AS avg_rating,
         {_j('$.interaction_count', _INT, 'BIGINT')} AS interaction_count,
         {_j('$.trending_score', _NUM, 'DOUBLE')} AS trending_score
  FROM ok_lines WHERE dir = 'trending'
),
item_rows AS (
  SELECT file_name, line_no, window_start, window_end, item_id, avg_rating, interaction_count,
         coalesce(trending_score, coalesce(CAST(interaction_count AS DOUBLE), 1.0) * coalesce(avg_rating, 0.0)) AS trending_score
  FROM item_parsed
),
user_rows AS (
  SELECT file_name, line_no,
         CASE WHEN json_type(line, '$.window.start') = 'VARCHAR' THEN {_TS.format(p='$.window.start')} END AS window_start,
         CASE WHEN json_type(line, '$.window.end') = 'VARCHAR' THEN {_TS.format(p='$.window.end')} END AS window_end,
         {_j('$.user_id', _INT, 'INTEGER')} AS user_id,
         {_j('$.interactions_count', _INT, 'BIGINT')} AS interactions_count,
         {_j('$.avg_rating', _NUM, 'DOUBLE')} AS avg_rating
  FROM ok_lines WHERE dir = 'user_activity'
)"""

_ALERTS_CTE = """
alert_rows AS (
  SELECT line_no,
         CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' THEN json_extract_string(line, '$.timestamp') END AS alert_time,
         CASE WHEN json_type(line, '$.alert_type') = 'VARCHAR' THEN json_extract_string(line, '$.alert_type') END AS alert_type,
         CASE WHEN json_type(line, '$.message') = 'VARCHAR' THEN json_extract_string(line, '$.message') END AS message
  FROM alert_log_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)"""


def parse_item_window_output(spark: SparkSession, folder: str) -> DataFrame:
    """Item-window output lines as typed rows; corrupt lines are skipped one by one."""
    return ops.parse_item_window_lines(window_lines(spark, folder))


PARSE_ITEM_WINDOW_OUTPUT_SQL = "WITH " + _PARSED_CTE + " SELECT * FROM item_parsed"


def parse_user_window_output(spark: SparkSession, folder: str) -> DataFrame:
    """User-window output lines as typed rows."""
    return user_rows(spark, folder)


PARSE_USER_WINDOW_OUTPUT_SQL = "WITH " + _PARSED_CTE + " SELECT * FROM user_rows"


def parse_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """The alert log as typed rows, blank and corrupt lines skipped."""
    return alert_rows(spark, folder)


PARSE_ALERT_LOG_SQL = "WITH " + _ALERTS_CTE + " SELECT * FROM alert_rows"


def ensure_trending_score(spark: SparkSession, folder: str) -> DataFrame:
    """Item-window rows with the trending score filled in where it was not written."""
    return item_rows(spark, folder)


ENSURE_TRENDING_SCORE_SQL = "WITH " + _PARSED_CTE + " SELECT * FROM item_rows"

_ITEM_RANK = "row_number() OVER (ORDER BY trending_score DESC, item_id, window_start, file_name, line_no)"
_USER_RANK = "row_number() OVER (ORDER BY interactions_count DESC, user_id, window_start, file_name, line_no)"


def trending_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The ten top item-window rows by trending score; an item may repeat."""
    return ops.trending_leaderboard(item_rows(spark, folder), 10)


TRENDING_LEADERBOARD_SQL = "WITH " + _PARSED_CTE + f"""
SELECT * FROM (SELECT CAST({_ITEM_RANK} AS INTEGER) AS rank, item_id, window_start, window_end, avg_rating,
                      interaction_count, trending_score FROM item_rows) WHERE rank <= 10"""


def trending_leaderboard_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The ten top items by their best window's trending score, each listed once."""
    return ops.trending_leaderboard(item_rows(spark, folder), 10, distinct=True)


TRENDING_LEADERBOARD_DISTINCT_SQL = "WITH " + _PARSED_CTE + f""",
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY trending_score DESC, window_start,
                                             file_name, line_no) AS r FROM item_rows) WHERE r = 1
)
SELECT * FROM (SELECT CAST({_ITEM_RANK} AS INTEGER) AS rank, item_id, window_start, window_end, avg_rating,
                      interaction_count, trending_score FROM best) WHERE rank <= 10"""


def active_user_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The ten top user-window rows by event count; a user may repeat."""
    return ops.active_user_leaderboard(user_rows(spark, folder), 10)


ACTIVE_USER_LEADERBOARD_SQL = "WITH " + _PARSED_CTE + f"""
SELECT * FROM (SELECT CAST({_USER_RANK} AS INTEGER) AS rank, user_id, window_start, window_end,
                      interactions_count, avg_rating FROM user_rows) WHERE rank <= 10"""


def active_user_leaderboard_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most active users by their busiest window, each listed once."""
    return ops.active_user_leaderboard(user_rows(spark, folder), 10, distinct=True)


ACTIVE_USER_LEADERBOARD_DISTINCT_SQL = "WITH " + _PARSED_CTE + f""",
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY interactions_count DESC, window_start,
                                             file_name, line_no) AS r FROM user_rows) WHERE r = 1
)
SELECT * FROM (SELECT CAST({_USER_RANK} AS INTEGER) AS rank, user_id, window_start, window_end,
                      interactions_count, avg_rating FROM best) WHERE rank <= 10"""


def popular_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's non-personalised top five, figures rounded to 2 places."""
    return ops.popular_recommendations(item_rows(spark, folder), 5)


POPULAR_RECOMMENDATIONS_SQL = "WITH " + _PARSED_CTE + f"""
SELECT rank, item_id, {round2('avg_rating')} AS avg_rating, {round2('trending_score')} AS trending_score
FROM (SELECT CAST({_ITEM_RANK} AS INTEGER) AS rank, * FROM item_rows) WHERE rank <= 5"""


def latest_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most recent alerts by log position, newest first."""
    return ops.latest_alerts(alert_rows(spark, folder), 20)


LATEST_ALERTS_SQL = "WITH " + _ALERTS_CTE + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY line_no DESC) AS INTEGER) AS rank, line_no, alert_time,
                      alert_type, message FROM alert_rows) WHERE rank <= 20"""


def overview_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The four overview figures over all window output."""
    return ops.overview_metrics(item_rows(spark, folder), user_rows(spark, folder))


_OVERVIEW = f"""
SELECT coalesce(CAST((SELECT sum(interaction_count) FROM item_rows) AS BIGINT), 0) AS window_interactions,
       CAST((SELECT count(DISTINCT item_id) FROM item_rows) AS BIGINT) AS distinct_items,
       CAST((SELECT count(DISTINCT user_id) FROM user_rows) AS BIGINT) AS distinct_users,
       coalesce((SELECT {round2('avg(avg_rating)')} FROM item_rows), 0.0) AS mean_window_rating"""

OVERVIEW_METRICS_SQL = "WITH " + _PARSED_CTE + _OVERVIEW


def approx_overview_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The overview figures with estimated distinct counts (within about 1%)."""
    return ops.overview_metrics(item_rows(spark, folder), user_rows(spark, folder), approximate=True)


def recent_output_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the last ten files of each output folder by file name."""
    return ops.recent_output_files(window_lines(spark, folder), 10)


RECENT_OUTPUT_FILES_SQL = """
WITH names AS (SELECT DISTINCT dir, file_name FROM window_output_lines),
chosen AS (SELECT dir, file_name FROM (SELECT *, row_number() OVER (PARTITION BY dir ORDER BY file_name DESC) AS r
                                       FROM names) WHERE r <= 10)
SELECT l.dir, l.file_name, l.line_no, l.line FROM window_output_lines l JOIN chosen USING (dir, file_name)"""


def recent_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Item-window rows of the ten latest window start times."""
    return ops.recent_windows(item_rows(spark, folder), 10)


RECENT_WINDOWS_SQL = "WITH " + _PARSED_CTE + """,
latest AS (SELECT DISTINCT window_start FROM item_rows WHERE window_start IS NOT NULL ORDER BY window_start DESC LIMIT 10)
SELECT * FROM item_rows WHERE window_start IN (SELECT window_start FROM latest)"""


def combine_results(spark: SparkSession, folder: str) -> DataFrame:
    """Item-window and user-window rows in one union, aligned by column name."""
    from pyspark.sql import functions as F

    lines = window_lines(spark, folder)
    items = ops.parse_item_window_lines(lines).withColumn("dir", F.lit(ops.ITEM_DIR))
    users = ops.parse_user_window_lines(lines).withColumn("dir", F.lit(ops.USER_DIR))
    return ops.combine_results(items, users).select(
        "dir", "file_name", "line_no", "window_start", "window_end", "item_id", "user_id", "avg_rating",
        "interaction_count", "interactions_count", "trending_score",
    )


COMBINE_RESULTS_SQL = "WITH " + _PARSED_CTE + """
SELECT 'trending' AS dir, file_name, line_no, window_start, window_end, item_id, CAST(NULL AS INTEGER) AS user_id,
       avg_rating, interaction_count, CAST(NULL AS BIGINT) AS interactions_count, trending_score FROM item_parsed
UNION ALL
SELECT 'user_activity', file_name, line_no, window_start, window_end, NULL, user_id, avg_rating, NULL,
       interactions_count, NULL FROM user_rows"""


def dashboard_panels(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All panels of one dashboard refresh, over the slice of output it reads."""
    return ops.dashboard_panels(window_lines(spark, folder), read_table(spark, folder, ALERT_LINES))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write all panels of one refresh to a new run folder; return the overview figures."""
    root = run_dir(spark, "dashboard")
    write_panels(dashboard_panels(spark, folder), root)
    return spark.read.parquet(f"{root}/overview")


def write_panels(panels: dict[str, DataFrame], root: str) -> None:
    """Write each panel, at most twenty rows in display order, as one file in its own folder."""
    for name, panel in panels.items():
        panel.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}")


DASHBOARD_REFRESH_SQL = "WITH " + _PARSED_CTE.replace(
    "SELECT * FROM window_output_lines WHERE json_valid(line)",
    """SELECT * FROM window_output_lines WHERE (dir, file_name) IN (
      SELECT (dir, file_name) FROM (SELECT dir, file_name, row_number() OVER (PARTITION BY dir ORDER BY file_name DESC) AS r
                                    FROM (SELECT DISTINCT dir, file_name FROM window_output_lines)) WHERE r <= 10)
    AND json_valid(line)""",
) + _OVERVIEW
