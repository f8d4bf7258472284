"""Reports over the jobs' output: parsing window results and the alert log,
leaderboards, the overview figures and the dashboard's panels.

All of them take line tables (``dir, file_name, line_no, line`` for window
output; ``line_no, line`` for the alert log), so they run the same on a
stored table and on freshly read folders. A corrupt line drops only itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.functions.numbers import round_half_even
from ratingflow.functions.payload import one_object
from ratingflow.operators.buckets import approx_distinct
from ratingflow.schemas import ALERT_LINE_SCHEMA, ITEM_WINDOW_LINE_SCHEMA, USER_WINDOW_LINE_SCHEMA

ITEM_DIR = "trending"
USER_DIR = "user_activity"

ITEM_COLUMNS = ["file_name", "line_no", "window_start", "window_end", "item_id", "avg_rating", "interaction_count", "trending_score"]
USER_COLUMNS = ["file_name", "line_no", "window_start", "window_end", "user_id", "interactions_count", "avg_rating"]


def _parsed(lines: DataFrame, schema: StructType) -> DataFrame:
    """Lines that are one complete JSON object, white space around it allowed, read into ``j``."""
    body = F.btrim("line", F.lit(" \t\n\r"))
    whole = lines.where(body.startswith("{") & body.endswith("}")).withColumn("_all", one_object(F.col("line"), schema))
    return whole.where(F.size("_all") == 1).withColumn("j", F.col("_all")[0]).withColumn("v", F.try_parse_json("line"))


def _text(path: str) -> Column:
    """The text field at ``path`` of a parsed line; null if the line holds another type there.

    Reading into a text column alone would turn numbers and objects into text.
    """
    kind = F.schema_of_variant(F.try_variant_get("v", f"$.{path}", "variant"))
    return F.when(F.col("v").isNull() | (kind == "STRING"), F.col(f"j.{path}"))


def parse_item_window_lines(lines: DataFrame) -> DataFrame:
    """Item-window output lines (dir ``trending``) as typed rows.

    Returns ``file_name, line_no, window_start, window_end, item_id,
    avg_rating, interaction_count, trending_score``; a field that is absent
    or of the wrong type is null, so files written without a score give null.
    """
    src = lines.where(F.col("dir") == ITEM_DIR) if "dir" in lines.columns else lines
    p = _parsed(src, ITEM_WINDOW_LINE_SCHEMA)
    return p.select(
        "file_name",
        "line_no",
        _text("window.start").try_cast("timestamp").alias("window_start"),
        _text("window.end").try_cast("timestamp").alias("window_end"),
        F.col("j.item_id").alias("item_id"),
        F.col("j.avg_rating").alias("avg_rating"),
        F.col("j.interaction_count").alias("interaction_count"),
        F.col("j.trending_score").alias("trending_score"),
    )


def parse_user_window_lines(lines: DataFrame) -> DataFrame:
    """User-window output lines (dir ``user_activity``) as typed rows."""
    src = lines.where(F.col("dir") == USER_DIR) if "dir" in lines.columns else lines
    p = _parsed(src, USER_WINDOW_LINE_SCHEMA)
    return p.select(
        "file_name",
        "line_no",
        _text("window.start").try_cast("timestamp").alias("window_start"),
        _text("window.end").try_cast("timestamp").alias("window_end"),
        F.col("j.user_id").alias("user_id"),
        F.col("j.interactions_count").alias("interactions_count"),
        F.col("j.avg_rating").alias("avg_rating"),
    )


def parse_alert_lines(lines: DataFrame) -> DataFrame:
    """Alert log lines as ``line_no, alert_time, alert_type, message``; blank and corrupt lines dropped.

    The text is kept as written: no time parsing, case kept.
    """
    p = _parsed(lines, ALERT_LINE_SCHEMA)
    return p.select(
        "line_no",
        _text("timestamp").alias("alert_time"),
        _text("alert_type").alias("alert_type"),
        _text("message").alias("message"),
    )


def ensure_trending_score(item_rows: DataFrame) -> DataFrame:
    """Fill a missing ``trending_score`` with ``count * average``; an absent count counts
    as 1 and an absent average as 0."""
    filled = F.coalesce(
        F.col("trending_score"),
        F.coalesce(F.col("interaction_count").cast("double"), F.lit(1.0)) * F.coalesce(F.col("avg_rating"), F.lit(0.0)),
    )
    return item_rows.withColumn("trending_score", filled)


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` from 1.

    The limit runs as a per-partition top-k and a merge of at most
    ``k * partitions`` rows; the ranking window then sees only ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _best_per_key(df: DataFrame, key: str, order: list[tuple[str, bool]]) -> DataFrame:
    """Each ``key``'s first row in ``order`` (column, descending?), by a partial aggregate.

    A hash aggregate combines map-side, so a key holding a third of all rows
    costs no more than any other; no window sorts one key's rows in one task.
    Descending numeric keys sort NaN first, as Spark's ordering does.
    """
    parts = []
    for col, descending in order:
        c = F.col(col)
        if descending:
            parts.append(F.when(F.isnan(c), 0).when(c.isNull(), 2).otherwise(1).alias(f"_n_{col}"))
            parts.append((-c).alias(f"_o_{col}"))
        else:
            parts.append(c.isNull().alias(f"_n_{col}"))
            parts.append(c.alias(f"_o_{col}"))
    sort_key = F.struct(*parts)
    payload = F.struct(*[F.col(c) for c in df.columns if c != key])
    best = df.groupBy(key).agg(F.min_by(payload, sort_key).alias("_best"))
    return best.select(key, "_best.*").select(*df.columns)


_ITEM_ORDER = ["trending_score", "item_id", "window_start", "file_name", "line_no"]
_USER_ORDER = ["interactions_count", "user_id", "window_start", "file_name", "line_no"]


def _order(names: list[str]) -> list[Column]:
    first, rest = names[0], names[1:]
    return [F.col(first).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def trending_leaderboard(item_rows: DataFrame, k: int = 10, distinct: bool = False) -> DataFrame:
    """Top item-window rows by trending score (then item, window start, file, line).

    An item can take several places through different windows; with
    ``distinct=True`` each item keeps only its best row.
    """
    rows = _best_per_key(item_rows, "item_id", [(c, c == "trending_score") for c in _ITEM_ORDER]) if distinct else item_rows
    return _ranked(rows, _order(_ITEM_ORDER), k).select(
        "rank", "item_id", "window_start", "window_end", "avg_rating", "interaction_count", "trending_score"
    )


def active_user_leaderboard(user_rows: DataFrame, k: int = 10, distinct: bool = False) -> DataFrame:
    """Top user-window rows by event count, with their average rating."""
    rows = _best_per_key(user_rows, "user_id", [(c, c == "interactions_count") for c in _USER_ORDER]) if distinct else user_rows
    return _ranked(rows, _order(_USER_ORDER), k).select(
        "rank", "user_id", "window_start", "window_end", "interactions_count", "avg_rating"
    )


def popular_recommendations(item_rows: DataFrame, k: int = 5) -> DataFrame:
    """The non-personalised list: the top ``k`` leaderboard rows with figures rounded to 2 places."""
    top = trending_leaderboard(item_rows, k)
    return top.select(
        "rank", "item_id",
        round_half_even(F.col("avg_rating"), 2).alias("avg_rating"),
        round_half_even(F.col("trending_score"), 2).alias("trending_score"),
    )


def latest_alerts(alert_rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent alerts by log position, newest first, ranked from 1."""
    return _ranked(alert_rows, [F.col("line_no").desc()], n).select("rank", "line_no", "alert_time", "alert_type", "message")


def overview_metrics(item_rows: DataFrame, user_rows: DataFrame, approximate: bool = False) -> DataFrame:
    """One row: ``window_interactions``, ``distinct_items``, ``distinct_users``, ``mean_window_rating``.

    Window interactions sum overlapping windows (one event counts up to three
    times); the mean rating is the unweighted mean of window averages, to 2
    places. Zeros on empty input. Both inputs are combined into one scan and
    one aggregate. ``approximate=True`` estimates the distinct counts.
    """
    items = item_rows.select(
        F.col("interaction_count").alias("n"), F.col("item_id"), F.lit(None).cast("int").alias("user_id"), F.col("avg_rating").alias("r")
    )
    users = user_rows.select(
        F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("int").alias("item_id"), F.col("user_id"), F.lit(None).cast("double").alias("r")
    )
    both = items.unionByName(users)
    if approximate:
        di, du = approx_distinct("item_id"), approx_distinct("user_id")
        zero = F.lit(0.0)
    else:
        di, du = F.count_distinct("item_id"), F.count_distinct("user_id")
        zero = F.lit(0).cast("bigint")
    return both.agg(
        F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("window_interactions"),
        F.coalesce(di, zero).alias("distinct_items"),
        F.coalesce(du, zero).alias("distinct_users"),
        F.coalesce(round_half_even(F.avg("r"), 2), F.lit(0.0)).alias("mean_window_rating"),
    )


def recent_output_files(lines: DataFrame, n: int = 10) -> DataFrame:
    """Every line of the ``n`` greatest file names (byte order) of each output folder.

    File names carry no time, so this is not the newest output; it is the
    slice the dashboard reads. The ranking keeps ``n`` names per folder and
    task before its shuffle; the chosen names (``n`` per folder) then filter
    the lines by a semi-join, which adaptive execution broadcasts once it has
    measured them.
    """
    names = lines.select("dir", "file_name").distinct()
    w = Window.partitionBy("dir").orderBy(F.col("file_name").desc())
    chosen = names.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
    return lines.join(chosen, ["dir", "file_name"], "left_semi")


def recent_windows(item_rows: DataFrame, n: int = 10) -> DataFrame:
    """Rows whose ``window_start`` is among the ``n`` latest distinct starts, from any file."""
    starts = item_rows.select("window_start").where(F.col("window_start").isNotNull()).distinct()
    latest = starts.orderBy(F.col("window_start").desc()).limit(n)
    return item_rows.join(F.broadcast(latest), "window_start", "left_semi").select(*item_rows.columns)


def combine_results(*frames: DataFrame) -> DataFrame:
    """Union of result sets aligned by column name; absent columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def dashboard_panels(lines: DataFrame, alert_lines: DataFrame, files_per_folder: int = 10) -> dict[str, DataFrame]:
    """All panels of one dashboard refresh over window output lines and alert log lines.

    The window output is first cut to the last ``files_per_folder`` files of
    each folder by name; the alert feed reads the whole log. Returns
    ``overview``, ``trending``, ``activity``, ``popular`` and ``alerts``.
    """
    sliced = recent_output_files(lines, files_per_folder)
    items = ensure_trending_score(parse_item_window_lines(sliced))
    users = parse_user_window_lines(sliced)
    return {
        "overview": overview_metrics(items, users),
        "trending": trending_leaderboard(items, 10),
        "activity": active_user_leaderboard(users, 10),
        "popular": popular_recommendations(items, 5),
        "alerts": latest_alerts(parse_alert_lines(alert_lines), 20),
    }
