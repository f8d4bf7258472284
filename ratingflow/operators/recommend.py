"""Scoring with a factor model: predictions, error, and top-k recommendations.

The score of a user and an item is the dot product of their factor vectors.
Predictions join ratings to both factor tables; ``catalogue`` finds the best
items of each user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.catalogue import CatalogueScorer

# Most rows of a factor table that a join may broadcast.
MAX_BROADCAST_ITEMS = 2_000_000


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays, accumulated in float."""
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0).cast("float"), lambda acc, x: acc + x)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows, else leave the join to Spark.

    Counting a factor table reads only Parquet metadata or one narrow column.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def predict_ratings(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                    max_broadcast_rows: int = MAX_BROADCAST_ITEMS) -> DataFrame:
    """Add ``prediction``, the dot product of the user's and item's factors.

    Rows whose user or item has no factors are dropped (inner joins);
    predictions are not clipped. Each factor table is broadcast when its row
    count is within ``max_broadcast_rows``, so the ratings never shuffle and
    a hot user or title costs nothing extra; a larger user table joins by a
    shuffle on ``user_id``, which adaptive execution splits when one user is hot.
    """
    users = bounded_broadcast(
        user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf")), max_broadcast_rows
    )
    items = bounded_broadcast(
        item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("_if")), max_broadcast_rows
    )
    joined = ratings.join(items, "item_id").join(users, "user_id")
    return joined.withColumn("prediction", dot(F.col("_uf"), F.col("_if"))).select(
        *ratings.columns, "prediction"
    )


def evaluate_rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: ``scored_rows`` and ``rmse``, the root mean squared error (null with no rows)."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return predictions.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def hourly_error(events: DataFrame, user_factors: DataFrame, item_factors: DataFrame, max_rmse: float = 1.5,
                 max_broadcast_rows: int = MAX_BROADCAST_ITEMS) -> DataFrame:
    """How well a model predicts live ratings, per UTC hour of ``event_time``.

    Returns ``hour_start``, ``events``, ``scored_events`` (those whose user and
    item both have factors), ``rmse`` over the scored ones (null without any)
    and ``needs_retraining``, true if the error is above ``max_rmse``. Factor
    tables are broadcast within ``max_broadcast_rows``, as in ``predict_ratings``.
    """
    items = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("_if"))
    users = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    joined = events.select("event_time", "user_id", "item_id", "rating")
    for side, key in ((items, "item_id"), (users, "user_id")):
        joined = joined.join(bounded_broadcast(side, max_broadcast_rows), key, "left")
    error = F.col("rating").cast("double") - dot(F.col("_uf"), F.col("_if")).cast("double")
    known = F.col("_uf").isNotNull() & F.col("_if").isNotNull()
    hours = joined.select(F.date_trunc("hour", "event_time").alias("hour_start"), F.when(known, error * error).alias("squared"))
    found = hours.groupBy("hour_start").agg(
        F.count("*").alias("events"), F.count("squared").alias("scored_events"), F.sqrt(F.avg("squared")).alias("rmse")
    )
    return found.withColumn("needs_retraining", F.coalesce(F.col("rmse") > max_rmse, F.lit(False)))


def recommend_all_users(user_factors: DataFrame, item_factors: DataFrame, k: int = 5) -> DataFrame:
    """Top-k items for every user of the model; rated items are not excluded."""
    return CatalogueScorer(item_factors, k).top_k(user_factors)


def recommend_for_users(users: DataFrame, user_factors: DataFrame, item_factors: DataFrame, k: int = 5,
                        scorer: CatalogueScorer | None = None) -> DataFrame:
    """Top-k items for the distinct ``user_id`` values of ``users`` that have factors.

    Unknown users get no rows; duplicates are scored once.
    """
    wanted = users.select(F.col("user_id").cast("int").alias("id")).distinct()
    known = user_factors.join(wanted, "id", "left_semi")
    return (scorer or CatalogueScorer(item_factors, k)).top_k(known)


def sample_users(train: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lowest distinct training user ids, for a recommendation preview."""
    return train.select("user_id").distinct().orderBy("user_id").limit(n)
