"""Cleaning, seeded sampling and splitting of the historical ratings export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.hashing import unit_hash

RATING_COLUMNS = ["user_id", "item_id", "rating", "timestamp"]

# Both hashes use the same seed; distinct purposes keep sample and split independent.
DEFAULT_SEED = 42

_INT_TEXT = r"^[+-]?[0-9]+\z"
_NUMBER_TEXT = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def _integer(text: Column, kind: str) -> Column:
    trimmed = _trimmed(text)
    return F.when(trimmed.rlike(_INT_TEXT), trimmed.try_cast(kind))


def normalize_ratings(export: DataFrame) -> DataFrame:
    """Type the export's four text columns, keeping every line.

    ``userId``/``user_id`` and ``movieId``/``movie_id`` become 32-bit ids,
    ``timestamp`` a 64-bit integer and ``rating`` a float ("4" gives 4.0,
    "NaN" gives NaN). White space around a number is ignored; text that is not
    such a number gives null. Nothing is range-checked here.
    """
    cols = {c.lower(): c for c in export.columns}
    user = F.col(cols.get("user_id") or cols["userid"]).cast("string")
    item = F.col(cols.get("movie_id") or cols.get("movieid") or cols["item_id"]).cast("string")
    rating = _trimmed(F.col(cols["rating"]).cast("string"))
    stamp = F.col(cols["timestamp"]).cast("string")
    return export.select(
        _integer(user, "int").alias("user_id"),
        _integer(item, "int").alias("item_id"),
        F.when(rating.rlike(_NUMBER_TEXT), rating.try_cast("float")).alias("rating"),
        _integer(stamp, "bigint").alias("timestamp"),
    )


def drop_incomplete(ratings: DataFrame) -> DataFrame:
    """Drop rows with any null field or a NaN rating (the unused timestamp included)."""
    return ratings.dropna(subset=RATING_COLUMNS)


def filter_rating_range(ratings: DataFrame, low: float = 0.5, high: float = 5.0) -> DataFrame:
    """Keep ratings in ``[low, high]``, both ends inclusive."""
    return ratings.where(F.col("rating").between(low, high))


def sample_ratings(ratings: DataFrame, fraction: float = 0.08, seed: int = DEFAULT_SEED, native: bool = False) -> DataFrame:
    """Seeded sample without replacement.

    By default a row is kept when the hash of ``sample:seed:user:item:timestamp``
    falls below ``fraction``, so the sample is the same whatever the
    partitioning and identical rows go together. ``native=True`` uses Spark's
    Bernoulli sampler instead, whose result depends on partitioning.
    """
    if native:
        return ratings.sample(fraction=fraction, seed=seed)
    return ratings.where(unit_hash("sample", seed, "user_id", "item_id", "timestamp") < F.lit(fraction))


def split_ratings(ratings: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED,
                  native: bool = False) -> DataFrame:
    """Label each row ``train`` or ``test`` by the hash of ``split:seed:user:item:timestamp``.

    A row-level split, not by time or user; identical rows share a side.
    ``native=True`` draws Spark's seeded uniform number per row instead (as
    ``randomSplit`` does), which depends on partitioning.
    """
    if native:
        u = F.rand(seed)
        return ratings.withColumn("split", F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))
    h = unit_hash("split", seed, "user_id", "item_id", "timestamp")
    return ratings.withColumn("split", F.when(h < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def split_counts(split: DataFrame) -> DataFrame:
    """One row: ``valid_rows``, ``train_rows`` and ``test_rows`` of a labelled split."""
    return split.agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )


def prepared_ratings(export: DataFrame, fraction: float = 0.08, seed: int = DEFAULT_SEED) -> DataFrame:
    """The training job's input: normalize, drop incomplete, sample, range-filter, split."""
    ratings = drop_incomplete(normalize_ratings(export))
    return split_ratings(filter_rating_range(sample_ratings(ratings, fraction, seed)), seed=seed)
