"""Queries over the historical ratings export: typing, cleaning, seeded
sampling and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import ratings as ops
from ratingflow.sources.ratings import write_ratings
from ratingflow.sources.tables import read_table
from ratingflow.session import run_dir

EXPORT = "rating_history"


def export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPORT, heavy_rows=True)


def normalize_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The export's four text fields as typed columns, one row per line."""
    return ops.normalize_ratings(export(spark, folder))


NORMALIZED_CTE = """
normalized AS (
  SELECT
    CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+') THEN try_cast(trim(user_id) AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(trim(movie_id), '[+-]?[0-9]+') THEN try_cast(trim(movie_id) AS INTEGER) END AS item_id,
    try_cast(trim(rating) AS FLOAT) AS rating,
    CASE WHEN regexp_full_match(trim("timestamp"), '[+-]?[0-9]+') THEN try_cast(trim("timestamp") AS BIGINT) END AS "timestamp"
  FROM rating_history
),
complete AS (
  SELECT * FROM normalized
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
    AND "timestamp" IS NOT NULL
),
sampled AS (
  SELECT * FROM complete
  WHERE CAST(('0x' || substr(md5('sample:42:' || user_id || ':' || item_id || ':' || "timestamp"), 1, 8)) AS BIGINT)
        / 4294967296.0 < 0.08
),
split AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5('split:42:' || user_id || ':' || item_id || ':' || "timestamp"), 1, 8)) AS BIGINT)
                      / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM sampled WHERE rating BETWEEN 0.5 AND 5.0
)"""

NORMALIZE_RATINGS_SQL = "WITH " + NORMALIZED_CTE + " SELECT * FROM normalized"


def complete_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings with no missing or unreadable field; out-of-range values kept."""
    return ops.drop_incomplete(normalize_ratings(spark, folder))


def ingest_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export into a typed ratings table (replacing any earlier one) and return it."""
    target = run_dir(spark, "ratings") + "/ratings"
    write_ratings(complete_ratings(spark, folder), target)
    return spark.read.parquet(target)


INGEST_RATING_HISTORY_SQL = "WITH " + NORMALIZED_CTE + " SELECT * FROM complete"


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete ratings in the half-star range 0.5 to 5.0, unsampled."""
    return ops.filter_rating_range(complete_ratings(spark, folder))


CLEAN_RATINGS_SQL = "WITH " + NORMALIZED_CTE + " SELECT * FROM complete WHERE rating BETWEEN 0.5 AND 5.0"


def sample_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 8% hash sample of the complete ratings, before the range filter."""
    return ops.sample_ratings(complete_ratings(spark, folder))


SAMPLE_RATINGS_SQL = "WITH " + NORMALIZED_CTE + " SELECT * FROM sampled"


def split_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled, range-filtered ratings labelled ``train`` (80%) or ``test``."""
    return ops.split_ratings(ops.filter_rating_range(sample_ratings(spark, folder)))


SPLIT_RATINGS_SQL = "WITH " + NORMALIZED_CTE + " SELECT * FROM split"


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, training and test row counts of the split."""
    return ops.split_counts(split_ratings(spark, folder))


SPLIT_COUNTS_SQL = "WITH " + NORMALIZED_CTE + """
SELECT count(*) AS valid_rows, count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows FROM split"""


def train_rows(spark: SparkSession, folder: str) -> DataFrame:
    return split_ratings(spark, folder).where(F.col("split") == "train").drop("split")


def test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return split_ratings(spark, folder).where(F.col("split") == "test").drop("split")
