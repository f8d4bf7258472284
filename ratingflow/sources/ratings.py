"""The historical ratings export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.schemas import RATING_EXPORT_SCHEMA, RATINGS_SCHEMA


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered ratings CSV as four text columns, with a declared schema.

    No schema inference, so the file is scanned once per action rather than
    twice, and malformed values reach ``normalize_ratings`` as text.
    """
    return spark.read.csv(path, header=True, schema=RATING_EXPORT_SCHEMA, mode="PERMISSIVE")


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Write a typed ratings table, replacing any earlier one."""
    ratings.select(*[f.name for f in RATINGS_SCHEMA.fields]).write.mode("overwrite").parquet(path)
