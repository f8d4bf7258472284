"""Queries that train the factor model on the ratings history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import training as ops
from ratingflow.plans import interactions, ratings
from ratingflow.session import run_dir, shared_dir


def fit_als(spark: SparkSession, folder: str) -> DataFrame:
    """Factors of ALS (rank 10, 10 iterations, regularisation 0.1, seed 42) fitted on
    the training split, as ``side, id, features``."""
    return ops.factor_table(ops.fit_als(ratings.train_rows(spark, folder)))


def fit_with_retune(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, score the test split, refit once with larger settings if RMSE exceeds 1.5."""
    shared_dir(spark)
    split = ratings.split_ratings(spark, folder).checkpoint()
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    result = ops.fit_with_retune(train, test)
    return ops.retune_summary(spark, result)


def train_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """The training job end to end; the model and preview go to a fresh run folder."""
    root = run_dir(spark, "training")
    return ops.train_recommender(ratings.export(spark, folder), f"{root}/model", f"{root}/preview")


def retrain_with_live_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the model up to date with the live ratings and recommend to every live user."""
    history, live = ratings.clean_ratings(spark, folder), interactions.valid_interactions_in_range(spark, folder)
    return ops.retrain(history, live, run_dir(spark, "models"))
