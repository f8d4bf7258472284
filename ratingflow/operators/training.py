"""Training the factor model: explicit-feedback, non-negative ALS, with one
retune when the held-out error is too high, and the full training job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.ratings import prepared_ratings, split_counts
from ratingflow.operators.recommend import evaluate_rmse, predict_ratings, recommend_for_users, sample_users
from ratingflow.sources.factors import current_model, model_factors, publish_model, save_model

BASE_SETTINGS = {"rank": 10, "max_iter": 10, "reg": 0.1}
RETUNE_SETTINGS = {"rank": 20, "max_iter": 15, "reg": 0.05}
MAX_RMSE = 1.5
SEED = 42


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = SEED):
    """Fit non-negative ALS on explicit ``user_id, item_id, rating`` rows; returns an ``ALSModel``.

    The seed is always set, so a refit on the same rows is reproducible.
    ALS checkpoints its factor lineage to the session's checkpoint folder. Each
    side is cut into one block for each task slot, at least ten.
    """
    from pyspark.ml.recommendation import ALS

    blocks = max(10, train.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        nonnegative=True,
        coldStartStrategy="drop",
        seed=seed,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
    )
    return als.fit(train.select("user_id", "item_id", "rating"))


def factor_table(model) -> DataFrame:
    """A model's factors as ``side, id, features`` (side ``user`` or ``item``)."""
    users, items = model_factors(model)
    return users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        items.select(F.lit("item").alias("side"), "id", "features")
    )


def model_rmse(model, test: DataFrame) -> DataFrame:
    """``scored_rows, rmse`` of a model on test rows; unknown users and items are left out."""
    users, items = model_factors(model)
    return evaluate_rmse(predict_ratings(test, users, items))


@dataclass
class RetuneResult:
    model: object
    first_rmse: float | None
    retuned: bool
    final_rank: int
    final_rmse: float | None


def fit_with_retune(train: DataFrame, test: DataFrame, max_rmse: float = MAX_RMSE, seed: int = SEED) -> RetuneResult:
    """Fit with the base settings; if the test RMSE exceeds ``max_rmse``, refit once
    with rank 20, 15 iterations and regularisation 0.05, and keep the refit even
    if it is worse. Only the error (one number) returns to the driver."""
    first = fit_als(train, **BASE_SETTINGS, seed=seed)
    first_rmse = model_rmse(first, test).first()["rmse"]
    if first_rmse is not None and first_rmse > max_rmse:
        final = fit_als(train, **RETUNE_SETTINGS, seed=seed)
        final_rmse = model_rmse(final, test).first()["rmse"]
        return RetuneResult(final, first_rmse, True, RETUNE_SETTINGS["rank"], final_rmse)
    return RetuneResult(first, first_rmse, False, BASE_SETTINGS["rank"], first_rmse)


def retune_summary(spark, result: RetuneResult) -> DataFrame:
    return spark.createDataFrame(
        [(result.first_rmse, result.retuned, result.final_rank, result.final_rmse)],
        "first_rmse double, retuned boolean, final_rank int, final_rmse double",
    )


def train_recommender(export: DataFrame, model_path: str, preview_path: str, fraction: float = 0.08,
                      seed: int = SEED, k: int = 5, preview_users: int = 5) -> DataFrame:
    """The training job over a ratings export; returns its one-row summary.

    Normalize, drop incomplete lines, sample ``fraction``, keep ratings 0.5 to
    5.0, split 80/20; fit, score the test rows, refit once if the RMSE exceeds
    1.5; save the final model (replacing any earlier one) and write the top-k
    recommendations of the ``preview_users`` lowest training user ids to
    ``preview_path``. The prepared split is checkpointed to the shared folder,
    since it feeds the counts, both fits and both evaluations.
    """
    spark = export.sparkSession
    split = prepared_ratings(export, fraction, seed).checkpoint()
    counts = split_counts(split).first()
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    result = fit_with_retune(train, test, seed=seed)
    save_model(result.model, model_path)
    users, items = model_factors(result.model)
    recommend_for_users(sample_users(train, preview_users), users, items, k).write.mode("overwrite").parquet(preview_path)
    return spark.createDataFrame(
        [(counts["valid_rows"], counts["train_rows"], counts["test_rows"], result.first_rmse, result.retuned,
          result.final_rank, result.final_rmse)],
        "valid_rows bigint, train_rows bigint, test_rows bigint, first_rmse double, retuned boolean, "
        "final_rank int, final_rmse double",
    )


def retrain(history: DataFrame, live: DataFrame, models: str, k: int = 5) -> DataFrame:
    """Train on all past and live ratings, publish the model, and recommend to every live user.

    Both inputs hold ``user_id, item_id, rating``; repeated ratings all count.
    The new version under ``models`` replaces the earlier one for readers once it
    is whole. Returns the top ``k`` items of each user of ``live``, users
    without history included, scored with the published model.
    """
    columns = ["user_id", "item_id", "rating"]
    ratings = history.select(*columns).unionByName(live.select(*columns))
    publish_model(fit_als(ratings, **BASE_SETTINGS), models)
    users, items = model_factors(current_model(history.sparkSession, models))
    return recommend_for_users(live, users, items, k)
