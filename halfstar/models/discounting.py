"""Fit the additive model with ratings from suspicious accounts downweighted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, when

from halfstar.models.additive import DEFAULT_PENALTY, AdditiveModel, fit_additive
from halfstar.models.effects import FIVE_FACTORS, TWO_FACTORS
from halfstar.models.evaluation import rmse
from halfstar.operators.joins import TILE_COL, fits_broadcast, lookup_join, tiled
from halfstar.operators.reshape import union_with_label
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize

SUSPECT_WEIGHT = 0.1


def flag_suspects(ratings: DataFrame, suspects: DataFrame) -> DataFrame:
    """Add a boolean ``suspect`` column marking users in ``suspects``, which must have one row per ``user_id``.

    Fitting reads the result several times, so it is materialized if the join shuffles the ratings.
    """
    flags = suspects.select("user_id", lit(True).alias("suspect"))
    flagged = lookup_join(ratings, "user_id", flags).withColumn(
        "suspect", isnotnull("suspect")
    )
    return (
        flagged
        if fits_broadcast(flags) or TILE_COL in ratings.columns
        else materialize(flagged)
    )


def fit_downweighted(
    ratings: DataFrame,
    suspects: DataFrame,
    movies: DataFrame,
    weight: float = SUSPECT_WEIGHT,
    penalty: float = DEFAULT_PENALTY,
) -> AdditiveModel:
    """Fit the five-factor model, weighting suspects' ratings by ``weight`` in the mean and in every effect.

    No ratings are dropped, so the model covers the same users and movies as the unweighted one.
    """
    if not 0 < weight <= 1:
        raise ValueError("the weight must be above 0 and at most 1")
    sample_weight = when(col("suspect"), weight).otherwise(1.0)
    return fit_additive(
        flag_suspects(ratings, suspects),
        FIVE_FACTORS,
        movies,
        penalty,
        weight=sample_weight,
    )


def compare_downweighting(
    train: DataFrame,
    test: DataFrame,
    suspects: DataFrame,
    movies: DataFrame,
    weight: float = SUSPECT_WEIGHT,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Compare the RMSE of the ``plain`` and ``discounted`` models on all test rows and on trusted users only.

    ``rmse_trusted`` is the primary metric: the test set also contains suspects, whose ratings are not worth predicting.
    """
    suspects = materialize(suspects.select("user_id"))
    with tiled(train, TWO_FACTORS) as tiled_train:
        unweighted, downweighted, n_suspects = run_concurrently(
            train.sparkSession,
            lambda: fit_additive(tiled_train, FIVE_FACTORS, movies, penalty),
            lambda: fit_downweighted(tiled_train, suspects, movies, weight, penalty),
            suspects.count,
        )
    flagged_test = flag_suspects(test, suspects)
    trusted_prediction = when(~col("suspect"), col("prediction"))

    def evaluate(model: AdditiveModel, suspect_weight: float) -> DataFrame:
        return model.predict(flagged_test, movies).agg(
            lit(n_suspects).cast("bigint").alias("n_suspects"),
            lit(float(suspect_weight)).alias("suspect_weight"),
            count("prediction").alias("n_scored"),
            rmse(col("prediction")).alias("rmse"),
            count(trusted_prediction).alias("n_trusted"),
            rmse(trusted_prediction).alias("rmse_trusted"),
        )

    return union_with_label(
        {
            "plain": evaluate(unweighted, 1),
            "discounted": evaluate(downweighted, weight),
        },
        "model_name",
    )
