"""Diagnostics for movie effects: largest residuals, top-ranked movies, and the impact of regularisation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    greatest,
    isnotnull,
)

from halfstar.models.additive import AdditiveModel
from halfstar.models.effects import MOVIE, USER
from halfstar.operators.features import join_catalog_filtered, movie_features
from halfstar.operators.joins import fits_broadcast, count_by_key, lookup_join
from halfstar.operators.ranking import (
    quantize_score,
    with_global_row_number,
    top_k_rows,
)
from halfstar.operators.reshape import union_with_label
from halfstar.sources.scratch import materialize


def with_residuals(
    model: AdditiveModel, ratings: DataFrame, movies: DataFrame | None = None
) -> DataFrame:
    """Add a ``residual`` column (rating minus prediction), which is null where the model has no prediction."""
    residual = col("rating") - col("prediction")
    return model.predict(ratings, movies).select(
        *ratings.columns, residual.alias("residual")
    )


def top_residuals(
    model: AdditiveModel, ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` ratings by absolute residual, with titles. Break ties by user, movie, time and rating."""
    if model.factors == (MOVIE,) and not fits_broadcast(model.effects[MOVIE]):
        ratings = _filter_top_residual_candidates(model, ratings, k)
    residuals = with_residuals(model, ratings, movies).filter(isnotnull("residual"))
    order = [desc("miss"), USER, MOVIE, "ts", "rating"]
    top_rows = top_k_rows(
        residuals.withColumn("miss", quantize_score(F.abs("residual"))), order, k
    )
    return join_catalog_filtered(top_rows, movie_features(movies)).select(
        "rank_no", *ratings.columns, "title", "residual"
    )


def _filter_top_residual_candidates(
    model: AdditiveModel, ratings: DataFrame, k: int
) -> DataFrame:
    """Filter to the ratings that could be in the top ``k`` by absolute residual, without shuffling the rest.

    A movie's largest absolute residual occurs at its minimum or maximum rating. At least ``k`` movies reach the
    ``k``-th largest of these residuals, so movies below that threshold cannot appear in the result.
    """
    ranges = ratings.groupBy(MOVIE).agg(
        F.min("rating").alias("lowest"), F.max("rating").alias("highest")
    )
    abs_residuals = [
        F.abs(col(bound) - (model.mu_column() + col("effect")))
        for bound in ("lowest", "highest")
    ]
    max_abs_residual = quantize_score(greatest(*abs_residuals)).alias("miss")
    movie_residuals = materialize(
        ranges.join(model.effects[MOVIE], MOVIE).select(MOVIE, max_abs_residual)
    )
    threshold = (
        movie_residuals.orderBy(desc("miss")).limit(k).agg(F.min("miss")).scalar()
    )
    candidate_movies = materialize(
        movie_residuals.filter(col("miss") >= threshold).select(MOVIE)
    )
    return materialize(lookup_join(ratings, MOVIE, candidate_movies, how="inner"))


def get_best_and_worst_movies(
    movie_effects: DataFrame,
    movies: DataFrame,
    k: int = 10,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` ``best`` and ``k`` ``worst`` movies by effect. Both lists break ties by ascending id.

    Args:
        counted: The ratings used to compute each returned movie's count ``n``. Defaults to the training counts.
    """
    scored = movie_effects.withColumn("score", quantize_score("effect"))
    orders = {"best": desc_nulls_last("score"), "worst": asc_nulls_last("score")}
    ranked = union_with_label(
        {
            side: top_k_rows(scored, [order, "movie_id"], k)
            for side, order in orders.items()
        },
        "side",
    )
    with_titles = join_catalog_filtered(ranked, movie_features(movies))
    if counted is not None:
        with_titles = join_catalog_filtered(
            with_titles.drop("n"), count_by_key(counted, "movie_id")
        )
    return with_titles.select("side", "rank_no", "movie_id", "title", "effect", "n")


def rank_movies(unpenalised_effects: DataFrame, penalty: float) -> DataFrame:
    """Return every movie's effect and rank with and without the penalty, given the unpenalised effects."""
    ranking = unpenalised_effects.select(
        "movie_id",
        "n",
        col("effect").alias("plain_effect"),
        (col("effect") * col("n") / (col("n") + penalty)).alias("shrunk_effect"),
    )
    for variant in ("plain", "shrunk"):
        ranking = with_global_row_number(
            ranking,
            [quantize_score(f"{variant}_effect").desc(), "movie_id"],
            f"{variant}_rank",
        )
    return ranking
