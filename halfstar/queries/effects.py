"""Queries for the additive model's per-stage effects, predictions and movie effect diagnostics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import diagnostics
from halfstar.models.additive import DEFAULT_PENALTY, fit_additive
from halfstar.models.effects import (
    AGE,
    FIVE_FACTORS,
    GENRES,
    MOVIE,
    RELEASE_YEAR,
    TWO_FACTORS,
    USER,
    effect_column,
)
from halfstar.schema import RATING_COLUMNS
from halfstar.sources.tables import Tables


def _fit_stage_effects(spark: SparkSession, data_dir: str, factor: str) -> DataFrame:
    """Fit a factor's unregularized effects on the residuals of the preceding factors."""
    tables = Tables(spark, data_dir)
    factors = FIVE_FACTORS[: FIVE_FACTORS.index(factor) + 1]
    return fit_additive(tables.ratings, factors, tables.movies).effects[factor]


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit stage 1: each movie's average deviation from the global mean rating."""
    return _fit_stage_effects(spark, data_dir, MOVIE)


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit stage 2: each user's rating bias, controlling for movie effects."""
    return _fit_stage_effects(spark, data_dir, USER)


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit stage 3: the effect of each genre combination."""
    return _fit_stage_effects(spark, data_dir, GENRES)


def age_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit stage 4: the effect of movie age at rating time."""
    return _fit_stage_effects(spark, data_dir, AGE)


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit stage 5: the effect of each release year."""
    return _fit_stage_effects(spark, data_dir, RELEASE_YEAR)


def fit_regularized(
    spark: SparkSession,
    data_dir: str,
    factors: Sequence[str] = FIVE_FACTORS,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit the regularized model and return all its effects in one table."""
    tables = Tables(spark, data_dir)
    return fit_additive(tables.ratings, factors, tables.movies, penalty).effect_table()


def predict_two_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the validation ratings from unregularized movie and user effects."""
    tables = Tables(spark, data_dir)
    return fit_additive(tables.ratings, TWO_FACTORS).predict(tables.validation)


def predict_five_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the validation ratings from all five unregularized effects."""
    tables = Tables(spark, data_dir)
    return fit_additive(tables.ratings, FIVE_FACTORS, tables.movies).predict(
        tables.validation, tables.movies
    )


def prediction_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each validation prediction into the global mean and its five regularized effects."""
    tables = Tables(spark, data_dir)
    model = fit_additive(tables.ratings, FIVE_FACTORS, tables.movies, DEFAULT_PENALTY)
    breakdown = model.explain(tables.validation, tables.movies)
    return breakdown.select(
        *RATING_COLUMNS,
        model.mu_column().alias("mu"),
        *map(effect_column, FIVE_FACTORS)
    )


def movie_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each development rating with its residual under the movie-only model."""
    tables = Tables(spark, data_dir)
    return diagnostics.with_residuals(
        fit_additive(tables.ratings, [MOVIE]), tables.development
    )


def top_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten development ratings with the largest absolute residuals under the movie-only model."""
    tables = Tables(spark, data_dir)
    return diagnostics.top_residuals(
        fit_additive(tables.ratings, [MOVIE]), tables.development, tables.movies
    )


def extreme_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best and ten worst movies by unregularized effect, with their development rating counts."""
    tables = Tables(spark, data_dir)
    return diagnostics.get_best_and_worst_movies(
        movie_effects(spark, data_dir), tables.movies, counted=tables.development
    )


def movie_effects_regularized(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit regularized movie effects on all development ratings, centred on the training mean."""
    tables = Tables(spark, data_dir)
    return fit_additive(
        tables.development, [MOVIE], penalty=penalty, centre_on=tables.ratings
    ).effects[MOVIE]


def extreme_movies_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best and ten worst movies after regularization shrinks small-sample effects."""
    return diagnostics.get_best_and_worst_movies(
        movie_effects_regularized(spark, data_dir), Tables(spark, data_dir).movies
    )


def movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every movie before and after regularization."""
    return diagnostics.rank_movies(movie_effects(spark, data_dir), DEFAULT_PENALTY)
