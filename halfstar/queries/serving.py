"""Batch and streaming predictions and recommendations from a saved five-factor model."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import recommend
from halfstar.models.additive import DEFAULT_PENALTY, fit_additive
from halfstar.models.effects import FIVE_FACTORS, TWO_FACTORS
from halfstar.plans import scoring
from halfstar.plans.training import train_additive
from halfstar.sources.output import OutputFolder
from halfstar.sources.tables import FILES_PER_BATCH, Tables
from halfstar.streaming import serving


def batch_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per stored request, including requests for unseen users and movies."""
    tables = Tables(spark, data_dir)
    output = OutputFolder.scratch(spark, "scoring")
    model = train_additive(tables.ratings, tables.movies, output)
    return scoring.score_requests(
        model, tables.read("score_requests"), tables.movies, output
    )


def stream_score_requests(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Score the request stream, producing the same predictions as :func:`batch_score_requests`."""
    tables = Tables(spark, data_dir)
    output = OutputFolder.scratch(spark, "stream")
    model = train_additive(tables.ratings, tables.movies, output)
    return serving.serve_requests(
        model, tables.stream("score_requests", files_per_batch), tables.movies, output
    ).wait()


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated movies by predicted rating."""
    tables = Tables(spark, data_dir)
    output = OutputFolder.scratch(spark, "recommendations")
    model = train_additive(tables.ratings, tables.movies, output)
    return scoring.write_recommendations(model, tables.ratings, tables.movies, output)


def evaluate_recommendations(
    spark: SparkSession,
    data_dir: str,
    liked_from: float = recommend.MIN_RELEVANT_RATING,
) -> DataFrame:
    """Compute ranking metrics on the holdout set for the model and a popularity baseline."""
    tables = Tables(spark, data_dir)
    ratings, movies = tables.ratings, tables.movies
    model = fit_additive(ratings, FIVE_FACTORS, movies, DEFAULT_PENALTY)
    return recommend.evaluate_recommendations(
        model, ratings, tables.holdout, movies, liked_from=liked_from
    )


def stream_error_monitor(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Track the monthly RMSE and coverage of the two-factor (movie and user) model on the holdout stream."""
    tables = Tables(spark, data_dir)
    output = OutputFolder.scratch(spark, "stream")
    model = fit_additive(tables.ratings, TWO_FACTORS, penalty=DEFAULT_PENALTY)
    return serving.monitor_error(
        model, tables.stream("holdout_ratings", files_per_batch), output
    ).wait()
