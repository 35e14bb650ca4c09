"""Row-level and key-level profiling queries for the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import features, pivots, profiling, raters, sketches
from halfstar.operators.sampling import sample_rows
from halfstar.plans.report import write_top_movie_matrix
from halfstar.sources.output import OutputFolder
from halfstar.sources.tables import Tables


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, data types and null counts of the unfiltered ratings joined to the catalog."""
    tables = Tables(spark, data_dir)
    return profiling.table_profile(tables.read("ratings"), tables.movies)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten unfiltered ratings joined to the catalog, in deterministic order."""
    tables = Tables(spark, data_dir)
    return profiling.table_preview(tables.read("ratings"), tables.movies)


def user_history(spark: SparkSession, data_dir: str, user_id: int = 50) -> DataFrame:
    """Return all of a user's ratings, including invalid ones."""
    tables = Tables(spark, data_dir)
    return profiling.user_history(tables.read("ratings"), tables.movies, user_id)


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid rating with its catalog entry and title, year, time and age features."""
    tables = Tables(spark, data_dir)
    return features.with_report_features(tables.ratings, tables.movies)


def rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned title and release year of every rated movie."""
    tables = Tables(spark, data_dir)
    return features.rated_titles(tables.ratings, tables.movies)


def key_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie and per user."""
    return profiling.key_activity(Tables(spark, data_dir).ratings)


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and distinct count of movie IDs and user IDs."""
    ratings = Tables(spark, data_dir).ratings
    return profiling.key_profile(ratings, ratings)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of users, movies and genre combinations."""
    tables = Tables(spark, data_dir)
    return profiling.distinct_counts(tables.ratings, tables.ratings, tables.movies)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, movies and user-movie pairs, per year and overall."""
    return sketches.distinct_estimates(Tables(spark, data_dir).ratings)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating counts per movie and per user."""
    return sketches.activity_quantiles(key_activity(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: movies and users that account for at least 0.5% of all ratings."""
    return sketches.find_heavy_hitters(Tables(spark, data_dir).ratings)


def sample_ratings(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return a reproducible random sample of ten valid ratings with their titles."""
    tables = Tables(spark, data_dir)
    return features.join_catalog_filtered(
        sample_rows(tables.ratings, seed=seed), tables.movies.drop("genres")
    )


def sample_pivot(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Pivot the sampled ratings into a user-by-title matrix to illustrate sparsity."""
    tables = Tables(spark, data_dir)
    return pivots.pivot_by_title(sample_rows(tables.ratings, seed=seed), tables.movies)


def pivot_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-by-movie matrix for the ten most rated movies; column metadata identifies each movie."""
    return write_top_movie_matrix(
        Tables(spark, data_dir).ratings, OutputFolder.scratch(spark, "top-movies")
    )


def rater_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's rating count, dispersion, peak daily activity and deviation from movie means."""
    return raters.rater_profile(Tables(spark, data_dir).ratings)


def detect_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected bot accounts with the metrics that flagged them."""
    return raters.detect_bots(Tables(spark, data_dir).ratings)
