"""Standalone queries for the exploratory report's statistics, histograms and trend lines."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import histograms, summaries, trends
from halfstar.operators.profiling import key_activity
from halfstar.plans.report import write_report
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import Tables


def _load_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.as_moments(Tables(spark, data_dir).ratings)


def _load_moments_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_moments(spark, data_dir), Tables(spark, data_dir).movies


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report and return the count, mean and standard error for each group in each section."""
    return write_report(spark, data_dir, new_scratch_path(spark, "report"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, exact quartiles and mean of rating, release year and rating year."""
    return summaries.numeric_summary(*_load_moments_and_movies(spark, data_dir))


def rating_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation and variance of the ratings."""
    return summaries.rating_dispersion(_load_moments(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value."""
    return summaries.rating_distribution(_load_moments(spark, data_dir))


def genre_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genre combinations by mean rating, with error bars, and flag those with enough ratings to chart."""
    return summaries.genre_error_bars(*_load_moments_and_movies(spark, data_dir))


def short_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and movies per genre for single-genre movies."""
    return summaries.short_genre_counts(*_load_moments_and_movies(spark, data_dir))


def short_genre_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank single genres by mean rating, with error bars."""
    return summaries.short_genre_error_bars(*_load_moments_and_movies(spark, data_dir))


def short_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and dispersion of all ratings of single-genre movies."""
    return summaries.short_genre_stats(*_load_moments_and_movies(spark, data_dir))


def genre_name_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics for each individual genre across all movies that include it."""
    return summaries.genre_name_stats(*_load_moments_and_movies(spark, data_dir))


def mean_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by movie age at rating time."""
    return summaries.mean_by_age(*_load_moments_and_movies(spark, data_dir))


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per month, rounding timestamps to the nearest month start."""
    return summaries.monthly_mean(_load_moments(spark, data_dir))


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings per year since release and mean rating for movies released in 1960 or later."""
    return summaries.movie_popularity(*_load_moments_and_movies(spark, data_dir))


def id_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie ID bin and per user ID bin."""
    moments = _load_moments(spark, data_dir)
    return histograms.id_histograms(moments, moments)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of ratings with 30 equal-width bins."""
    return histograms.rating_histogram(_load_moments(spark, data_dir))


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of rating counts per movie and per user with 75 equal-width bins."""
    return histograms.activity_histograms(key_activity(Tables(spark, data_dir).ratings))


def activity_log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of rating counts per movie and per user with logarithmic bins."""
    return histograms.activity_log_histograms(
        key_activity(Tables(spark, data_dir).ratings)
    )


def age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend of mean rating by movie age, with standard errors."""
    return trends.age_trend(*_load_moments_and_movies(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend of monthly mean rating, with standard errors."""
    return trends.monthly_trend(_load_moments(spark, data_dir))


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend of mean movie rating against ratings per year, with standard errors."""
    return trends.popularity_trend(*_load_moments_and_movies(spark, data_dir))
