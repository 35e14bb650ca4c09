"""Movie catalog joins and derived features for reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, length, timestamp_seconds

from halfstar.functions.catalog import clean_title, release_year
from halfstar.functions.times import nearest_month, utc_year
from halfstar.operators.joins import lookup_join, prefilter_lookup_table


def movie_features(movies: DataFrame) -> DataFrame:
    """Return the catalog with the year split out of each title into a ``release_year`` column."""
    return movies.select(
        "movie_id",
        clean_title().alias("title"),
        "genres",
        release_year().alias("release_year"),
    )


def movie_age(rating_year: Column) -> Column:
    """Return the years from ``release_year`` to ``rating_year``; negative if the movie was rated before its release."""
    return rating_year - col("release_year")


def join_catalog(
    df: DataFrame, movies: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Left-join the catalog to a DataFrame of any size. Catalog columns are null for unmatched movies.

    Pass per-movie row ``counts`` to avoid an extra scan for hot key detection.
    """
    return lookup_join(
        df, "movie_id", prefilter_lookup_table(movies, df, "movie_id"), counts=counts
    )


def join_catalog_filtered(small_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join the catalog to a small DataFrame, such as a top-k result or a sample.

    Its movie ids are pushed down to the catalog scan, so only matching entries are read and broadcast.
    """
    movie_ids = [row.movie_id for row in small_df.select("movie_id").collect()]
    matching_movies = movies.filter(col("movie_id").isin(movie_ids))
    catalog_columns = [column for column in movies.columns if column != "movie_id"]
    return small_df.join(broadcast(matching_movies), "movie_id", "left").select(
        *small_df.columns, *catalog_columns
    )


def with_features(
    ratings: DataFrame, movies: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Add ``title`` (without its year), ``genres``, ``release_year``, ``rated_at`` and ``age`` to valid ratings."""
    time_features = {
        "rated_at": timestamp_seconds("ts"),
        "age": movie_age(utc_year("ts")),
    }
    return join_catalog(ratings, movie_features(movies), counts).withColumns(
        time_features
    )


def with_report_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the :func:`with_features` columns, plus ``genres_length`` and ``month_start`` for reports."""
    return with_features(ratings, movies).select(
        *ratings.columns,
        "title",
        "genres",
        length("genres").alias("genres_length"),
        "release_year",
        "rated_at",
        "age",
        nearest_month("ts").alias("month_start"),
    )


def rated_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``title`` and ``release_year`` for every rated movie; both are null if it is missing from the catalog."""
    return (
        ratings.select("movie_id")
        .distinct()
        .join(movie_features(movies).drop("genres"), "movie_id", "left")
    )
