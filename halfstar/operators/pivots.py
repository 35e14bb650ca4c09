"""Pivots of the user-by-movie matrix. The full matrix is far too sparse to pivot, so each covers only a few movies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, desc, lit, when

from halfstar.operators.features import join_catalog_filtered, movie_features
from halfstar.operators.joins import count_by_key
from halfstar.operators.ranking import top_k_rows

MISSING_TITLE = "NA"


def most_rated_movies(ratings: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most rated movies as ``rank_no``, ``movie_id`` and ``n``, breaking ties by ascending id."""
    return top_k_rows(count_by_key(ratings, "movie_id"), [desc("n"), "movie_id"], k)


def rating_matrix(ratings: DataFrame, movie_ids: Sequence[int | None]) -> DataFrame:
    """Pivot to one row per user who rated any of the movies, with mean ratings in ``movie_1``, ``movie_2``, ...

    Each column's metadata records its ``movie_id``; ``None`` gives an all-null column. The id filter is pushed down to
    the scan.
    """
    rating_aggs = [
        avg(when(col("movie_id") == lit(movie_id), col("rating"))).alias(
            f"movie_{position}",
            metadata={} if movie_id is None else {"movie_id": movie_id},
        )
        for position, movie_id in enumerate(movie_ids, start=1)
    ]
    non_null_ids = [movie_id for movie_id in movie_ids if movie_id is not None]
    return (
        ratings.filter(col("movie_id").isin(non_null_ids))
        .groupBy("user_id")
        .agg(*rating_aggs)
    )


def pivot_by_title(sample: DataFrame, movies: DataFrame) -> DataFrame:
    """Pivot a small sample to one row per user, with the sample's sorted ``titles`` and the user's mean for each.

    Titles are data and make poor column names, so the means are stored in an array ``cells`` aligned with ``titles``.
    """
    with_titles = join_catalog_filtered(sample, movie_features(movies)).fillna(
        {"title": MISSING_TITLE}
    )
    titles = sorted({row.title for row in with_titles.select("title").collect()})
    rating_aggs = [avg(when(col("title") == title, col("rating"))) for title in titles]
    return with_titles.groupBy("user_id").agg(
        lit(titles).cast("array<string>").alias("titles"),
        array(*rating_aggs).cast("array<double>").alias("cells"),
    )
