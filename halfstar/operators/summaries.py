"""Descriptive statistics of ratings.

Most functions take a table of *moments*: grouping columns with a count ``n``, a ``total`` and a sum of ``squares``.
:func:`as_moments` converts raw ratings to that schema. Any roll-up that retains a function's grouping columns is also
valid input, so a report can aggregate once and derive all its tables from the result. Ratings are always aggregated
by movie before the catalog join, which bounds the number of rows per join key and prevents skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    percentile,
    try_divide,
    when,
)

from halfstar.functions.catalog import SHORT_GENRES_LENGTH, genre_names, is_short_genre
from halfstar.functions.moments import (
    MOMENT_COLUMNS,
    mean,
    standard_deviation,
    standard_error,
    sum_or_zero,
    sum_columns,
    variance,
)
from halfstar.functions.times import nearest_month, utc_year
from halfstar.operators.features import movie_age, movie_features
from halfstar.operators.ranking import with_global_row_number
from halfstar.operators.reshape import union_all
from halfstar.session import create_local_dataframe

# Minimum number of ratings for a genre combination to be charted.
CHART_MIN_RATINGS = 100_000

# Popularity is ratings per year up to CURRENT_YEAR, for movies released in POPULARITY_FIRST_RELEASE or later.
POPULARITY_FIRST_RELEASE = 1960
CURRENT_YEAR = 2009


def as_moments(ratings: DataFrame) -> DataFrame:
    """Convert each valid rating to single-row moments, adding ``rating_year`` and ``month_start`` as grouping keys."""
    return ratings.withColumns(
        {
            "rating_year": utc_year("ts"),
            "month_start": nearest_month("ts"),
            "n": lit(1).cast("bigint"),
            "total": col("rating"),
            "squares": col("rating") * col("rating"),
        }
    )


def roll_up(moments: DataFrame, *keys: str) -> DataFrame:
    """Sum the moment columns, grouped by ``keys``."""
    return moments.groupBy(*keys).agg(*sum_columns(*MOMENT_COLUMNS))


def roll_up_by_movie(moments: DataFrame, movies: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by movie and ``keys`` and join the movie features, adding ``age`` if ``rating_year`` is a key.

    Input that already has the features is returned unchanged.
    """
    if "release_year" in moments.columns:
        return moments
    enriched = roll_up(moments, "movie_id", *keys).join(
        movie_features(movies), "movie_id", "left"
    )
    return (
        enriched.withColumn("age", movie_age(col("rating_year")))
        if "rating_year" in keys
        else enriched
    )


def group_means(moments: DataFrame, *keys: str) -> DataFrame:
    """Return the count ``n``, the ``mean_rating`` and its standard error ``se``, grouped by ``keys``."""
    return roll_up(moments, *keys).select(
        *keys, "n", mean().alias("mean_rating"), standard_error().alias("se")
    )


def rating_distribution(moments: DataFrame) -> DataFrame:
    """Count the occurrences of each rating value."""
    return roll_up(moments, "rating").select("rating", "n")


def rating_dispersion(moments: DataFrame) -> DataFrame:
    """Return one row with the count, sample standard deviation and sample variance of the ratings."""
    return roll_up(moments).select(
        coalesce("n", lit(0)).alias("n"),
        standard_deviation().alias("sd_rating"),
        variance().alias("var_rating"),
    )


def numeric_summary(moments: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the range, exact quartiles and mean of ``rating``, ``release_year`` and ``rating_year`` over all ratings.

    Each column has at most 10,000 distinct values, so the quartiles are computed from value counts instead of a sort.
    """

    def count_values(df: DataFrame, *columns: str) -> DataFrame:
        values = [col(column).cast("double") for column in columns]
        return (
            roll_up(df, *columns)
            .select("n", *values)
            .unpivot("n", list(columns), "column_name", "value")
        )

    placeholders = [
        (0, column, None) for column in ("rating", "release_year", "rating_year")
    ]
    counts = union_all(
        [
            count_values(moments, "rating", "rating_year"),
            count_values(roll_up_by_movie(moments, movies), "release_year"),
            create_local_dataframe(
                moments.sparkSession,
                placeholders,
                "n bigint, column_name string, value double",
            ),
        ]
    )
    non_null_count = sum_or_zero(when(isnotnull("value"), col("n")))
    return counts.groupBy("column_name").agg(
        non_null_count.alias("n"),
        sum_or_zero(when(isnull("value"), col("n"))).alias("n_null"),
        F.min("value").alias("min_value"),
        percentile("value", 0.25, col("n")).alias("q1"),
        percentile("value", 0.5, col("n")).alias("median_value"),
        try_divide(F.sum(col("value") * col("n")), non_null_count).alias("mean_value"),
        percentile("value", 0.75, col("n")).alias("q3"),
        F.max("value").alias("max_value"),
    )


def mean_by_age(moments: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the mean rating by movie age at rating time. Null ages form one group."""
    return group_means(roll_up_by_movie(moments, movies, "rating_year"), "age")


def monthly_mean(moments: DataFrame) -> DataFrame:
    """Return the mean rating by nearest month start. Also supports streaming DataFrames."""
    return group_means(moments, "month_start").drop("se")


def movie_popularity(
    moments: DataFrame,
    movies: DataFrame,
    min_release_year: int = POPULARITY_FIRST_RELEASE,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Return each movie's mean rating and ``rate`` of ratings per year since release (null in the release year)."""
    years_since_release = current_year - col("release_year")
    return (
        roll_up_by_movie(moments, movies)
        .filter(col("release_year") >= min_release_year)
        .select(
            "movie_id",
            "title",
            "n",
            years_since_release.alias("years_out"),
            mean().alias("mean_rating"),
            try_divide("n", years_since_release).alias("rate"),
        )
    )


def error_bars(moments: DataFrame, key: str) -> DataFrame:
    """Return group means with bounds ``lo`` and ``hi`` at two standard errors, ranked by ascending mean."""
    margin = 2 * col("se")
    bars = group_means(moments, key).withColumns(
        {"lo": col("mean_rating") - margin, "hi": col("mean_rating") + margin}
    )
    ranked = with_global_row_number(
        bars, ["mean_rating", asc_nulls_last(key)], "rank_no"
    )
    return ranked.withColumn("rank_no", col("rank_no").cast("int"))


def genre_error_bars(
    moments: DataFrame, movies: DataFrame, min_ratings: int = CHART_MIN_RATINGS
) -> DataFrame:
    """Return error bars for every genre combination; ``charted`` flags those with at least ``min_ratings``."""
    return error_bars(roll_up_by_movie(moments, movies), "genres").withColumn(
        "charted", col("n") >= min_ratings
    )


def short_genre_error_bars(
    moments: DataFrame, movies: DataFrame, length_limit: int = SHORT_GENRES_LENGTH
) -> DataFrame:
    """Return error bars for single genres, approximated as genre strings shorter than ``length_limit`` characters."""
    return error_bars(
        roll_up_by_movie(moments, movies).filter(is_short_genre(below=length_limit)),
        "genres",
    )


def short_genre_counts(
    moments: DataFrame, movies: DataFrame, length_limit: int = SHORT_GENRES_LENGTH
) -> DataFrame:
    """Count the ratings (``n``) and rated movies per single genre."""
    single_genre = roll_up_by_movie(moments, movies).filter(
        is_short_genre(below=length_limit)
    )
    return single_genre.groupBy("genres").agg(
        *sum_columns("n"), count("*").alias("n_movies")
    )


def short_genre_stats(
    moments: DataFrame, movies: DataFrame, length_limit: int = SHORT_GENRES_LENGTH
) -> DataFrame:
    """Return one row with the count, mean, exact median and dispersion of all ratings of single-genre movies."""
    by_rating = roll_up(
        roll_up_by_movie(moments, movies, "rating").filter(
            is_short_genre(below=length_limit)
        ),
        "rating",
    )
    overall = by_rating.agg(
        *sum_columns(*MOMENT_COLUMNS),
        percentile("rating", 0.5, col("n")).alias("median_rating"),
    )
    return overall.select(
        coalesce("n", lit(0)).alias("n"),
        mean().alias("mean_rating"),
        "median_rating",
        standard_deviation().alias("sd_rating"),
        variance().alias("var_rating"),
    )


def genre_name_stats(moments: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings, movies and combinations by genre name. Each combination is exploded once, not per rating."""
    by_movie = roll_up_by_movie(moments, movies)
    combinations = by_movie.groupBy("genres").agg(
        *sum_columns("n", "total"), count("*").alias("n_movies")
    )
    exploded = combinations.withColumn("genre", explode(genre_names()))
    totals = exploded.groupBy("genre").agg(
        *sum_columns("n", "total", "n_movies"), count("*").alias("n_combinations")
    )
    return totals.select(
        "genre", "n", mean().alias("mean_rating"), "n_movies", "n_combinations"
    )
