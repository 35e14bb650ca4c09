"""Parquet tables for the exploratory report. Plotting is left to downstream tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from halfstar.operators import histograms, pivots, profiling, summaries, trends
from halfstar.operators.reshape import union_with_label
from halfstar.operators.sampling import sample_rows
from halfstar.operators.summaries import (
    as_moments,
    group_means,
    roll_up_by_movie,
    roll_up,
)
from halfstar.session import run_concurrently
from halfstar.sources.output import OutputFolder
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import Tables


def write_report(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write all report tables from the stored ``ratings`` and ``movies``.

    ``sections/`` holds the count, mean and standard error per group for eight groupings, which are also returned as
    one table. The other tables go to ``profile/``, ``summaries/``, ``histograms/`` and ``trends/``. The ratings are
    scanned three times, for roll-ups by movie, user and month. Everything except the column profile and the sample is
    derived from these roll-ups.
    """
    tables = Tables(spark, input_folder)
    output = OutputFolder.for_run(
        spark,
        output_folder,
        "report",
        tables.path_of("ratings"),
        tables.path_of("movies"),
    )
    moments = as_moments(tables.ratings)
    movies = tables.movies
    by_movie, by_dimensions, by_user, by_month = _build_roll_ups(moments, movies)
    activity = union_with_label(
        {"movie": by_movie.select("n"), "user": by_user.select("n")}, "kind"
    )

    sections = {
        "all": (by_month.withColumn("everything", lit(None)), "everything"),
        "rating": (by_dimensions, "rating"),
        "movie_id": (by_movie, "movie_id"),
        "user_id": (by_user, "user_id"),
        "release_year": (by_dimensions, "release_year"),
        "age": (by_dimensions, "age"),
        "genres": (by_dimensions, "genres"),
        "month": (by_month, "month_start"),
    }
    builders_by_folder = {
        "trends": {
            "popularity": lambda: trends.popularity_trend(by_movie, movies),
            "age": lambda: trends.age_trend(by_dimensions, movies),
            "month": lambda: trends.monthly_trend(by_month),
        },
        "profile": {
            "columns": lambda: profiling.table_profile(tables.read("ratings"), movies),
            "id_ranges": lambda: profiling.key_profile(by_movie, by_user),
            "distinct_counts": lambda: profiling.distinct_counts(
                by_movie, by_user, movies
            ),
            "sample_pivot": lambda: pivots.pivot_by_title(
                sample_rows(tables.ratings), movies
            ),
        },
        "summaries": {
            "genre_error_bars": lambda: summaries.genre_error_bars(
                by_dimensions, movies
            ),
            "short_genre_error_bars": lambda: summaries.short_genre_error_bars(
                by_dimensions, movies
            ),
            "short_genre_stats": lambda: summaries.short_genre_stats(
                by_dimensions, movies
            ),
            "numeric": lambda: summaries.numeric_summary(by_dimensions, movies),
            "dispersion": lambda: summaries.rating_dispersion(by_month),
            "popularity": lambda: summaries.movie_popularity(by_movie, movies),
        },
        "histograms": {
            "ids": lambda: histograms.id_histograms(by_movie, by_user),
            "rating": lambda: histograms.rating_histogram(by_dimensions),
            "activity": lambda: histograms.activity_histograms(activity),
            "activity_log": lambda: histograms.activity_log_histograms(activity),
        },
        "sections": {
            name: partial(_build_section, *grouping)
            for name, grouping in sections.items()
        },
    }
    write_tasks = [
        partial(output.child(folder).table, name, builder)
        for folder, builders in builders_by_folder.items()
        for name, builder in builders.items()
    ]
    run_concurrently(spark, *write_tasks)
    return union_with_label(
        {name: output.child("sections").read(name) for name in sections}, "section_name"
    )


def _build_roll_ups(moments: DataFrame, movies: DataFrame) -> list[DataFrame]:
    """Roll up moments by movie, by (genres, years, rating), by user and by month. The first two have movie features."""

    def materialize_all(*tables: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            moments.sparkSession, *(partial(materialize, table) for table in tables)
        )

    base_roll_up, by_user, by_month = materialize_all(
        roll_up(moments, "movie_id", "rating_year", "rating"),
        roll_up(moments, "user_id"),
        roll_up(moments, "month_start"),
    )
    enriched = roll_up_by_movie(base_roll_up, movies, "rating_year", "rating")
    by_dimensions = roll_up(
        enriched, "genres", "release_year", "rating_year", "age", "rating"
    )
    return [
        *materialize_all(roll_up_by_movie(base_roll_up, movies), by_dimensions),
        by_user,
        by_month,
    ]


def _build_section(moments: DataFrame, key: str) -> DataFrame:
    return group_means(moments, key).select(
        col(key).cast("string").alias("label"), "n", "mean_rating", "se"
    )


def write_top_movie_matrix(
    ratings: DataFrame, output: OutputFolder, k: int = 10
) -> DataFrame:
    """Write the user-by-movie ``matrix`` of the ``k`` most rated movies, and ``columns``, its column-to-movie map."""
    column_name = format_string("movie_%d", "rank_no").alias("column_name")
    column_mapping = output.table(
        "columns", lambda: pivots.most_rated_movies(ratings, k).select("*", column_name)
    )
    movie_ids = [row.movie_id for row in sorted(column_mapping.collect())]
    return output.table(
        "matrix",
        pivots.rating_matrix(ratings, movie_ids + [None] * (k - len(movie_ids))),
    )
