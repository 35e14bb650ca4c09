"""Incremental updates to stored tables from batches of raw lines and from the rating stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import merge
from halfstar.plans.refresh import MovieEffectStore
from halfstar.sources.output import OutputFolder
from halfstar.sources.tables import FILES_PER_BATCH, Tables
from halfstar.streaming import ratings
from halfstar.streaming.sinks import StreamJob


def merge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming rating lines and return the latest rating per user and movie with its merge outcome."""
    tables = Tables(spark, data_dir)
    output = OutputFolder.scratch(spark, "merge")
    table = merge.open_ratings_table(output.child("current"), tables.ratings)
    return merge.merge_ratings(
        table, tables.read("rating_lines"), output.child("delivery")
    )


def merge_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming movie lines and return the catalog with each movie's merge outcome."""
    tables = Tables(spark, data_dir)
    output = OutputFolder.scratch(spark, "merge")
    table = merge.open_catalog_table(output.child("current"), tables.movies)
    return merge.merge_catalog(
        table, tables.read("movie_lines"), output.child("delivery")
    )


def refresh_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize movie effects from the stored ratings, then update them incrementally from the incoming lines."""
    tables = Tables(spark, data_dir)
    store = MovieEffectStore(OutputFolder.scratch(spark, "movie-effects"))
    store.initialize(tables.ratings)
    store.apply(tables.read("rating_lines"))
    return store.effects()


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int,
    start: Callable[[DataFrame, OutputFolder], StreamJob],
) -> DataFrame:
    stream = Tables(spark, data_dir).stream("ratings", files_per_batch)
    return start(stream, OutputFolder.scratch(spark, "stream")).wait()


def stream_monthly_mean(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Compute the monthly mean rating incrementally from the rating stream."""
    return _run_stream_to_completion(
        spark, data_dir, files_per_batch, ratings.track_monthly_mean
    )


def stream_movie_effects(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Compute each movie's regularized effect incrementally from the rating stream."""
    return _run_stream_to_completion(
        spark, data_dir, files_per_batch, ratings.track_movie_effects
    )


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Track the latest rating per user and movie, handling updates, duplicates and late-arriving ratings."""
    return _run_stream_to_completion(
        spark, data_dir, files_per_batch, ratings.track_latest_ratings
    )


def stream_rating_bursts(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Detect one-minute windows in the rating stream in which a user submitted at least ten ratings."""
    return _run_stream_to_completion(
        spark, data_dir, files_per_batch, ratings.track_bursts
    )
