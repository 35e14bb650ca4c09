"""Preparation of train, validation and holdout tables from ratings or raw lines."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
    xxhash64,
)

from halfstar.functions.moments import sum_columns
from halfstar.operators.features import with_features
from halfstar.operators.splits import SPLIT_NAMES, TRAIN, nested_split
from halfstar.plans.ingest import ingest_movies, ingest_ratings
from halfstar.schema import RATING_COLUMNS
from halfstar.session import run_concurrently
from halfstar.sources.output import OutputFolder
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import Tables


class SplitValidationError(RuntimeError):
    """Raised when the splits fail validation and must not be used."""


class Splits(NamedTuple):
    """The valid ratings in each of the three splits, plus the corresponding movie catalog."""

    train: DataFrame
    validation: DataFrame
    holdout: DataFrame
    movies: DataFrame

    @property
    def development(self) -> DataFrame:
        """The union of the train and validation splits."""
        return self.train.unionByName(self.validation)

    @classmethod
    def stored(cls, tables: Tables) -> "Splits":
        """Load splits that are already stored as separate tables."""
        return cls(tables.ratings, tables.validation, tables.holdout, tables.movies)


def write_splits(ratings: DataFrame, output: OutputFolder) -> DataFrame:
    """Split valid ratings and write them as ``splits``, partitioned by ``split_name`` to allow partition pruning."""
    return output.table(
        "splits", lambda: nested_split(ratings), partition_by=["split_name"]
    )


def prepare_splits(
    rating_lines: DataFrame, movie_lines: DataFrame, output: OutputFolder
) -> Splits:
    """Ingest raw lines, split the ratings, and write each split with its features to its own table.

    The splits are written in a single pass and published only after the written data passes validation.
    """
    ratings, movies = run_concurrently(
        output.spark,
        lambda: ingest_ratings(rating_lines, output).table,
        lambda: ingest_movies(movie_lines, output).table,
    )
    get_checksums = cache(lambda: materialize(checksum_by_movie(ratings)))
    tables = output.tables(
        dict.fromkeys(SPLIT_NAMES, ["*"]),
        lambda: with_features(nested_split(ratings), movies, counts=get_checksums()),
        array_position(lit(list(SPLIT_NAMES)), col("split_name")) - 1,
        check=lambda written: verify_splits(written, get_checksums()),
    )
    return Splits(*tables, movies)


def checksum_by_movie(ratings: DataFrame) -> DataFrame:
    """Return each movie's rating count ``n`` and the sum of its 64-bit row hashes as ``checksum``."""
    return ratings.groupBy("movie_id").agg(*_checksum_aggregates())


def verify_splits(splits_df: DataFrame, checksums: DataFrame) -> None:
    """Check in a single pass that the splits match the source ratings and that training covers every user and movie.

    ``checksums`` comes from :func:`checksum_by_movie`. Raises :class:`SplitValidationError` if either check fails.
    """
    exploded = splits_df.select(
        "*", posexplode(array("movie_id", "user_id")).alias("kind", "key_id")
    )
    key_stats = exploded.groupBy("kind", "key_id").agg(
        *_checksum_aggregates(), bool_or(col("split_name") == TRAIN).alias("trained")
    )
    movie_sums = (
        F.sum(when(col("kind") == 0, col(name))) for name in ("n", "checksum")
    )
    expected_df = checksums.agg(*sum_columns("n", "checksum"))
    actual_df = key_stats.agg(*movie_sums, count_if(~col("trained")))

    expected, (*actual, num_uncovered) = run_concurrently(
        checksums.sparkSession, expected_df.first, actual_df.first
    )
    if list(expected) != actual:
        raise SplitValidationError(
            f"the splits lose or double rows: expected {expected}, found {actual}"
        )
    if num_uncovered:
        raise SplitValidationError(
            f"{num_uncovered} users or movies of the test splits do not occur in training"
        )


def _checksum_aggregates() -> tuple[Column, Column]:
    return count("*").alias("n"), F.sum(
        xxhash64(*RATING_COLUMNS).cast("decimal(28, 0)")
    ).alias("checksum")
