"""Deduplication of logs to the latest record per key, and change detection for upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct, when

from halfstar.functions.ratings import unpack_recency_key, pack_recency_key
from halfstar.schema import MOVIE_COLUMNS, RATING_COLUMNS

RATING_KEY = ("user_id", "movie_id")
MOVIE_KEY = ("movie_id",)

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating and row count ``n`` per user and movie. Timestamp ties use the higher rating."""
    return combine_latest_ratings(ratings.withColumn("n", lit(1)))


def combine_latest_ratings(results: DataFrame) -> DataFrame:
    """Merge the unioned :func:`latest_ratings` results of several logs, keeping the latest rating and summing ``n``."""
    latest_by_key = results.groupBy(*RATING_KEY).agg(
        F.max(pack_recency_key()).alias("latest"), F.sum("n").alias("n")
    )
    return latest_by_key.select(*RATING_KEY, *unpack_recency_key("latest"), "n")


def latest_movies(entries: DataFrame) -> DataFrame:
    """Deduplicate catalog entries, keeping the record with the highest ``line_id`` for each movie."""
    latest = max_by(struct("title", "genres"), "line_id").alias("latest")
    return entries.groupBy(*MOVIE_KEY).agg(latest).select(*MOVIE_KEY, "latest.*")


def rating_changes(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the incoming ratings to upsert into ``current``, with ``outcome`` set to ``inserted`` or ``updated``.

    An incoming rating overwrites a stored rating with the same timestamp, but never a newer one.
    """
    stored = current.select(
        *RATING_KEY, col("rating").alias("stored_rating"), col("ts").alias("stored_ts")
    )
    joined = latest_ratings(delivered).join(stored, list(RATING_KEY), "left")
    is_correction = (col("ts") == col("stored_ts")) & (
        col("rating") != col("stored_rating")
    )
    outcome = when(isnull("stored_ts"), INSERTED).when(
        (col("ts") > col("stored_ts")) | is_correction, UPDATED
    )
    return joined.select(*RATING_COLUMNS, outcome.alias("outcome")).filter(
        isnotnull("outcome")
    )


def catalog_changes(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the incoming movies to upsert into ``current``, with ``outcome`` set to ``inserted`` or ``updated``."""
    attributes = struct("title", "genres")
    joined = delivered.join(
        current.select(*MOVIE_KEY, attributes.alias("stored")), list(MOVIE_KEY), "left"
    )
    outcome = when(isnull("stored"), INSERTED).when(
        ~attributes.eqNullSafe(col("stored")), UPDATED
    )
    return joined.select(*MOVIE_COLUMNS, outcome.alias("outcome")).filter(
        isnotnull("outcome")
    )
