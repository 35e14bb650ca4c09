"""Helpers for measuring shuffle and output row counts, and synthetic data for the tests that use them."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, pmod, xxhash64

N_RATINGS = 60_000


def generate_dense_ratings(spark: SparkSession, n_rows: int = N_RATINGS) -> DataFrame:
    """Generate ratings of 300 movies by 400 users over four years."""

    def hash_bucket(seed: int, n_buckets: int):
        return pmod(xxhash64("id", lit(seed)), lit(n_buckets))

    user_id = hash_bucket(1, 400)
    movie_id = hash_bucket(2, 300)
    rating = (1 + user_id % 3 + movie_id % 4 + hash_bucket(3, 5)) / 2
    columns = user_id, movie_id, rating, 10**9 + hash_bucket(4, 4) * 365 * 86400
    return (
        spark.range(n_rows, numPartitions=8)
        .select(*columns)
        .toDF("user_id", "movie_id", "rating", "ts")
    )


def generate_dense_catalog(spark: SparkSession) -> DataFrame:
    """Generate a catalog covering all but ten of the movies in :func:`generate_dense_ratings`."""
    title = format_string("Title (%d)", 1990 + col("id") % 3)
    genres = format_string("Genre %d", col("id") % 2)
    return (
        spark.range(290, numPartitions=1)
        .select("id", title, genres)
        .toDF("movie_id", "title", "genres")
    )


@dataclass
class RowMetrics:
    """Total count of shuffle write records and output records."""

    rows: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[RowMetrics]:
    """Collect row metrics for all Spark jobs in a ``with`` block. The metrics are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = RowMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage_id) is not None:
            stage = store.lastStageAttempt(stage_id)
            metrics.rows += stage.shuffleWriteRecords() + stage.outputRecords()
