"""Fixed-memory approximate aggregations, for datasets where exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from halfstar.functions.moments import sum_columns
from halfstar.functions.times import utc_year
from halfstar.operators.joins import count_by_key
from halfstar.operators.reshape import summarize_by_movie_and_user
from halfstar.session import create_local_dataframe

# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%.
LOG2_REGISTERS = 15
MERGE_SHARDS = 256

PERCENTILES = (25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 10_000

HEAVY_HITTER_SHARE = 0.005
BUCKETS_PER_HEAVY_HITTER = 50


def distinct_estimates(
    ratings: DataFrame, log2_registers: int = LOG2_REGISTERS
) -> DataFrame:
    """Count rows and estimate distinct users, movies and user-movie pairs, per ``rating_year`` and overall (null year).

    One scan builds sketches per year. They are merged in two stages, so that no task receives a sketch from every other
    task. The overall row merges all years, so a key that appears in several years is counted once.
    """
    sketch_inputs = {
        "users_estimate": "user_id",
        "movies_estimate": "movie_id",
        "pairs_estimate": xxhash64("user_id", "movie_id"),
    }
    sketch_aggs = [
        hll_sketch_agg(column, log2_registers).alias(name)
        for name, column in sketch_inputs.items()
    ]
    sharded = ratings.select(
        "*",
        utc_year("ts").alias("year"),
        (spark_partition_id() % MERGE_SHARDS).alias("shard"),
    )
    partial_sketches = sharded.groupBy("year", "shard").agg(
        count("*").alias("n"), *sketch_aggs
    )

    exploded = partial_sketches.withColumn(
        "rating_year", explode(array("year", lit(None)))
    )
    default_overall_row = create_local_dataframe(
        ratings.sparkSession, [(None, 0)], "rating_year int, n bigint"
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_inputs
    ]
    by_year = exploded.unionByName(
        default_overall_row, allowMissingColumns=True
    ).groupBy("rating_year")
    return by_year.agg(*sum_columns("n"), *estimates)


def activity_quantiles(
    activity: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate percentiles of rating counts per movie and per user, with relative rank error at most ``1 / accuracy``."""
    estimates = percentile_approx(
        "n", [percentile / 100 for percentile in percentiles], accuracy
    )
    by_kind = activity.groupBy("kind").agg(
        count("*").alias("n_keys"), estimates.alias("estimate")
    )
    exploded = by_kind.withColumn("pct", lit(list(percentiles))).select(
        "kind", "n_keys", inline(arrays_zip("pct", "estimate"))
    )
    return exploded.select("kind", "pct", "n_keys", "estimate")


def find_heavy_hitters(
    ratings: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the movies and users with at least ``min_share`` of all ratings, without counting every key.

    The first scan counts rows in a fixed number of hash buckets; a heavy hitter's bucket always meets the threshold.
    The second scan counts only the keys in those buckets, at most one key in ``BUCKETS_PER_HEAVY_HITTER``, so the
    returned counts are exact.
    """
    bucket = pmod(
        xxhash64("key_id"), lit(math.ceil(BUCKETS_PER_HEAVY_HITTER / min_share))
    )

    def count_heavy_hitters(keyed_df: DataFrame) -> DataFrame:
        bucket_sizes = dict(keyed_df.groupBy(bucket).count().collect())
        total = sum(bucket_sizes.values())
        candidates = keyed_df.filter(
            bucket.isin(
                [
                    bucket_id
                    for bucket_id, size in bucket_sizes.items()
                    if size / total >= min_share
                ]
            )
        )
        return count_by_key(candidates, "key_id").filter(
            try_divide("n", lit(total)) >= min_share
        )

    return summarize_by_movie_and_user(ratings, count_heavy_hitters).withColumnRenamed(
        "n", "n_estimate"
    )
