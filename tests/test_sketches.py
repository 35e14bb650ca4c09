"""Tests that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from halfstar.functions.times import utc_year
from halfstar.operators import sketches
from halfstar.operators.profiling import key_activity


@pytest.fixture(scope="module")
def large_log(spark):
    """Return ratings with enough distinct keys to force approximation, a long tail of movies and one hot user ID."""
    return spark.range(400_000, numPartitions=8).select(
        when(col("id") % 3 == 0, 1)
        .otherwise(xxhash64(col("id") % 100_000))
        .alias("user_id"),
        floor(F.pow(50_000.0, pmod(F.hash("id"), lit(10**6)) / 10**6)).alias(
            "movie_id"
        ),
        lit(3.0).alias("rating"),
        (10**9 + col("id") * 300).alias("ts"),
    )


def test_yearly_and_overall_distinct_estimates_are_within_tolerance(large_log):
    exact = large_log.rollup(utc_year("ts")).agg(
        count("*"),
        count_distinct("user_id"),
        count_distinct("movie_id"),
        count_distinct("user_id", "movie_id"),
    )
    estimates_by_year = {
        row[0]: row[1:] for row in sketches.distinct_estimates(large_log).collect()
    }
    for year, row_count, *distinct_counts in exact.collect():
        assert estimates_by_year[year][0] == row_count
        np.testing.assert_allclose(
            estimates_by_year.pop(year)[1:], distinct_counts, rtol=0.03
        )
    assert not estimates_by_year


def test_distinct_estimates_returns_only_total_row_for_empty_input(large_log):
    assert sketches.distinct_estimates(large_log.limit(0)).collect() == [
        (None, 0, 0, 0, 0)
    ]


def test_activity_quantiles_are_within_rank_error_bound(large_log):
    activity = key_activity(large_log)
    counts_by_kind = activity.toArrow().to_pandas().groupby("kind").n
    estimates = sketches.activity_quantiles(activity).collect()
    assert len(estimates) == 10
    for kind, percentile, n_keys, estimate in estimates:
        counts = counts_by_kind.get_group(kind)
        assert n_keys == len(counts)
        assert 100 * (counts < estimate).mean() <= percentile + 0.05
        assert 100 * (counts <= estimate).mean() >= percentile - 0.05


def test_heavy_hitters_are_found_with_exact_counts(large_log):
    expected = key_activity(large_log).where(col("n") >= 2000)
    assert sorted(sketches.find_heavy_hitters(large_log).collect()) == sorted(
        expected.collect()
    )
