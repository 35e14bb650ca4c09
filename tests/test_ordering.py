"""Tests for ranking, selection by rank, and sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, shiftleft, when

from halfstar.operators.pivots import pivot_by_title
from halfstar.operators.ranking import (
    quantize_score,
    with_global_row_number,
    top_k_rows,
)
from halfstar.operators.sampling import sample_rows
from halfstar.operators.selection import top_level_bucket, select_rows_by_rank
from halfstar.queries import profiling
from halfstar.session import create_local_dataframe


def test_global_row_numbers_are_consecutive_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5000).withColumn("score", col("id") % 3)
    numbered = with_global_row_number(df, [desc("score"), "id"], "place")
    assert len(numbered.inputFiles()) > 1
    sorted_rows = sorted(numbered.collect(), key=lambda row: (-row.score, row.id))
    assert [row.place for row in sorted_rows] == list(range(1, 5001))


def test_scores_within_floating_point_error_are_tied(spark):
    scores = create_local_dataframe(
        spark,
        [(2, 0.1 + 0.2), (1, 0.3), (3, 0.300000002), (4, 0.0)],
        "id int, score double",
    )
    ranked = top_k_rows(scores, [quantize_score("score").desc(), "id"], 3)
    assert [(row.rank_no, row.id) for row in ranked.collect()] == [
        (1, 3),
        (2, 1),
        (3, 2),
    ]


@pytest.mark.parametrize("max_rows_in_memory", [1, 50, 10_000])
def test_select_rows_by_rank_matches_full_sort(spark, max_rows_in_memory):
    df = spark.range(3000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 700).alias("value")
    )
    # Use few distinct high-order bits and many duplicate keys to exercise every refinement step.
    sort_key = (
        shiftleft(col("value") % 3, 40)
        + shiftleft(col("value") % 7, 20)
        + col("value") % 11
    )
    sorted_values = [row.value for row in df.orderBy(sort_key, -col("value")).collect()]
    ranks = [1, 2, 999, 1000, 1017, 1500, 2999, 3000]
    bucket_sizes = dict(df.groupBy(top_level_bucket(sort_key)).count().collect())
    results = select_rows_by_rank(
        df, sort_key, ranks, bucket_sizes, -col("value"), max_rows_in_memory
    )
    assert [result.row for result in results] == [
        (sorted_values[rank - 1],) for rank in ranks
    ]


def test_sample_depends_on_seed_but_not_row_order(stored):
    sample = sorted(sample_rows(stored.ratings).collect())
    assert len(sample) == 10
    assert not Counter(sample) - Counter(stored.ratings.collect())
    assert sorted(sample_rows(stored.ratings.repartition(5, "ts")).collect()) == sample
    assert sorted(sample_rows(stored.ratings, seed=2).collect()) != sample


def test_sample_returns_all_rows_when_input_is_smaller_than_sample_size(ratings_of):
    ratings = ratings_of([(1, 1, 3.0)] * 3 + [(2, 2, 1.0)])
    assert sorted(sample_rows(ratings).collect()) == sorted(ratings.collect())
    assert sample_rows(ratings.limit(0)).count() == 0


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(20_000).select(
        when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("value")
    )
    sampled_values = [row.value for row in sample_rows(df, size=400).collect()]
    assert 160 < sampled_values.count(0) < 240


def test_pivot_averages_ratings_for_duplicate_titles(ratings_of, movies_of):
    sample = ratings_of([(1, 1, 2.0), (1, 2, 5.0), (2, 3, 1.0), (2, 9, 4.0)])
    movies = movies_of(
        [(1, "a.`b` (1990)", ""), (2, "a.`b` (2001)", ""), (3, "A.`B` (1990)", "")]
    )
    titles = ["A.`B`", "NA", "a.`b`"]
    expected = [(1, titles, [None, None, 3.5]), (2, titles, [1.0, 4.0, None])]
    assert sorted(pivot_by_title(sample, movies).collect()) == expected


def test_non_null_pivot_cells_match_sampled_ratings(spark, odd_dir):
    sample = profiling.sample_ratings(spark, odd_dir).collect()
    non_null_cells = {
        (row.user_id, title)
        for row in profiling.sample_pivot(spark, odd_dir).collect()
        for title, cell in zip(row.titles, row.cells, strict=True)
        if cell is not None
    }
    assert non_null_cells == {
        (row.user_id, "NA" if row.title is None else row.title[:-7]) for row in sample
    }
