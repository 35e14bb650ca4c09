"""Tests that splits have exact sizes, preserve all rows, and leave no cold-start users or movies in the test set."""

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import count, count_if, expr, lit, spark_partition_id

from halfstar.operators.splits import covered_split, nested_split, stratified_split
from halfstar.plans.prepare import (
    SplitValidationError,
    checksum_by_movie,
    verify_splits,
    write_splits,
)
from tests.comparison import assert_same_rows


def count_rows_by_stratum(split_df):
    return {
        row[0]: row[1:]
        for row in split_df.groupBy("stratum")
        .agg(count("*"), count_if("is_test"))
        .collect()
    }


@pytest.mark.parametrize("share", [Fraction(1, 4), Fraction(1)])
def test_stratified_split_samples_exact_fraction_per_stratum(odd, share):
    split_df = stratified_split(odd.ratings, seed=5, share=share)
    assert all(
        n_test == math.ceil(n_rows * share)
        for n_rows, n_test in count_rows_by_stratum(split_df).values()
    )
    assert_same_rows(split_df.drop("stratum", "is_test"), odd.ratings)


def test_duplicate_rows_are_split_to_reach_exact_test_size(ratings_of):
    split_df = stratified_split(ratings_of([(1, 1, 4.0)] * 95))
    assert count_rows_by_stratum(split_df) == {1: (95, 10)}
    assert (
        split_df.filter("is_test").select(spark_partition_id()).distinct().count() == 8
    )


def test_hash_ties_are_broken_by_rating(ratings_of):
    split_df = stratified_split(ratings_of([(1, 1, 5.0)] * 28 + [(1, 1, 1.0)] * 2))
    assert sorted(row.rating for row in split_df.filter("is_test").collect()) == [
        1.0,
        1.0,
        5.0,
    ]


def test_interpolated_quartiles_can_leave_a_stratum_empty(ratings_of):
    assert count_rows_by_stratum(
        stratified_split(ratings_of([(1, 1, 1.0), (2, 2, 5.0)]))
    ) == {1: (1, 1), 4: (1, 1)}


def test_split_assignment_does_not_shuffle(stored):
    assert (
        "Exchange"
        not in stratified_split(stored.ratings)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_only_test_set_candidates_are_materialized(spark, stored):
    scratch_files = set(stratified_split(stored.ratings).inputFiles()) - set(
        stored.ratings.inputFiles()
    )
    assert spark.read.parquet(*scratch_files).count() < 0.15 * stored.ratings.count()


def test_stratified_split_rejects_out_of_range_fraction(ratings_of):
    with pytest.raises(ValueError):
        stratified_split(ratings_of([]), share=Fraction(0))


def test_rows_moved_to_train_do_not_count_toward_key_coverage(ratings_of):
    split_df = covered_split(
        ratings_of([(1, 1, 3.0), (2, 2, 3.0)]),
        ratings_of([(1, 2, 4.0), (9, 1, 4.0), (9, 2, 4.0)]),
    )
    labels = {
        (row.user_id, row.movie_id): (row.split_name, row.moved)
        for row in split_df.filter("rating = 4").collect()
    }
    assert labels == {
        (1, 2): ("test", False),
        (9, 1): ("train", True),
        (9, 2): ("train", True),
    }


def test_nested_split_ignores_input_order_and_is_partitioned_by_split_name(
    spark, odd, output
):
    split_df = write_splits(odd.ratings, output)
    verify_splits(split_df, checksum_by_movie(odd.ratings))
    assert_same_rows(nested_split(odd.ratings.repartition(7, "movie_id")), split_df)
    holdout_df = spark.read.parquet(output.path_of("splits/split_name=holdout"))
    assert_same_rows(
        holdout_df, split_df.filter("split_name = 'holdout'").drop("split_name")
    )


def test_verify_splits_detects_duplicated_rows_and_unseen_keys(ratings_of):
    ratings = ratings_of([(1, 1, 3.0), (1, 2, 4.0)])
    checksums = checksum_by_movie(ratings)
    with pytest.raises(SplitValidationError, match="lose or double"):
        verify_splits(
            ratings_of([(1, 1, 3.0)] * 2).withColumn("split_name", lit("train")),
            checksums,
        )
    with pytest.raises(SplitValidationError, match="do not occur in training"):
        verify_splits(
            ratings.withColumn(
                "split_name", expr("if(movie_id = 1, 'train', 'holdout')")
            ),
            checksums,
        )
