"""Tiled joins match plain joins, and jobs that use tiling shuffle the ratings only once."""

import re

import pytest
from pyspark.sql.functions import col, lit, nullif

from halfstar.models import backtest, discounting
from halfstar.models.additive import fit_additive
from halfstar.models.effects import (
    CATALOG_FACTORS,
    FIVE_FACTORS,
    MOVIE,
    TWO_FACTORS,
    USER,
    aggregate_residuals,
)
from halfstar.operators import joins
from tests.comparison import assert_same_rows, assert_same_table
from tests.traffic import (
    N_RATINGS,
    generate_dense_catalog,
    generate_dense_ratings,
    measured,
)

# A broadcast threshold large enough for the two-genre tables but too small for any user or movie table.
GENRES_ONLY_SIZE = "2k"


@pytest.fixture
def ratings(spark):
    return generate_dense_ratings(spark)


@pytest.fixture
def few(spark):
    return generate_dense_ratings(spark, 500)


@pytest.fixture
def movies(spark):
    return generate_dense_catalog(spark)


@pytest.fixture
def moves_per_rating(spark, broadcast_limit):
    """Measure a job's shuffled or written rows per rating with broadcasts disabled, asserting its result is unchanged."""

    def run(job, threshold="-1"):
        expected = job().toArrow()
        broadcast_limit(threshold)
        with measured(spark) as metrics:
            assert_same_table(job().toArrow(), expected)
        return metrics.rows / N_RATINGS

    return run


@pytest.mark.parametrize("how", ["left", "inner"])
def test_tiled_lookup_joins_match_plain_joins(spark, ratings, no_broadcasts, how):
    df = ratings.withColumn(MOVIE, nullif(col(MOVIE), lit(7)))
    users_df, movies_df = (
        spark.range(250).selectExpr(f"int(id) AS {key}", f"id * 2 AS of_{key}")
        for key in (USER, MOVIE)
    )
    with joins.tiled(df, TWO_FACTORS) as tiled_df:
        assert joins.TILE_COL in tiled_df.columns
        result = joins.lookup_join(
            joins.lookup_join(tiled_df, USER, users_df, how=how),
            MOVIE,
            movies_df,
            how=how,
        ).drop(joins.TILE_COL)
        assert_same_rows(
            result,
            df.join(users_df, USER, how)
            .join(movies_df, MOVIE, how)
            .select(*result.columns),
        )


def test_skewed_key_pair_is_salted_instead_of_tiled(ratings, no_broadcasts):
    hot_pair_df = ratings.withColumns(dict.fromkeys(TWO_FACTORS, lit(1)))
    with joins.tiled(
        ratings.union(hot_pair_df).union(hot_pair_df).union(hot_pair_df), TWO_FACTORS
    ) as result:
        assert joins.TILE_COL not in result.columns


def test_five_factor_predictions_shuffle_ratings_once(
    ratings, few, movies, moves_per_rating
):
    assert (
        moves_per_rating(
            lambda: fit_additive(ratings, FIVE_FACTORS, movies).predict(few, movies)
        )
        < 1.5
    )


def test_backtest_shuffles_ratings_once(ratings, movies, moves_per_rating):
    assert moves_per_rating(lambda: backtest.backtest_by_year(ratings, movies)) < 1.5


def test_unweighted_and_downweighted_fits_share_one_shuffle(
    spark, ratings, few, movies, moves_per_rating
):
    suspicious_users = spark.range(20).toDF(USER)
    assert (
        moves_per_rating(
            lambda: discounting.compare_downweighting(
                ratings, few, suspicious_users, movies
            )
        )
        < 2
    )


def test_prediction_explanations_shuffle_ratings_once(
    ratings, few, movies, moves_per_rating
):
    assert (
        moves_per_rating(
            lambda: fit_additive(ratings, FIVE_FACTORS, movies, 3).explain(few, movies)
        )
        < 1.5
    )


@pytest.mark.parametrize("cores", [8, 12])
def test_tile_count_matches_default_parallelism(
    spark, ratings, no_broadcasts, monkeypatch, cores
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    with joins.tiled(ratings, TWO_FACTORS) as tiled_df:
        assert tiled_df.select(joins.TILE_COL).distinct().count() == cores


def test_band_counts_respect_size_limit_and_scale_per_key():
    assert joins.choose_band_counts([1150, 30], per_band=100, cores=12) == (12, 2)


def test_per_tile_yearly_aggregates_are_shuffled_once(
    spark, ratings, movies, no_broadcasts
):
    groups_df = ratings.selectExpr(
        *TWO_FACTORS, "1990 + user_id % 20 AS rating_year", "1 AS n", "rating AS total"
    )
    with joins.tiled(groups_df, TWO_FACTORS) as tiled_df:
        n_aggregates = (
            tiled_df.select(joins.TILE_COL, MOVIE, "rating_year").distinct().count()
        )
        with measured(spark) as metrics:
            residuals = aggregate_residuals(
                tiled_df, {}, CATALOG_FACTORS, movies
            ).toArrow()
    assert_same_table(
        residuals, aggregate_residuals(groups_df, {}, CATALOG_FACTORS, movies).toArrow()
    )
    assert metrics.rows < n_aggregates + 2000


def test_hot_keys_are_found_without_shuffling_every_key(spark):
    df = spark.range(N_RATINGS, numPartitions=4).selectExpr(
        "if(id % 10 = 0, -1, id) AS user_id", "id AS movie_id"
    )
    with measured(spark) as metrics:
        hot_keys = joins.find_hot_keys_by_column(df, *TWO_FACTORS)
    assert [row[USER] for row in hot_keys[USER].collect()] == [-1]
    assert hot_keys[MOVIE].isEmpty()
    assert metrics.rows < N_RATINGS / 10


def test_explain_does_not_shuffle_movie_attributes_with_ratings(
    few, movies, no_broadcasts, capsys
):
    model = fit_additive(few, [*TWO_FACTORS, "age", "release_year"], movies, 3)
    model.explain(few, movies).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*\bts#.*)", capsys.readouterr().out
    )
    assert len(exchange_inputs) == 2
    assert not any(
        name in columns
        for columns in exchange_inputs
        for name in ("genres", "movie_effect", "age_effect")
    )
