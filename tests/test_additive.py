"""Tests for the one-pass additive model on a hand-computed example and against SQL for different factor orders."""

import pytest
from pyspark.sql.functions import col, when

from halfstar.models.additive import fit_additive
from halfstar.models.effects import FIVE_FACTORS, TWO_FACTORS
from halfstar.queries import common_sql
from tests.comparison import assert_matches_sql, assert_same_rows

TRAIN_ROWS = [
    (1, 1, 5.0),
    (1, 2, 3.0),
    (2, 1, 4.0),
    (2, 3, 1.0),
    (3, 1, 3.0),
    (3, 2, 2.0),
]
TEST_ROWS = [(1, 3, 2.0), (2, 2, 3.0), (3, 3, 0.5)]


@pytest.mark.parametrize(
    "factors",
    [
        ("user_id", "movie_id"),
        ("user_id", "age"),
        ("age", "genres"),
        ("genres", "age", "user_id", "release_year", "movie_id"),
    ],
    ids=",".join,
)
def test_effects_match_sql_for_any_factor_order(odd, factors):
    model_sql = common_sql.model(
        common_sql.RATINGS_WITH_FEATURES, factors, "SELECT CAST(1.5 AS DOUBLE) AS lam"
    )
    expected_sql = (
        f"{model_sql} SELECT * EXCLUDE (lam) FROM {common_sql.effect_table(factors)}"
    )
    assert_matches_sql(
        fit_additive(odd.ratings, factors, odd.movies, 1.5).effect_table(),
        expected_sql,
        odd.folder,
    )


def test_global_mean_uses_centre_on_ratings_even_when_empty(ratings_of):
    model = fit_additive(
        ratings_of(TRAIN_ROWS), ["movie_id"], centre_on=ratings_of([(9, 9, 1.0)])
    )
    assert (model.mu, min(model.effects["movie_id"].collect()).effect) == (1.0, 3.0)
    assert (
        fit_additive(ratings_of(TRAIN_ROWS), ["movie_id"], centre_on=ratings_of([])).mu
        is None
    )


def test_sample_weight_is_equivalent_to_repeated_rows(ratings_of):
    weight = when(col("user_id") == 1, 3).otherwise(1)
    weighted_model = fit_additive(
        ratings_of(TRAIN_ROWS), TWO_FACTORS, penalty=2, weight=weight
    )
    repeated_rows_model = fit_additive(
        ratings_of(TRAIN_ROWS + TRAIN_ROWS[:2] * 2), TWO_FACTORS, penalty=2
    )
    assert_same_rows(weighted_model.effect_table(), repeated_rows_model.effect_table())


def test_small_batch_predictions_unchanged_when_model_exceeds_broadcast_threshold(
    setting, odd, ratings_of
):
    model = fit_additive(odd.ratings, FIVE_FACTORS, odd.movies)
    batch_df = ratings_of(
        [(1, 15, 3.0), (1, 15, 3.0), (None, 16, 3.0), (77, 900, 3.0), (2, 164, 3.0)]
    )
    expected = model.predict_all(batch_df, odd.movies)
    setting("spark.sql.autoBroadcastJoinThreshold", "400")
    assert_same_rows(model.predict_all(batch_df, odd.movies), expected)


@pytest.mark.parametrize(
    "factors, penalty",
    [
        ([], 0),
        (["user_id", "user_id"], 0),
        (["title"], 0),
        (["genres"], 0),
        (["user_id"], -1),
    ],
)
def test_rejects_invalid_factors_or_penalty(ratings_of, factors, penalty):
    with pytest.raises(ValueError):
        fit_additive(ratings_of(TRAIN_ROWS), factors, penalty=penalty)
