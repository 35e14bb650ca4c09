"""Tests for joint fit convergence and rank-deficient least squares problems."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from halfstar.models import joint
from halfstar.models.linear import (
    POPULARITY_TERMS,
    least_squares,
    popularity_regression,
)
from halfstar.session import create_local_dataframe


def test_disabling_broadcasts_does_not_change_iteration_history(odd, request):
    def run_initial_iterations():
        fit = joint.fit_jointly(
            odd.ratings, lambda history: len(history) == 3, odd.movies
        )
        return np.array(fit.progress.collect())

    expected = run_initial_iterations()
    request.getfixturevalue("no_broadcasts")
    np.testing.assert_allclose(run_initial_iterations(), expected)


def test_joint_fit_raises_when_not_converged(odd, monkeypatch):
    monkeypatch.setattr(joint, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        joint.fit_jointly(odd.ratings, joint.effects_converged())


def test_constant_ratings_converge_in_zero_iterations(ratings_of):
    fit = joint.fit_jointly(
        ratings_of([(1, 1, 4.0), (2, 1, 4.0)]), joint.loss_converged()
    )
    assert fit.progress.collect() == [(0, 0.0, 0.0)]
    assert {row.effect for row in fit.model.effect_table().collect()} == {0.0}


@pytest.mark.parametrize(
    "second_input", [lambda x: 0.3, lambda x: 2001 - x], ids=["constant", "dependent"]
)
def test_least_squares_returns_no_coefficients_when_rank_deficient(spark, second_input):
    df = create_local_dataframe(
        spark,
        [(x, second_input(x), x % 3) for x in range(1990, 2000)],
        "a double, b double, y double",
    )
    assert least_squares(df, ["a", "b"], "y") == (10, {}, None)


def test_popularity_regression_returns_nulls_when_age_and_release_year_are_collinear(
    odd,
):
    result = popularity_regression(
        odd.ratings.withColumn("ts", lit(10**9)), odd.movies
    ).collect()
    assert [(row.term, row.coefficient, row.rmse) for row in result] == [
        (t, None, None) for t in POPULARITY_TERMS
    ]
