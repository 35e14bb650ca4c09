"""Tests that joint fits shuffle vector blocks rather than individual coefficients."""

import numpy as np
import pytest

from halfstar.models import conjugate_gradient, joint
from halfstar.models.additive import fit_additive
from halfstar.models.effects import (
    AGE,
    FIVE_FACTORS,
    GENRES,
    TWO_FACTORS,
    effect_column,
)
from tests.traffic import generate_dense_catalog, generate_dense_ratings, measured


def test_iteration_shuffles_far_fewer_rows_than_coefficients(spark):
    def count_shuffled_rows(num_iterations):
        with measured(spark) as metrics:
            joint.fit_jointly(
                generate_dense_ratings(spark),
                lambda history: len(history) == num_iterations,
            )
        return metrics.rows

    assert count_shuffled_rows(2) - count_shuffled_rows(1) < 700 / 10


def test_block_size_and_tile_splitting_do_not_change_iteration_history(
    spark, monkeypatch
):
    def run_initial_iterations():
        fit = joint.fit_jointly(
            generate_dense_ratings(spark),
            lambda history: len(history) == 3,
            generate_dense_catalog(spark),
        )
        return np.array(fit.progress.collect())

    expected = run_initial_iterations()
    monkeypatch.setattr(conjugate_gradient, "MAX_BLOCK_UNKNOWNS", 200)
    monkeypatch.setattr(conjugate_gradient, "TERMS_PER_TASK", 10_000)
    np.testing.assert_allclose(run_initial_iterations(), expected)


@pytest.mark.parametrize("factors", [FIVE_FACTORS, TWO_FACTORS, (GENRES, AGE)])
def test_excess_loss_bound_matches_scaled_squared_residuals_of_normal_equations(
    spark, factors
):
    ratings = generate_dense_ratings(spark, 3000)
    movies = generate_dense_catalog(spark)
    model = fit_additive(ratings, factors, movies, penalty=3)
    pdf = model.explain(ratings, movies).toArrow().to_pandas()
    pdf["error"] = (
        pdf.rating - model.mu - pdf[list(map(effect_column, factors))].sum(axis=1)
    )
    expected = 0.0
    for factor in factors:
        by_level = pdf.groupby(factor, dropna=False)
        expected += (
            (by_level.error.sum() - 3 * by_level[effect_column(factor)].first()) ** 2
        ).sum() / 3
    assert joint.excess_loss_bound(model, ratings, movies) == pytest.approx(expected)
