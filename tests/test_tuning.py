"""A penalty sweep matches separate fits regardless of batch and block size."""

from functools import partial

import pytest

from halfstar.models import sweep, tuning
from halfstar.queries import evaluation_sql
from halfstar.session import create_local_dataframe
from tests.comparison import assert_matches_sql


def test_small_batch_and_block_sizes_do_not_change_scores(setting, odd, monkeypatch):
    monkeypatch.setattr(
        sweep, "FitMoviesAndUsers", partial(sweep.FitMoviesAndUsers, rows_per_block=10)
    )
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    curve = tuning.score_curve(odd.ratings, odd.validation, odd.movies)
    assert_matches_sql(curve, evaluation_sql.SWEEP_FIVE_FACTOR, odd.folder)


def test_best_score_selects_lowest_penalty_on_ties(ratings_of, movies_of):
    train = ratings_of([(user, movie, 3.5) for user in range(5) for movie in range(4)])
    curve = tuning.score_curve(
        train,
        ratings_of([(1, 1, 1.0), (2, 3, 4.5)]),
        movies_of([(1, "One (1990)", "War")]),
    )
    assert tuning.best_score(curve) == pytest.approx(
        (0.0, 2, ((2.5**2 + 1) / 2) ** 0.5)
    )


def test_best_score_selects_lowest_penalty_when_all_scores_are_null(spark):
    curve = create_local_dataframe(
        spark,
        [(0.2, 0, None), (0.1, 0, None)],
        "lam double, n_scored bigint, rmse double",
    )
    assert tuning.best_score(curve).lam == 0.1


def test_score_curve_rejects_negative_penalties(stored):
    with pytest.raises(ValueError):
        tuning.score_curve(stored.ratings, stored.validation, penalties=[-0.5])
