"""Tests comparing recommendations with brute-force scoring for users who have rated many top-ranked movies."""

import pytest

from halfstar.models.additive import fit_additive
from halfstar.models.effects import TWO_FACTORS
from halfstar.models.recommend import CANDIDATE_MARGIN, top_k_unrated, recommend
from halfstar.session import create_local_dataframe

MOVIE_IDS = range(4 * CANDIDATE_MARGIN + 5)
RATED_MOVIES_BY_USER = {
    1: MOVIE_IDS,
    2: MOVIE_IDS[:-3],
    3: MOVIE_IDS[:CANDIDATE_MARGIN],
    4: [movie for movie in MOVIE_IDS if movie % 31],
    5: MOVIE_IDS[1 : CANDIDATE_MARGIN - 8],
    6: [
        movie
        for movie in MOVIE_IDS
        if movie // CANDIDATE_MARGIN != 2 and movie != CANDIDATE_MARGIN - 1
    ],
    7: MOVIE_IDS[-1:],
}


@pytest.mark.parametrize("k", [10, 100])
def test_recommendations_match_brute_force_for_any_history_size(
    ratings_of, movies_of, k
):
    ratings = ratings_of(
        [
            (user, movie, 5 - movie // 30 / 2)
            for user, rated in RATED_MOVIES_BY_USER.items()
            for movie in rated
        ]
    )
    model = fit_additive(ratings, TWO_FACTORS)
    movie_effects, user_effects = (
        {row[0]: row.effect for row in model.effects[key].collect()}
        for key in TWO_FACTORS
    )

    expected = {}
    for user, rated in RATED_MOVIES_BY_USER.items():
        unrated = sorted(
            set(MOVIE_IDS) - set(rated),
            key=lambda movie: (-round(movie_effects[movie], 9), movie),
        )
        for rank, movie in enumerate(unrated[:k], start=1):
            expected[user, rank, movie] = (
                model.mu + movie_effects[movie] + user_effects[user]
            )

    recommendations = recommend(model, ratings, movies_of([]), k).collect()
    assert len(recommendations) == len(expected)
    assert {row[:3]: row.prediction for row in recommendations} == pytest.approx(
        expected
    )


def test_near_ties_at_top_k_cutoff_use_per_user_rounded_scores(spark, ratings_of):
    scores = {movie: 1.0 for movie in range(1000, 1009)}
    scores |= {
        movie: 0.5 + (3e-10, 7e-10, 1.3e-9, 4e-9)[movie // 100] for movie in range(302)
    }
    rated = {
        1: [],
        2: [300, 301],
        3: range(200, 302),
        4: range(200, 302),
        5: range(95, 1005),
        6: [0, 1000, 1001, 1002],
    }
    user_effects = {1: 0.0, 2: 4e-10, 3: 4e-10, 4: 0.0, 5: 1e-10, 6: 1.5e-10}

    expected = []
    for user, effect in user_effects.items():
        unrated = sorted(
            scores.keys() - rated[user],
            key=lambda movie: (-round(scores[movie] + effect, 9), movie),
        )
        expected += [
            (user, rank, movie) for rank, movie in enumerate(unrated[:10], start=1)
        ]
    assert {(3, 10, 0), (4, 10, 100)} < set(expected)

    recommendations = top_k_unrated(
        create_local_dataframe(spark, scores.items(), "movie_id bigint, score double"),
        create_local_dataframe(
            spark, user_effects.items(), "user_id bigint, effect double"
        ),
        ratings_of(
            [(user, movie, 3.0) for user, movies in rated.items() for movie in movies]
        ),
        k=10,
    )
    assert sorted(row[:3] for row in recommendations.collect()) == expected


def test_recommend_rejects_zero_k(ratings_of, movies_of):
    ratings = ratings_of([(1, 1, 3.0)])
    with pytest.raises(ValueError):
        recommend(fit_additive(ratings, TWO_FACTORS), ratings, movies_of([]), k=0)
