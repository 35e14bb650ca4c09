"""Tests that only injected bots are flagged and that downweighting them reduces error. All accounts are synthetic."""

import random

import pytest

from halfstar.models.discounting import compare_downweighting
from halfstar.operators.raters import detect_bots

START_TIMESTAMP = 10**9
FAST_BOTS = range(900, 915)
SLOW_BOT = 950
IMPORTER = 960
NEWCOMER = 970


def generate_organic_rating(rng, movie):
    return min(max(round(2 + movie % 7 + rng.gauss(0, 1)), 1), 10) / 2


@pytest.fixture
def attacked(ratings_of):
    rng = random.Random(1)
    rows = [
        (
            user,
            movie,
            generate_organic_rating(rng, movie),
            START_TIMESTAMP + rng.randrange(10**7),
        )
        for user in range(60)
        for movie in rng.sample(range(80), 30)
    ]
    rows += [
        (bot, movie, 5.0, START_TIMESTAMP + 2 * movie)
        for bot in FAST_BOTS
        for movie in range(40)
    ]
    rows += [
        (SLOW_BOT, movie, 0.5, START_TIMESTAMP + 4000 * movie) for movie in range(80)
    ]
    rows += [
        (IMPORTER, movie, generate_organic_rating(rng, movie), START_TIMESTAMP)
        for movie in range(80)
    ]
    rows += [(NEWCOMER, movie, 5.0, START_TIMESTAMP + movie) for movie in range(12)]
    return ratings_of(rows)


def test_flags_only_injected_bots(attacked):
    reasons = {row.user_id: row.reason for row in detect_bots(attacked).collect()}
    assert reasons == {
        **dict.fromkeys(FAST_BOTS, "same_rating_in_bursts"),
        SLOW_BOT: "same_rating",
    }


def test_downweighting_reduces_rmse_for_organic_users(attacked, ratings_of, movies_of):
    rng = random.Random(2)
    pairs = [(user, movie) for user in range(60) for movie in rng.sample(range(80), 5)]
    test_df = ratings_of(
        [(user, movie, generate_organic_rating(rng, movie)) for user, movie in pairs]
    )
    comparison_df = compare_downweighting(
        attacked, test_df, detect_bots(attacked), movies_of([])
    )
    metrics = {row.model_name: row for row in comparison_df.collect()}
    assert metrics["discounted"].n_trusted == metrics["plain"].n_trusted == 300
    assert metrics["discounted"].rmse_trusted < 0.85 * metrics["plain"].rmse_trusted
