"""DuckDB SQL reference implementations of the additive model's effect queries."""

from halfstar.queries.common_sql import (
    CLEAN_TITLE,
    DEVELOPMENT,
    RATINGS_WITH_FEATURES,
    FIVE_FACTORS,
    RATINGS,
    RATING_COLUMNS_SQL,
    TWO_FACTORS,
    VALIDATION,
    effect_table,
    features_sql,
    model,
    predictions_sql,
)

_MOVIE_FACTOR = ("movie_id",)
_PENALTY = "SELECT 3 AS lam"


def _stage_effects_sql(factor: str) -> str:
    return f"{model(RATINGS_WITH_FEATURES, FIVE_FACTORS[: FIVE_FACTORS.index(factor) + 1])} SELECT {factor}, n, effect FROM {factor}_fit"


def _extreme_movies_sql(effects: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{side}' AS side,
                   CAST(row_number() OVER (ORDER BY round(effect, 9) {direction}, movie_id) AS INTEGER) AS rank_no,
                   movie_id, {CLEAN_TITLE} AS title, effect, support.n
            FROM ({effects}) LEFT JOIN movies USING (movie_id)
            JOIN (SELECT movie_id, count(*) AS n FROM {DEVELOPMENT} GROUP BY movie_id) AS support USING (movie_id)
            QUALIFY rank_no <= 10"""
        for side, direction in (("best", "DESC"), ("worst", "ASC"))
    )


MOVIE_EFFECTS = _stage_effects_sql("movie_id")
USER_EFFECTS = _stage_effects_sql("user_id")
GENRE_EFFECTS = _stage_effects_sql("genres")
AGE_EFFECTS = _stage_effects_sql("age")
YEAR_EFFECTS = _stage_effects_sql("release_year")

FIT_REGULARIZED = f"{model(RATINGS_WITH_FEATURES, FIVE_FACTORS, _PENALTY)} SELECT * EXCLUDE (lam) FROM {effect_table(FIVE_FACTORS)}"

PREDICT_TWO_FACTOR = f"{model(RATINGS, TWO_FACTORS)} SELECT {RATING_COLUMNS_SQL}, prediction FROM {predictions_sql(VALIDATION, TWO_FACTORS)}"

PREDICT_FIVE_FACTOR = f"""
{model(RATINGS_WITH_FEATURES, FIVE_FACTORS)} SELECT {RATING_COLUMNS_SQL}, prediction FROM {predictions_sql(features_sql(VALIDATION), FIVE_FACTORS)}"""

PREDICTION_BREAKDOWN = f"""
{model(RATINGS_WITH_FEATURES, FIVE_FACTORS, _PENALTY)}
SELECT {RATING_COLUMNS_SQL}, mu, movie_id_effect AS movie_effect, user_id_effect AS user_effect, genres_effect, age_effect,
       release_year_effect
FROM {predictions_sql(features_sql(VALIDATION), FIVE_FACTORS)}"""

MOVIE_RESIDUALS = f"""
{model(RATINGS, _MOVIE_FACTOR)} SELECT {RATING_COLUMNS_SQL}, rating - prediction AS residual FROM {predictions_sql(DEVELOPMENT, _MOVIE_FACTOR)}"""

TOP_RESIDUALS = f"""
SELECT row_number() OVER (ORDER BY round(abs(residual), 9) DESC, user_id, movie_id, ts, rating)::INTEGER AS rank_no,
       {RATING_COLUMNS_SQL}, {CLEAN_TITLE} AS title, residual
FROM ({MOVIE_RESIDUALS}) LEFT JOIN movies USING (movie_id) WHERE residual IS NOT NULL QUALIFY rank_no <= 10"""

EXTREME_MOVIES = _extreme_movies_sql(MOVIE_EFFECTS)

MOVIE_EFFECTS_REGULARIZED = f"""
{model(DEVELOPMENT, _MOVIE_FACTOR, _PENALTY, mean_of=RATINGS)} SELECT movie_id, n, effect FROM movie_id_fit"""

EXTREME_MOVIES_REGULARIZED = _extreme_movies_sql(MOVIE_EFFECTS_REGULARIZED)

MOVIE_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY round(plain_effect, 9) DESC, movie_id) AS plain_rank,
       row_number() OVER (ORDER BY round(shrunk_effect, 9) DESC, movie_id) AS shrunk_rank
FROM (SELECT movie_id, count(*) AS n, avg(centred) AS plain_effect, sum(centred) / (count(*) + 3) AS shrunk_effect
      FROM (SELECT movie_id, rating - avg(rating) OVER () AS centred FROM {RATINGS}) GROUP BY movie_id)"""
