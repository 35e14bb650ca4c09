"""The serving queries in DuckDB SQL. Recommendations are computed by scoring every movie for every user."""

from halfstar.queries.common_sql import (
    RATINGS_WITH_FEATURES,
    FIVE_FACTORS,
    HOLDOUT,
    MONTH_START,
    RATINGS,
    TWO_FACTORS,
    features_sql,
    model,
    predictions_sql,
)

_PENALTY = "SELECT 3 AS lam"
_PREDICTION_WITH_FALLBACK = "mu" + "".join(
    f" + coalesce({factor}_effect, 0)" for factor in FIVE_FACTORS
)
_REQUESTS = """(
    SELECT DISTINCT request_id, user_id, movie_id, floor(epoch(requested_at))::BIGINT AS ts FROM score_requests)"""
_UNRATED_IN_2009 = f"""(
    SELECT *, CAST(epoch(DATE '2009-07-01') AS BIGINT) AS ts
    FROM (SELECT user_id, movie_id FROM user_id_fit, movie_id_fit) ANTI JOIN {RATINGS} USING (user_id, movie_id))"""

SCORED_REQUESTS = f"""
{model(RATINGS_WITH_FEATURES, FIVE_FACTORS, _PENALTY)}
SELECT request_id, user_id, movie_id, {_PREDICTION_WITH_FALLBACK} AS prediction,
       {" + ".join(f"CAST({factor}_effect IS NULL AS INTEGER)" for factor in FIVE_FACTORS)} AS n_unseen
FROM {predictions_sql(features_sql(_REQUESTS), FIVE_FACTORS)}"""

RECOMMEND_MOVIES = f"""
{model(RATINGS_WITH_FEATURES, FIVE_FACTORS, _PENALTY)}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id)::INTEGER AS rank_no,
       movie_id, prediction
FROM (SELECT user_id, movie_id, {_PREDICTION_WITH_FALLBACK} AS prediction FROM {predictions_sql(features_sql(_UNRATED_IN_2009), FIVE_FACTORS)})
QUALIFY rank_no <= 10"""

RECOMMENDATION_SCORES = f"""
WITH liked AS MATERIALIZED (
    SELECT DISTINCT user_id, movie_id, true AS hit FROM {HOLDOUT} ANTI JOIN {RATINGS} USING (user_id, movie_id)
    WHERE rating >= 4),
judged AS (SELECT user_id, count(*) AS n_liked FROM liked SEMI JOIN {RATINGS} USING (user_id) GROUP BY user_id),
popular AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) AS rank_no, movie_id
    FROM (FROM judged, (SELECT movie_id, count(*) AS n FROM {RATINGS} GROUP BY movie_id))
    ANTI JOIN {RATINGS} USING (user_id, movie_id) QUALIFY rank_no <= 10),
lists AS MATERIALIZED (
    SELECT 'five_factor' AS recommender, user_id, rank_no, movie_id
    FROM ({RECOMMEND_MOVIES}) SEMI JOIN judged USING (user_id)
    UNION ALL SELECT 'most_rated', * FROM popular),
recommenders AS (SELECT unnest(['five_factor', 'most_rated']) AS recommender),
per_user AS (
    SELECT recommender, user_id, n_liked, count(hit) AS hits, sum(if(hit, 1 / log2(rank_no + 1), 0)) AS gain
    FROM (FROM recommenders, judged) LEFT JOIN lists USING (recommender, user_id)
    LEFT JOIN liked USING (user_id, movie_id) GROUP BY ALL)
SELECT recommender, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       (SELECT count(DISTINCT movie_id) FROM lists WHERE lists.recommender = recommenders.recommender) AS n_movies,
       avg(hits / 10) AS precision_at_10, avg(hits / n_liked) AS recall_at_10,
       avg(gain / list_sum(list_transform(range(least(n_liked, 10)), lambda place: 1 / log2(place + 2)))) AS ndcg_at_10
FROM recommenders LEFT JOIN per_user USING (recommender) GROUP BY recommender"""

MONTHLY_ERROR = f"""
{model(RATINGS, TWO_FACTORS, _PENALTY)}
SELECT {MONTH_START} AS month_start, count(*) AS n_rows, count(prediction) AS n_scored,
       sqrt(avg((rating - prediction) ^ 2)) AS rmse
FROM {predictions_sql(HOLDOUT, TWO_FACTORS)} GROUP BY 1"""
