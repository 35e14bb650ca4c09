"""DuckDB SQL for the study's split statistics and diagnostics, computed from the raw input line tables."""

from halfstar.queries.common_sql import (
    INGESTED_MOVIES,
    INGESTED_RATINGS,
    features_sql,
    nested_split_sql,
)

_PREPARED_CTE = f"prepared AS MATERIALIZED {features_sql(nested_split_sql(INGESTED_RATINGS), INGESTED_MOVIES)}"

SPLIT_DESCRIPTION = f"""
WITH {_PREPARED_CTE},
described AS (
    FROM prepared
    UNION ALL SELECT * REPLACE ('development' AS split_name) FROM prepared WHERE split_name <> 'holdout')
SELECT split_name, count(rating) AS n_rows, avg(rating) AS mean_rating,
       count(DISTINCT user_id) AS n_users, min(user_id) AS min_user_id, max(user_id) AS max_user_id,
       count(DISTINCT movie_id) AS n_movies, min(movie_id) AS min_movie_id, max(movie_id) AS max_movie_id,
       count(DISTINCT [genres]) FILTER (rating > 0) AS n_genres,
       count(DISTINCT [user_id, movie_id]) / nullif(n_users * n_movies, 0) AS density
FROM (SELECT unnest(['train', 'validation', 'holdout', 'development']) AS split_name)
LEFT JOIN described USING (split_name) GROUP BY split_name"""


def _ranked_list_sql(list_name: str, effect_column: str, direction: str) -> str:
    return f"""
    SELECT '{list_name}', row_number() OVER (ORDER BY round({effect_column}, 9) {direction}, movie_id)::INTEGER AS rank_no,
           movie_id, title, n, NULL, {effect_column}
    FROM effects QUALIFY rank_no <= 10"""


DIAGNOSTIC_LISTS = f"""
WITH {_PREPARED_CTE},
development AS (
    SELECT *, (SELECT avg(rating) FROM prepared WHERE split_name = 'train') AS mu
    FROM prepared WHERE split_name <> 'holdout'),
effects AS (
    SELECT movie_id, title, count(*) AS n, avg(rating - mu) FILTER (split_name = 'train') AS plain,
           sum(rating - mu) / (count(*) + 3) AS shrunk
    FROM development GROUP BY movie_id, title),
missed AS (
    SELECT effects.*, user_id, ts, rating, rating - mu - plain AS amount
    FROM development JOIN effects USING (movie_id))
SELECT 'residuals' AS list_name,
       row_number() OVER (ORDER BY round(abs(amount), 9) DESC, user_id, movie_id, ts, rating)::INTEGER AS rank_no,
       movie_id, title, n, user_id, amount
FROM missed QUALIFY rank_no <= 10
UNION ALL {_ranked_list_sql("best", "plain", "DESC")} UNION ALL {_ranked_list_sql("worst", "plain", "ASC")}
UNION ALL {_ranked_list_sql("best_shrunk", "shrunk", "DESC")} UNION ALL {_ranked_list_sql("worst_shrunk", "shrunk", "ASC")}"""
