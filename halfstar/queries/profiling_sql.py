"""DuckDB SQL reference implementations of the profiling queries."""

from halfstar.queries.common_sql import (
    ACTIVITY,
    RATINGS_WITH_FEATURES,
    MONTH_START,
    RATED_AT,
    RATINGS,
    RATING_COLUMNS_SQL,
)

_RATINGS_WITH_CATALOG = "ratings LEFT JOIN movies USING (movie_id)"
_COLUMN_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
}

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
               count(*) AS n_rows, count(*) - count({column}) AS n_null FROM {_RATINGS_WITH_CATALOG}"""
    for position, (column, data_type) in enumerate(_COLUMN_TYPES.items(), start=1)
)

TABLE_PREVIEW = f"""
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id, ts NULLS LAST, rating NULLS LAST) AS INTEGER) AS row_no,
       {RATING_COLUMNS_SQL}, title, genres
FROM {_RATINGS_WITH_CATALOG} QUALIFY row_no <= 10"""

USER_HISTORY = f"SELECT {RATING_COLUMNS_SQL}, title, genres FROM {_RATINGS_WITH_CATALOG} WHERE user_id = 50"

RATING_FEATURES = f"""
SELECT {RATING_COLUMNS_SQL}, title, genres, CAST(length(genres) AS INTEGER) AS genres_length, release_year,
       {RATED_AT} AS rated_at, age, {MONTH_START} AS month_start
FROM {RATINGS_WITH_FEATURES}"""

RATED_TITLES = (
    f"SELECT DISTINCT movie_id, title, release_year FROM {RATINGS_WITH_FEATURES}"
)

KEY_ACTIVITY = f"SELECT * FROM {ACTIVITY}"

KEY_PROFILE = f"""
SELECT 'user' AS kind, min(user_id) AS min_id, max(user_id) AS max_id, count(DISTINCT user_id) AS n_distinct,
       max(user_id) / count(DISTINCT user_id) AS max_per_distinct
FROM {RATINGS}
UNION ALL SELECT 'movie', min(movie_id), max(movie_id), count(DISTINCT movie_id), NULL FROM {RATINGS}"""

DISTINCT_COUNTS = f"""
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(DISTINCT [genres]) AS n_genres,
       count(DISTINCT movie_id) / nullif(count(DISTINCT user_id), 0) AS movies_per_user
FROM {RATINGS_WITH_FEATURES}"""

HEAVY_KEYS = f"SELECT kind, key_id, n AS n_estimate FROM {ACTIVITY} WHERE 200 * n >= (SELECT count(*) FROM {RATINGS})"

PIVOT_TOP_MOVIES = f"""
WITH ranked AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank_no FROM {RATINGS} GROUP BY movie_id)
SELECT user_id, {", ".join(f"avg(rating) FILTER (rank_no = {k}) AS movie_{k}" for k in range(1, 11))}
FROM {RATINGS} JOIN ranked USING (movie_id) WHERE rank_no <= 10 GROUP BY user_id"""

RATER_PROFILE = f"""
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd_rating, max(same_rating) / count(*) AS top_share, max(same_day) AS busiest_day_n,
       avg(abs(rating - movie_mean)) AS mean_gap
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, rating) AS same_rating,
             count(*) OVER (PARTITION BY user_id, ts // 86400) AS same_day,
             avg(rating) OVER (PARTITION BY movie_id) AS movie_mean
      FROM {RATINGS})
GROUP BY user_id"""

DETECT_BOTS = f"""
WITH evidence AS (
    SELECT user_id, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
           max(same_rating) / count(*) AS top_share, count(*) FILTER (same_minute >= 10) / count(*) AS burst_share,
           max(same_minute) AS busiest_minute_n
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, rating) AS same_rating,
                 count(*) OVER (PARTITION BY user_id, ts // 60) AS same_minute
          FROM {RATINGS})
    GROUP BY user_id)
SELECT *, CASE WHEN n >= 20 AND top_share >= 0.8 AND burst_share >= 0.25 THEN 'same_rating_in_bursts'
               WHEN n >= 50 AND top_share >= 0.95 THEN 'same_rating' END AS reason
FROM evidence WHERE reason IS NOT NULL"""
