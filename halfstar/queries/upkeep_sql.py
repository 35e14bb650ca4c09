"""The incremental update queries in DuckDB SQL, each written as a full recomputation."""

from halfstar.queries.common_sql import (
    INGESTED_MOVIES,
    INGESTED_RATINGS,
    RATINGS,
    RATING_COLUMNS_SQL,
)

_ALL_RATINGS = f"(SELECT *, false AS delivered FROM {RATINGS} UNION ALL SELECT *, true FROM {INGESTED_RATINGS})"

LATEST_RATINGS = f"""
SELECT {RATING_COLUMNS_SQL}, count(*) OVER (PARTITION BY user_id, movie_id) AS n FROM {RATINGS}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1"""

MERGE_RATINGS = f"""
WITH merged AS (
    SELECT {RATING_COLUMNS_SQL} FROM {_ALL_RATINGS}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, delivered DESC, rating DESC) = 1)
SELECT merged.*, CASE WHEN earlier.ts IS NULL THEN 'inserted'
                      WHEN earlier.ts = merged.ts AND earlier.rating = merged.rating THEN 'kept'
                      ELSE 'updated' END AS outcome
FROM merged LEFT JOIN ({LATEST_RATINGS}) AS earlier USING (user_id, movie_id)"""

MERGE_CATALOG = f"""
SELECT delivered.*,
       CASE WHEN movies.movie_id IS NULL THEN 'inserted'
            WHEN movies.title = delivered.title AND movies.genres = delivered.genres THEN 'kept'
            ELSE 'updated' END AS outcome
FROM {INGESTED_MOVIES} AS delivered LEFT JOIN movies ON movies.movie_id = delivered.movie_id
UNION ALL SELECT *, 'kept' FROM movies ANTI JOIN {INGESTED_MOVIES} USING (movie_id)"""

REFRESH_MOVIE_EFFECTS = f"""
SELECT movie_id, count(*) AS n, count(*) FILTER (delivered) AS n_new, sum(rating - mu) / (count(*) + 3) AS effect, mu
FROM (SELECT *, avg(rating) OVER () AS mu FROM {_ALL_RATINGS}) GROUP BY movie_id, mu"""

SHRUNK_MOVIE_EFFECTS = f"""
SELECT movie_id, count(*) AS n, sum(rating - mu) / (count(*) + 3) AS effect, mu
FROM (SELECT *, avg(rating) OVER () AS mu FROM {RATINGS}) GROUP BY movie_id, mu"""

RATING_BURSTS = f"""
SELECT user_id, make_timestamp(ts // 60 * 60000000) AS minute_start, count(*) AS n,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM {RATINGS} GROUP BY ALL HAVING count(*) >= 10"""
