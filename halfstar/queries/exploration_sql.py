"""DuckDB SQL reference implementations of the exploration queries.

The trend lines have no SQL equivalent; tests verify them with dense linear algebra.
"""

from halfstar.queries.common_sql import (
    ACTIVITY,
    RATINGS_WITH_FEATURES,
    KEYED_RATINGS,
    MONTH_START,
    RATINGS,
)

_MEAN_AGGREGATES = "count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(count(*)) AS se"
_SINGLE_GENRE = f"(SELECT * FROM {RATINGS_WITH_FEATURES} WHERE length(genres) < 9)"
_SECTIONS = {
    "all": "nullif(ts, ts)",
    "rating": "rating",
    "movie_id": "movie_id",
    "user_id": "user_id",
    "release_year": "release_year",
    "age": "age",
    "genres": "genres",
    "month": MONTH_START,
}


def _error_bars_sql(source: str) -> str:
    return f"""
    SELECT *, mean_rating - 2 * se AS lo, mean_rating + 2 * se AS hi,
           CAST(row_number() OVER (ORDER BY mean_rating, genres NULLS LAST) AS INTEGER) AS rank_no
    FROM (SELECT genres, {_MEAN_AGGREGATES} FROM {source} GROUP BY genres)"""


def _equal_width_histogram_sql(source: str) -> str:
    """Build an equal-width histogram subquery over a relation with ``kind``, ``bins`` and ``x`` columns."""
    return f"""(
    WITH scaled AS (
        SELECT *, min(x) OVER chart AS lowest,
               coalesce(nullif(max(x) OVER chart - min(x) OVER chart, 0) / (bins - 1), 0.1) AS w
        FROM {source} WINDOW chart AS (PARTITION BY kind, bins)),
    binned AS (
        SELECT kind, bins, w,
               CAST(greatest(ceil(x / w - 0.5 - 1e-8), floor(lowest / w - 0.5 + 1e-8) + 1) AS BIGINT) AS bin_no
        FROM scaled),
    all_bins AS (
        SELECT kind, bins, w, unnest(generate_series(min(bin_no), max(bin_no))) AS bin_no
        FROM binned GROUP BY kind, bins, w)
    SELECT kind, bins, bin_no, (bin_no - 0.5) * all_bins.w AS lo, (bin_no + 0.5) * all_bins.w AS hi,
           count(binned.w) AS n
    FROM all_bins LEFT JOIN binned USING (kind, bins, bin_no) GROUP BY ALL)"""


EXPLORATORY_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS section_name, CAST({key} AS VARCHAR) AS label, {_MEAN_AGGREGATES} FROM {RATINGS_WITH_FEATURES} GROUP BY label"
    for name, key in _SECTIONS.items()
)

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(x) AS n, count(*) - count(x) AS n_null, min(x) AS min_value,
               quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, avg(x) AS mean_value,
               quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT CAST({column} AS DOUBLE) AS x FROM {RATINGS_WITH_FEATURES})"""
    for column in ("rating", "release_year", "rating_year")
)

RATING_DISPERSION = f"""
SELECT count(*) AS n, stddev_samp(rating) AS sd_rating, var_samp(rating) AS var_rating FROM {RATINGS}"""

RATING_DISTRIBUTION = f"SELECT rating, count(*) AS n FROM {RATINGS} GROUP BY rating"

GENRE_ERROR_BARS = (
    f"SELECT *, n >= 100000 AS charted FROM ({_error_bars_sql(RATINGS_WITH_FEATURES)})"
)

SHORT_GENRE_COUNTS = f"""
SELECT genres, count(*) AS n, count(DISTINCT movie_id) AS n_movies FROM {_SINGLE_GENRE} GROUP BY genres"""

SHORT_GENRE_ERROR_BARS = _error_bars_sql(_SINGLE_GENRE)

SHORT_GENRE_STATS = f"""
SELECT count(*) AS n, avg(rating) AS mean_rating, median(rating) AS median_rating,
       stddev_samp(rating) AS sd_rating, var_samp(rating) AS var_rating
FROM {_SINGLE_GENRE}"""

GENRE_NAME_STATS = f"""
SELECT genre, count(*) AS n, avg(rating) AS mean_rating, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT genres) AS n_combinations
FROM (SELECT *, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM {RATINGS_WITH_FEATURES})
WHERE genre <> '' GROUP BY genre"""

MEAN_BY_AGE = (
    f"SELECT age, {_MEAN_AGGREGATES} FROM {RATINGS_WITH_FEATURES} GROUP BY age"
)

MONTHLY_MEAN = f"""
SELECT {MONTH_START} AS month_start, count(*) AS n, avg(rating) AS mean_rating FROM {RATINGS} GROUP BY 1"""

MOVIE_POPULARITY = f"""
SELECT movie_id, title, count(*) AS n, 2009 - release_year AS years_out, avg(rating) AS mean_rating,
       count(*) / nullif(2009 - release_year, 0) AS rate
FROM {RATINGS_WITH_FEATURES} WHERE release_year >= 1960 GROUP BY movie_id, title, release_year"""

ID_HISTOGRAMS = f"""
WITH shifted AS (
    SELECT kind, if(kind = 'movie', 10, 50) AS w,
           CAST(key_id AS HUGEINT) + w // 2 - if(key_id = min(key_id) OVER (PARTITION BY kind), 0, 1) AS x
    FROM {KEYED_RATINGS}),
binned AS (SELECT kind, w, (x - (x % w + w) % w) // w AS bin_no FROM shifted)
SELECT kind, CAST(bin_no AS BIGINT) AS bin_no, TRY_CAST(bin_no * w - w // 2 AS BIGINT) AS lo,
       TRY_CAST(bin_no * w + w // 2 AS BIGINT) AS hi, count(*) AS n
FROM binned GROUP BY ALL"""

RATING_HISTOGRAM = f"""
SELECT bin_no, lo, hi, n FROM {_equal_width_histogram_sql(f"(SELECT '' AS kind, 30 AS bins, rating AS x FROM {RATINGS})")}"""

ACTIVITY_HISTOGRAMS = f"""
SELECT kind, bin_no, lo, hi, n FROM {_equal_width_histogram_sql(f"(SELECT kind, 75 AS bins, n AS x FROM {ACTIVITY})")}"""

_LOG_ACTIVITY = f"(SELECT kind, unnest(if(kind = 'movie', [30, 40], [30])) AS bins, log10(n) AS x FROM {ACTIVITY})"

ACTIVITY_LOG_HISTOGRAMS = f"""
SELECT kind, bins, bin_no, 10 ^ lo AS lo, 10 ^ hi AS hi, n FROM {_equal_width_histogram_sql(_LOG_ACTIVITY)}"""
