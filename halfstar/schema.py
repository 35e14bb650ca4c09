"""Column names and schemas for a rating site's tables."""

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
MOVIE_COLUMNS = ("movie_id", "title", "genres")

# Reports that cover both movies and users label their rows with these entity types.
ID_COLUMN_BY_KIND = {"movie": "movie_id", "user": "user_id"}

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
RATING_LINES_SCHEMA = "line_id bigint, file_name string, line string"
MOVIE_LINES_SCHEMA = "line_id bigint, line string"
SCORE_REQUESTS_SCHEMA = (
    "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp"
)

# A trend line: the fitted value and its standard error at evenly spaced points.
TREND_SCHEMA = "point_no int, x double, fit double, se double"
