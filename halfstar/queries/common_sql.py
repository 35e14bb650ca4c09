"""DuckDB SQL fragments shared by the reference queries. They favour readability over performance."""

from collections.abc import Sequence

RATING_COLUMNS_SQL = "user_id, movie_id, rating, ts"
TWO_FACTORS = ("movie_id", "user_id")
FIVE_FACTORS = (*TWO_FACTORS, "genres", "age", "release_year")
PENALTY_GRID_SQL = "SELECT step / 10 AS lam FROM range(101) AS steps(step)"

IS_HALF_STEP = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
IS_VALID_TIME = "ts BETWEEN 1 AND 2147483647"
RATED_AT = "make_timestamp(ts * 1000000)"
CLEAN_TITLE = "left(title, greatest(length(title) - 7, 0))"
RELEASE_YEAR = "TRY_CAST(regexp_extract(title, '([0-9]{4}).$', 1, 's') AS INTEGER)"
MONTH_START = f"""CAST(CASE
    WHEN ts - epoch(date_trunc('month', {RATED_AT})) < epoch(date_trunc('month', {RATED_AT}) + INTERVAL 1 MONTH) - ts
    THEN date_trunc('month', {RATED_AT}) ELSE date_trunc('month', {RATED_AT}) + INTERVAL 1 MONTH END AS DATE)"""


def valid_ratings_sql(*tables: str) -> str:
    """Build a subquery that selects the valid rows from one or more rating tables."""
    union_sql = " UNION ALL ".join(
        f"SELECT {RATING_COLUMNS_SQL} FROM {table}" for table in tables
    )
    return f"(SELECT * FROM ({union_sql}) WHERE {IS_HALF_STEP} AND {IS_VALID_TIME})"


def features_sql(source: str, movies: str = "movies") -> str:
    """Build a subquery that adds catalog and time features to a relation with ``movie_id`` and ``ts`` columns."""
    return f"""(
        SELECT *, CAST(year({RATED_AT}) AS INTEGER) AS rating_year, rating_year - release_year AS age
        FROM {source}
        LEFT JOIN (SELECT movie_id, {CLEAN_TITLE} AS title, genres, {RELEASE_YEAR} AS release_year FROM {movies})
        USING (movie_id))"""


def model(
    source: str,
    factors: Sequence[str],
    penalties: str = "SELECT 0 AS lam",
    mean_of: str | None = None,
) -> str:
    """Build a ``WITH`` clause that fits the model for each ``lam``, defining ``settings`` and ``<factor>_fit`` CTEs."""
    ctes = [
        f"settings AS (SELECT lam, (SELECT avg(rating) FROM {mean_of or source}) AS mu FROM ({penalties}))"
    ]
    for position, factor in enumerate(factors):
        ctes.append(
            f"""{factor}_fit AS MATERIALIZED (
                SELECT lam, {factor}, count(*) AS n, sum(rating - prediction) / (count(*) + lam) AS effect
                FROM {predictions_sql(source, factors[:position])} GROUP BY lam, {factor})"""
        )
    return "WITH " + ", ".join(ctes)


def predictions_sql(source: str, factors: Sequence[str]) -> str:
    """Build a subquery with ``mu``, effects and a prediction per row and ``lam``. Requires the :func:`model` CTEs."""
    effect_columns = "".join(
        f", {factor}_fit.effect AS {factor}_effect" for factor in factors
    )
    joins = " ".join(
        f"LEFT JOIN {factor}_fit ON {factor}_fit.lam = s.lam AND {factor}_fit.{factor} IS NOT DISTINCT FROM r.{factor}"
        for factor in factors
    )
    prediction_expr = " + ".join(
        ["mu", *(f"{factor}_fit.effect" for factor in factors)]
    )
    return f"""(
        SELECT r.*, s.lam, s.mu{effect_columns}, {prediction_expr} AS prediction FROM {source} AS r JOIN settings AS s ON true {joins})"""


def effect_table(factors: Sequence[str]) -> str:
    """Build a subquery that unions all :func:`model` effects, with factor values as strings, ``mu`` and ``lam``."""
    union_sql = " UNION ALL ".join(
        f"SELECT '{factor}' AS factor, CAST({factor} AS VARCHAR) AS factor_value, n, effect, lam FROM {factor}_fit"
        for factor in factors
    )
    return f"(SELECT factor, factor_value, n, effect, mu, lam FROM ({union_sql}) JOIN settings USING (lam))"


def score_curve_sql(
    train: str, test: str, factors: Sequence[str], mean_of: str | None = None
) -> str:
    """Build a subquery that returns ``lam``, ``n_scored`` and ``rmse`` for each penalty in the grid."""
    return f"""({model(train, factors, PENALTY_GRID_SQL, mean_of)}
        SELECT lam, count(prediction) AS n_scored, sqrt(avg((rating - prediction) ^ 2)) AS rmse
        FROM settings LEFT JOIN {predictions_sql(test, factors)} USING (lam) GROUP BY lam)"""


def best_score_sql(curve: str) -> str:
    """Build a subquery that selects the lowest-RMSE row of a score curve."""
    return f"(SELECT * FROM {curve} ORDER BY round(rmse, 12) NULLS LAST, lam LIMIT 1)"


def leaderboard_sql(train: str, validation: str, holdout: str) -> str:
    """Build the model leaderboard query. All three splits must already include the feature columns."""
    development = f"(SELECT * FROM {train} UNION ALL SELECT * FROM {validation})"
    return f"""
    WITH two AS MATERIALIZED {score_curve_sql(train, validation, TWO_FACTORS)},
    five AS MATERIALIZED {score_curve_sql(train, validation, FIVE_FACTORS)},
    bar AS (
        SELECT CAST(NULL AS DOUBLE) AS lam, count(*) AS n_scored,
               sqrt(avg((rating - (SELECT avg(rating) FROM {train})) ^ 2)) AS rmse
        FROM {validation} WHERE {is_covered_sql(train)}),
    board AS (
        SELECT 'mean' AS model_name, * FROM bar
        UNION ALL SELECT 'two_factor', * FROM two WHERE lam = 0
        UNION ALL SELECT 'five_factor', * FROM five WHERE lam = 0
        UNION ALL SELECT 'two_factor_tuned', * FROM {best_score_sql("two")}
        UNION ALL SELECT 'five_factor_tuned', * FROM {best_score_sql("five")})
    SELECT *, 1 - rmse / nullif((SELECT rmse FROM bar), 0) AS gain FROM board
    UNION ALL SELECT 'final_holdout', *, NULL FROM {best_score_sql(score_curve_sql(development, holdout, FIVE_FACTORS, mean_of=train))}"""


def is_covered_sql(reference: str) -> str:
    """Build a predicate that checks whether a row's user and movie both exist in ``reference``."""
    return f"(user_id IN (SELECT user_id FROM {reference}) AND movie_id IN (SELECT movie_id FROM {reference}))"


def stratified_split_sql(source: str, seed: int) -> str:
    """Build a subquery that assigns ``stratum`` and sets ``is_test`` by ranking all rows within each stratum."""
    return f"""(
        WITH limits AS (
            SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS quantile FROM {source}),
        strata AS (
            SELECT {RATING_COLUMNS_SQL}, CAST(greatest((SELECT count(*) FROM limits WHERE quantile < rating), 1) AS INTEGER) AS stratum
            FROM {source})
        SELECT *, row_number() OVER (
                PARTITION BY stratum ORDER BY md5(concat_ws('|', {seed}, user_id, movie_id, ts)), rating
            ) <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS is_test
        FROM strata)"""


def nested_split_sql(source: str) -> str:
    """Build a subquery that assigns ``split_name`` using two nested stratified splits.

    After each split, test rows with an unseen user or movie are moved back to the training set.
    """
    return f"""(
        WITH first_draw AS MATERIALIZED {stratified_split_sql(source, 1)},
        first_split AS MATERIALIZED (
            SELECT {RATING_COLUMNS_SQL}, is_test AND {is_covered_sql("first_draw WHERE NOT is_test")} AS held FROM first_draw),
        second_draw AS MATERIALIZED {stratified_split_sql("(SELECT * FROM first_split WHERE NOT held)", 2)}
        SELECT {RATING_COLUMNS_SQL}, 'holdout' AS split_name FROM first_split WHERE held
        UNION ALL
        SELECT {RATING_COLUMNS_SQL}, if(is_test AND {is_covered_sql("second_draw WHERE NOT is_test")}, 'validation', 'train')
        FROM second_draw)"""


def _parse_field_sql(index: int, pattern: str, data_type: str) -> str:
    field_expr = f"trim(string_split(line, '::')[{index}], ' ')"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN TRY_CAST({field_expr} AS {data_type}) END"


def _parse_integer_sql(index: int) -> str:
    return _parse_field_sql(index, "[+-]?[0-9]+", "BIGINT")


PARSED_RATING_LINES = f"""(
    SELECT *, CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_key'
                   WHEN ({IS_HALF_STEP}) IS NOT TRUE THEN 'bad_rating'
                   WHEN ({IS_VALID_TIME}) IS NOT TRUE THEN 'bad_time' ELSE 'ok' END AS status
    FROM (SELECT {_parse_integer_sql(1)} AS user_id, {_parse_integer_sql(2)} AS movie_id,
                 {_parse_field_sql(3, "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", "DOUBLE")} AS rating, {_parse_integer_sql(4)} AS ts
          FROM rating_lines))"""

INGESTED_RATINGS = (
    f"(SELECT {RATING_COLUMNS_SQL} FROM {PARSED_RATING_LINES} WHERE status = 'ok')"
)

INGESTED_MOVIES = f"""(
    SELECT movie_id, coalesce(fields[2], '') AS title, coalesce(fields[3], '') AS genres
    FROM (SELECT line_id, {_parse_integer_sql(1)} AS movie_id, string_split(line, '::') AS fields FROM movie_lines)
    WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))"""

RATINGS = valid_ratings_sql("ratings")
VALIDATION = valid_ratings_sql("validation_ratings")
HOLDOUT = valid_ratings_sql("holdout_ratings")
DEVELOPMENT = valid_ratings_sql("ratings", "validation_ratings")
RATINGS_WITH_FEATURES = features_sql(RATINGS)

KEYED_RATINGS = f"""(
    SELECT 'movie' AS kind, movie_id AS key_id FROM {RATINGS} UNION ALL SELECT 'user', user_id FROM {RATINGS})"""
ACTIVITY = (
    f"(SELECT kind, key_id, count(*) AS n FROM {KEYED_RATINGS} GROUP BY kind, key_id)"
)
