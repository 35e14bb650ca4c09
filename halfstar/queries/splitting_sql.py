"""The splitting queries in DuckDB SQL."""

from halfstar.queries.common_sql import (
    DEVELOPMENT,
    HOLDOUT,
    RATINGS,
    RATING_COLUMNS_SQL,
    VALIDATION,
    is_covered_sql,
    nested_split_sql,
    stratified_split_sql,
)

STRATIFIED_SPLIT = f"SELECT * FROM {stratified_split_sql(RATINGS, seed=1)}"

COVERED_SPLIT = f"""
SELECT *, 'train' AS split_name, false AS moved FROM {RATINGS}
UNION ALL SELECT *, if({is_covered_sql(RATINGS)}, 'test', 'train'), NOT {is_covered_sql(RATINGS)} FROM {VALIDATION}"""

NESTED_SPLIT = f"SELECT * FROM {nested_split_sql(RATINGS)}"

SCORABLE_RATINGS = f"SELECT * FROM {HOLDOUT} WHERE {is_covered_sql(RATINGS)}"

COLD_START_RATINGS = f"""
SELECT {RATING_COLUMNS_SQL}, title, user_id IN (SELECT user_id FROM {RATINGS}) AS user_known,
       movie_id IN (SELECT movie_id FROM {RATINGS}) AS movie_known
FROM {HOLDOUT} LEFT JOIN movies USING (movie_id) WHERE NOT {is_covered_sql(RATINGS)}"""


def _split_audit_sql(
    split_name: str, table: str, valid_rows_sql: str, reference_sql: str
) -> str:
    def exists_in_reference(*columns: str) -> str:
        return f"EXISTS (SELECT 1 FROM {reference_sql} AS b WHERE {' AND '.join(f'b.{c} = r.{c}' for c in columns)})"

    return f"""
    SELECT '{split_name}', (SELECT count(*) FROM {table}), count(*), avg(rating),
           count(*) FILTER (NOT {exists_in_reference("user_id")}), count(*) FILTER (NOT {exists_in_reference("movie_id")}),
           count(*) FILTER ({exists_in_reference("user_id", "movie_id")}),
           count(*) FILTER ({exists_in_reference("user_id", "movie_id", "rating", "ts")})
    FROM {valid_rows_sql} AS r"""


SPLIT_AUDIT = f"""
SELECT 'train' AS split_name, (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_valid, avg(rating) AS mean_rating,
       NULL AS n_new_user, NULL AS n_new_movie, NULL AS n_same_pair, NULL AS n_same_row
FROM {RATINGS}
UNION ALL {_split_audit_sql("validation", "validation_ratings", VALIDATION, RATINGS)}
UNION ALL {_split_audit_sql("holdout", "holdout_ratings", HOLDOUT, DEVELOPMENT)}"""
